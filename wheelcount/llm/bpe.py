"""Byte-level BPE: encode and decode whole texts with a published rank file.

A task gathers the distinct pieces of its texts and replays the merges over all of them at
once. An index maps every mergeable pair, named by the token it merges into, to the places
where it stands. Merges are applied in rank order, and each touches only the neighbours of
the places it joins. No text leaves its task, so there is no shuffle.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from operator import methodcaller

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from .common import text_chunks

#: The published split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text handled at once, of new pieces merged at once, and of pieces (each counted with
#: ``OVERHEAD`` more) whose ids a task remembers before it forgets them all.
CHUNK, MERGED, REMEMBERED, OVERHEAD = 2_000_000, 1_000_000, 16_000_000, 40


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of each whole text as little-endian unsigned 32-bit integers.

    Other columns stay as they are. A null or empty text has no ids. Special tokens in a text are
    ordinary text. ``rank_file`` is a local path of the calling process; its content, a fixed
    vocabulary of some MB, is sent to the tasks.
    """
    return _with_columns(docs, {"token_ids": ("text", _encoder(_ranks(docs, rank_file), pattern))})


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ``token_ids`` stand for; null or no ids give none."""
    return _with_columns(encoded, {"decoded": ("token_ids", _decoder(_ranks(encoded, rank_file)))})


def encode_and_decode(docs: DataFrame, rank_file: str, pattern: str = SPLIT) -> DataFrame:
    """``decode(encode(docs))`` in one pass of one Python worker."""
    ranks = _ranks(docs, rank_file)
    return _with_columns(docs, {"token_ids": ("text", _encoder(ranks, pattern)), "decoded": ("token_ids", _decoder(ranks))})


def _with_columns(df: DataFrame, functions: dict[str, tuple[str, Callable]], rows: int = 1000) -> DataFrame:
    """``df`` with binary columns, each made from an earlier column; they replace columns of their names."""
    schema = StructType([*(f for f in df.schema if f.name not in functions), *(StructField(name, BinaryType()) for name in functions)])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                for name, (source, function) in functions.items():
                    columns[name] = pa.array(function(columns[source]), pa.binary())
                yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], names=schema.names)

    return df.mapInArrow(added, schema)


def _ranks(df: DataFrame, rank_file: str):
    with open(rank_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


class Merges:
    """The merges that a rank file allows, as sorted arrays.

    A pair of tokens merges if its bytes are a token; ``pairs`` has both ids of every such
    pair in one integer, ``into`` the id, and so the rank, of what it becomes.
    """

    def __init__(self, content: bytes) -> None:
        self.rank = {base64.b64decode(t): int(rank) for t, rank in map(bytes.split, content.splitlines()) if t}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.single = np.array([self.rank[bytes((b,))] for b in range(256)], dtype=np.int64)
        found = [
            (left << 32 | right, whole)
            for token, whole in self.rank.items()
            for cut in range(1, len(token))
            if (left := self.rank.get(token[:cut])) is not None and (right := self.rank.get(token[cut:])) is not None
        ]
        self.pairs, self.into = np.array(sorted(found), dtype=np.int64).reshape(-1, 2).T.copy()
        # Tokens of which a longer one ranks earlier: after such a merge, that one goes first.
        parts = np.r_[self.pairs >> 32, self.pairs & 0xFFFFFFFF]
        self.overtaken = set(parts[parts > np.r_[self.into, self.into]].tolist())

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, or -1; a negative id merges with nothing."""
        key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.into[at], -1)


@lru_cache(maxsize=2)
def merges_of(content: bytes) -> Merges:
    """The merges of a rank file's content, kept for all tasks of a worker."""
    return Merges(content)


class _Numbers(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _encoder(ranks, pattern: str) -> Callable:
    number, ids = _Numbers(), []  # of the pieces met so far; both live as long as the task
    held = 0

    def encoded(column: pa.Array) -> Iterator[bytes]:
        nonlocal held
        pieces_of, merges = regex.compile(pattern).findall, merges_of(ranks.value)
        for texts in text_chunks(column, CHUNK):
            if held > REMEMBERED:
                number.clear()
                ids.clear()
                held = 0
            numbered = [array("I", map(number.__getitem__, pieces_of(text))) for text in texts]
            for fresh in _blocks(islice(number, len(ids), None), MERGED):
                ids.extend(replay_merges(fresh, merges))
                held += sum(map(len, fresh)) + OVERHEAD * len(fresh)
            for pieces in numbered:
                yield b"".join(map(ids.__getitem__, pieces))

    return encoded


def _blocks(pieces: Iterable[str], size: int) -> Iterator[list[bytes]]:
    """The pieces as UTF-8, in lists of about ``size`` bytes."""
    block, held = [], 0
    for piece in map(methodcaller("encode", "utf-8", "replace"), list(pieces)):
        block.append(piece)
        held += len(piece)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def _decoder(ranks) -> Callable:
    def decoded(column: pa.Array) -> Iterator[bytes]:
        token_of = merges_of(ranks.value).token
        for ids in column:
            yield b"".join(map(token_of.__getitem__, np.frombuffer(ids.as_py() or b"", dtype="<u4").tolist()))

    return decoded


def replay_merges(pieces: Iterable[bytes], merges: Merges) -> Iterator[bytes]:
    """The ids of every piece, merged over all of them together in rank order, packed as ``<u4``."""
    pieces = [b"", *pieces, b""]
    ends = np.cumsum([len(piece) + 1 for piece in pieces])
    # All pieces in a row: ids, with -1 where a piece ends or a token was merged away.
    ids = np.full(ends[-1], -1, dtype=np.int64)
    letter = np.ones(len(ids), dtype=bool)
    letter[ends - 1] = False
    ids[letter] = merges.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    before, after = np.arange(len(ids)) - 1, np.arange(len(ids)) + 1
    pair = np.r_[merges.of(ids[:-1], ids[1:]), -1]  # rank of the pair that starts here
    places: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def post(ranks: np.ndarray, at: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        starts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)], strict=True):
            if rank not in places:
                places[rank] = []
                heapq.heappush(waiting, rank)
            places[rank].append(at[start:end])

    if (some := np.flatnonzero(pair >= 0)).size:
        post(pair[some], some)
    while waiting:
        rank = heapq.heappop(waiting)
        found = places.pop(rank)
        at = found[0] if len(found) == 1 else np.concatenate(found)
        at = at[pair[at] == rank]  # others changed by an earlier merge
        if len(at) > 1:
            at.sort()
            at = at[np.r_[True, at[1:] != at[:-1]]]
            if rank in merges.overtaken:  # one place in each piece, as another pair may then come first
                piece = np.searchsorted(ends, at, side="right")
                first = np.r_[True, piece[1:] != piece[:-1]]
                if not first.all():
                    post(np.full((~first).sum(), rank), at[~first])
                    at = at[first]
            else:  # of pairs that overlap, as in a run of one letter, every other one
                starts = np.r_[True, after[at[:-1]] != at[1:]]
                index = np.arange(len(at))
                at = at[(index - np.maximum.accumulate(np.where(starts, index, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        follows = after[gone]
        ids[at], ids[gone], pair[gone] = rank, -1, -1
        after[at], before[follows] = follows, at
        touched = np.concatenate((before[at], at))
        pair[touched] = ranks = merges.of(ids[touched], ids[after[touched]])
        if (new := ranks >= 0).any():
            post(ranks[new], touched[new])
    left = ids >= 0
    packed = ids[left].astype("<u4").tobytes()
    stops = (4 * np.cumsum(left)[ends - 1]).tolist()
    for start, stop in zip(stops[:-2], stops[1:-1], strict=True):
        yield packed[start:stop]
