"""Align the tokens that two tokenizers cut the same texts into.

Both token lists tile the bytes of a text, so each is a sorted list of byte ends. The shorter
list is looked up in the longer by galloping: from a near guess the search widens
exponentially until it brackets an end, then halves. Ends found in both lists cut the text
into groups, and the differences of their ranks tell which tokens overlap.

How often a pair of tokens overlaps is counted over the whole corpus. There can't be more
pairs than two fixed vocabularies allow, however large the corpus, so their counts are sent
to the tasks, in blocks of bounded size, and the texts' own links never leave their task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import SPLIT
from .common import save_table, text_chunks

#: Characters of text aligned at once, distinct pairs that a task counts before it hands them on,
#: and pairs sent to the tasks at once (17 bytes each).
CHUNK, COUNTED, SENT = 1_000_000, 1_000_000, 4_000_000

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, pair_links binary"


class Tokenizers:
    """Both tokenizers with the bytes of each token, made from the contents of their files."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        letters = {**{chr(b): b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}}
        letters |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(letters.values())))}
        model = json.loads(byte_level)["model"]
        vocabulary = {token: rank for token, rank in model["vocab"].items() if all(c in letters for c in token)}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level vocabulary must number its tokens in the order of their merges")
        made = {*merged, *(vocabulary[letter] for letter in letters)}
        ranks = {bytes(map(letters.__getitem__, token)): rank for token, rank in vocabulary.items() if rank in made}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.b_bytes = [
            bytes((int(piece[3:5], 16),)) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.lengths = [np.array(list(map(len, table))) for table in (self.a_bytes, self.b_bytes)]
        # Each id as it is written inside a group and at the end of its side of the group.
        self.written = [f"{i}{mark}" for i in range(len(self.a_bytes)) for mark in ",|"]
        self.written += [f"{i}{mark}" for i in range(len(self.b_bytes)) for mark in ",;"]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both token lists of a space and the text; none if it is empty or either changes its bytes."""
        if not text:
            return None
        whole, a, b = f" {text}".encode(), self.a.encode_ordinary(f" {text}"), self.b.encode(text)
        if b"".join(map(self.a_bytes.__getitem__, a)) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return None
        return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)


@lru_cache(maxsize=1)
def tokenizers_of(byte_level: bytes, pieces: bytes) -> Tokenizers:
    """The tokenizers of these files' contents, kept for all tasks of a worker."""
    return Tokenizers(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of a byte-level (A) and a piece vocabulary (B) match up in every whole text.

    Returns ``doc_id``, the number of tokens (``n_a``, ``n_b``), of ``groups`` between common ends and of
    links, which are overlapping tokens; the groups as ``a1,a2|b1;a3|b2,b3``; and the distinct linked
    id pairs (``pairs``, 64-bit integers with A in the upper half) with the number of links of
    each (``pair_links``, unsigned 32-bit). A text that is null, empty or not kept to the byte by
    both vocabularies has no tokens: zeros and empty values. Each of repeated rows is returned.

    The files are local to the calling process; their contents, some MB, are sent to the tasks.
    """
    contents = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            contents.append(file.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _aligner(docs.sparkSession.sparkContext.broadcast(tuple(contents))), ALIGNED
    )


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``pair_links``.

    The count of an id pair is the number of rows that hold it linked. ``count_sum`` adds up the
    counts of a row's links; ``n_best`` is how many of them have the highest count of their A id.
    """
    table = save_table(aligned.withColumn("aligned_row", F.monotonically_increasing_id()), "token-links")
    counts = (
        table.select("pairs").mapInArrow(_counted, "pair long, documents long")
        .groupBy("pair").agg(F.sum("documents").alias("documents"))
    )
    of_a = Window.partitionBy("a")
    rated = save_table(
        counts.withColumn("a", F.shiftright("pair", 32))
        .select("pair", "documents", (F.col("documents") == F.max("documents").over(of_a)).alias("best")),
        "token-links",
    )
    blocks = -(-rated.count() // SENT) or 1
    rows = []
    for block in range(blocks):
        part = rated.where(F.col("pair") % blocks == block).toArrow().sort_by("pair")
        sent = table.sparkSession.sparkContext.broadcast(tuple(c.to_numpy() for c in part.columns))
        rows.append(table.select("aligned_row", "pairs", "pair_links").mapInArrow(_rated(sent), "row long, n_best long, count_sum long"))
    sums = reduce(DataFrame.unionAll, rows).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return table.drop("pairs", "pair_links").join(sums, F.col("aligned_row") == F.col("row")).drop("aligned_row", "row")


def _aligner(contents) -> Callable:
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizers_of(*contents.value)
        for batch in batches:
            start = 0
            for texts in text_chunks(batch.column("text"), CHUNK):
                columns = _align([tokenizers.encode(text) for text in texts], tokenizers)
                ids = batch.column(0).slice(start, len(texts))
                start += len(texts)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=[c.split()[0] for c in ALIGNED.split(", ")])

    return aligned


def gallop(short: np.ndarray, long: np.ndarray, stride: int = 32) -> np.ndarray:
    """For each value of the sorted ``short``, how many values of the sorted ``long`` are smaller.

    The searches run side by side. Every ``stride``-th goes first and tells the others where to start.
    """
    if len(short) <= stride:
        low = np.zeros(len(short), dtype=np.int64)
    else:
        low = np.repeat(gallop(short[::stride], long, stride), stride)[: len(short)]
    high, step, wide = low.copy(), 1, np.arange(len(short))
    while len(wide := wide[high[wide] < len(long)]) and len(wide := wide[long[high[wide]] < short[wide]]):
        low[wide] = high[wide] + 1
        high[wide] = np.minimum(high[wide] + step, len(long))
        step *= 2
    while len(wide := np.flatnonzero(low < high)):
        middle = (low[wide] + high[wide]) // 2
        smaller = long[middle] < short[wide]
        low[wide[smaller]] = middle[smaller] + 1
        high[wide[~smaller]] = middle[~smaller]
    return low


def _align(encoded: list[tuple[np.ndarray, np.ndarray] | None], tokenizers: Tokenizers) -> tuple:
    """The columns of ``ALIGNED`` after the first, for texts given by both their token lists."""
    none = np.zeros(0, dtype=np.int64)
    lists = [[tokens[side] if tokens else none for tokens in encoded] for side in (0, 1)]
    sizes = [np.array(list(map(len, side))) for side in lists]
    ids = [np.concatenate([none, *side]) for side in lists]
    # The texts lie in a row, so both lists of ends grow from one to the next and meet after each.
    ends = [np.cumsum(length[side]) for length, side in zip(tokenizers.lengths, ids, strict=True)]
    s = int(len(ids[1]) < len(ids[0]))  # the shorter list
    rank = gallop(ends[s], ends[1 - s])
    common = ends[1 - s][rank] == ends[s]
    # A token overlaps all from the one after its start to the one that reaches its end.
    first = np.r_[0, rank + common][:-1]
    overlaps = rank - first + 1
    one = np.repeat(np.arange(len(rank)), overlaps)
    other = np.arange(len(one)) + np.repeat(first - np.cumsum(overlaps) + overlaps, overlaps)
    a, b = (one, other) if s == 0 else (other, one)
    text_of = np.repeat(np.arange(len(encoded)), sizes[s])
    n_links = np.bincount(text_of, overlaps, len(encoded)).astype(np.int64)
    n_groups = np.bincount(text_of[common], minlength=len(encoded))

    pair = ids[0][a] << 32 | ids[1][b]
    links = np.r_[0, np.cumsum(n_links)]
    pairs, pair_links = [], []
    for start, stop in zip(links[:-1].tolist(), links[1:].tolist(), strict=True):
        distinct, times = np.unique(pair[start:stop], return_counts=True)
        pairs.append(distinct.tobytes())
        pair_links.append(times.astype("<u4").tobytes())

    # Write the groups: each side's tokens go behind all those of earlier groups.
    last = [None, None]
    last[s], last[1 - s] = np.flatnonzero(common), rank[common]
    written = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
    for side, before in ((0, np.r_[0, last[1] + 1]), (1, last[0] + 1)):
        closes = np.zeros(len(ids[side]), dtype=bool)
        closes[last[side]] = True
        group = np.cumsum(closes) - closes
        entry = ids[side] + side * len(tokenizers.a_bytes)
        written[np.arange(len(group)) + before[group]] = 2 * entry + closes
    written = list(map(tokenizers.written.__getitem__, written.tolist()))
    tokens = np.r_[0, np.cumsum(sizes[0] + sizes[1])].tolist()
    groups = ["".join(written[start:stop])[:-1] for start, stop in zip(tokens[:-1], tokens[1:], strict=True)]
    return sizes[0], sizes[1], n_groups, n_links, groups, pa.array(pairs, pa.binary()), pa.array(pair_links, pa.binary())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct pair of a task's texts with the number of texts that hold it."""
    pairs, documents, waiting = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), []

    def combined() -> tuple[np.ndarray, np.ndarray]:
        found, times = np.unique(np.concatenate(waiting), return_counts=True)
        both, at = np.unique(np.concatenate((pairs, found)), return_inverse=True)
        return both, np.bincount(at, np.concatenate((documents, times)), len(both)).astype(np.int64)

    held = 0
    for batch in batches:
        for packed in batch.column(0):
            waiting.append(np.frombuffer(packed.as_py(), dtype=np.int64))
            held += len(waiting[-1])
            if held < COUNTED:
                continue
            pairs, documents = combined()
            waiting, held = [], 0
            if len(pairs) > COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])
                pairs = documents = np.zeros(0, dtype=np.int64)
    if waiting:
        pairs, documents = combined()
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])


def _rated(sent) -> Callable:
    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = sent.value
        for batch in batches:
            packed = [[v.as_py() for v in batch.column(c)] for c in (1, 2)]
            row = np.repeat(np.arange(batch.num_rows), [len(p) // 8 for p in packed[0]])
            pair, links = np.frombuffer(b"".join(packed[0]), dtype=np.int64), np.frombuffer(b"".join(packed[1]), dtype="<u4")
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            here = known[at] == pair if len(known) else np.zeros(len(pair), dtype=bool)
            row, links, at = row[here], links[here].astype(np.int64), at[here]
            sums = [np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2)]
            np.add.at(sums[0], row, links * best[at])
            np.add.at(sums[1], row, links * documents[at])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], names=["row", "n_best", "count_sum"])

    return rated
