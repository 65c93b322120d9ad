"""Score texts by an interpolated modified Kneser-Ney bigram model of a corpus.

Tasks count word pairs of many texts at once and send packed arrays of hashes, not rows, to the
task that owns a part of the pairs. It stores them below the shared folder as sorted hash arrays.
Scoring tasks map these files into memory and read the pages they need, so a model may be larger
than any worker's memory. Words that begin very many pairs are spread over several parts.
"""

from __future__ import annotations

import io
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_folder
from .common import text_chunks, words_of

#: What begins and ends a text; no word holds a blank.
START, END = b" ", b"\n"
#: Characters of text counted or scored at once, and bytes of text for each part of a model.
CHUNK, PART_BYTES = 12_000_000, 8_000_000
#: Documents looked at, at most, to see which words begin very many pairs. It only shares out work.
LOOKED_AT = 2_000


@dataclass
class Model:
    """Where the arrays of a model lie, and its totals."""

    folder: str
    parts: int
    spread: dict[int, int]  # hashes of words that begin very many pairs, and over how many parts
    pair_files: dict[int, str] = field(default_factory=dict)  # by part
    word_files: dict[int, str] = field(default_factory=dict)
    tokens: int = 0  # in training, ends of texts included
    words: int = 0  # distinct tokens
    pairs: int = 0  # distinct pairs
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))  # by count, 3 for more
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))  # by number of words before it
    unseen: float = 1.0  # probability of a word that training lacks

    def part_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        part = first % np.uint64(self.parts)
        for word, width in self.spread.items():
            at = np.flatnonzero(first == np.uint64(word))
            part[at] = (part[at] + second[at] % np.uint64(width)) % np.uint64(self.parts)
        return part.astype(np.int64)


def train(docs: DataFrame) -> Model:
    """Count the words and pairs of all texts in ``text`` and store a model of them.

    A null or empty text has no words but an end. A table without rows gives a model that
    knows no word.
    """
    texts = docs.select("text")
    size, rows = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    parts = (size or 0) // PART_BYTES + 1
    model = Model(new_run_folder(docs.sparkSession, "language-model"), parts, _spread(texts, rows, parts))
    counted = texts.mapInArrow(_count_pairs(model), "part long, first binary, second binary, n binary")
    merged = counted.groupBy("part").applyInArrow(_merge_pairs(model), _MERGED)
    stored = merged.groupBy("part").applyInArrow(_merge_words(model, rows), _MERGED)
    totals = {True: np.zeros(6, dtype=np.int64), False: np.zeros(6, dtype=np.int64)}
    for row in stored.select("part", "of_words", "file", "totals").collect():  # two rows for each part at most
        (model.word_files if row.of_words else model.pair_files)[row.part] = row.file
        totals[row.of_words] += np.array(row.totals)
    model.pairs = int(totals[False][4])
    model.words, model.tokens = (int(x) for x in totals[True][4:])
    model.pair_discounts, model.word_discounts = _discounts(totals[False]), _discounts(totals[True])
    once, twice = totals[True][:2]
    held = model.word_discounts[1:] @ np.array([once, twice, model.words - once - twice]) if model.words else 1.0
    model.unseen = float(held / max(model.pairs, 1) / (model.words + 1))
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Probability of every text: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``score`` is the model's log10 probability of the words and the end of the text, and
    ``base_score`` that of an add-one model of single words; ``n_known`` tokens occur in training.
    ``10 ** (-score / n_tokens)`` is the perplexity. A null or empty text is just an end.
    Repeated rows and those with a null doc_id are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scores(shared), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


_MERGED = "part long, word binary, n binary, of_words boolean, file string, totals array<long>"
_MERGED_ARROW = pa.schema([
    ("part", pa.int64()), ("word", pa.binary()), ("n", pa.binary()),
    ("of_words", pa.bool_()), ("file", pa.string()), ("totals", pa.list_(pa.int64())),
])


def _spread(texts: DataFrame, rows: int, parts: int) -> dict[int, int]:
    """Words that begin more pairs than a quarter of a part, so at most four for each part."""
    if parts == 1:
        return {}
    some = texts.sample(min(1.0, LOOKED_AT / rows), seed=7)
    counts = some.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")).groupBy("word").count()
    top = counts.orderBy(F.desc("count")).limit(4 * parts).collect()
    total = max(1, counts.agg(F.sum("count")).first()[0] or 0)
    shares = {xxhash.xxh64_intdigest(r["word"].encode()): r["count"] / total * parts for r in top}
    return {word: min(parts, int(4 * share) + 1) for word, share in shares.items() if share > 0.25}


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and more, from how many things were counted 1 to 4 times."""
    one, two, three, four = (max(int(x), 1) for x in counts[:4])
    y = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], 0, [0, 1, 2, 3])


class _Numbers(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def _tokenised(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, the texts as indexes into them, and where each text starts."""
    number = _Numbers({START: 0, END: 1})
    runs = [np.fromiter(map(number.__getitem__, (START, *words_of(t), END)), dtype=np.int64) for t in texts]
    starts = np.cumsum([0, *(len(run) for run in runs)])[:-1]
    return np.array([xxhash.xxh64_intdigest(w) for w in number], dtype=np.uint64), np.concatenate(runs), starts


def _pairs(run: np.ndarray) -> np.ndarray:
    """Every token but the starts with the one before it, in one integer; ``run`` is of whole texts."""
    pairs = run[:-1] << 32 | run[1:]
    return pairs[run[1:] != 0]


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(29))


def _starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, dtype=np.int64)


def _count_pairs(model: Model) -> Callable:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text"), CHUNK):
                words, run, _ = _tokenised(texts)
                pairs = np.sort(_pairs(run))
                starts = _starts(pairs)
                n = np.diff(np.r_[starts, len(pairs)]).astype("<u4")
                first, second = words[pairs[starts] >> 32], words[pairs[starts] & 0xFFFFFFFF]
                part = model.part_of(first, second)
                order = np.argsort(part, kind="stable")
                cuts = np.r_[_starts(part[order]), len(order)].tolist()
                rows = [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(part[r[0]]) for r in rows], pa.int64())]
                    + [pa.array([column[r].tobytes() for r in rows], pa.binary()) for column in (first, second, n)],
                    names=["part", "first", "second", "n"],
                )

    return counted


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in column if x.is_valid] or [np.zeros(0, kind)])


def _merge_pairs(model: Model) -> Callable:
    """Stores the pairs of a part and passes on what they say of their words, in packed rows for each part."""

    def merged(table: pa.Table) -> pa.Table:
        first, second, n = (_joined(table[c], kind) for c, kind in (("first", "<u8"), ("second", "<u8"), ("n", "<u4")))
        keys = _pair_keys(first, second)
        order = np.argsort(keys)
        keys = keys[order]
        starts = _starts(keys)
        n = np.add.reduceat(n[order].astype(np.int64), starts)
        keys, first, second = keys[starts], first[order[starts]], second[order[starts]]
        file = _store(model.folder, {"once": keys[n == 1], "more": keys[n > 1], "n": n[n > 1]})
        # For each word: its pairs' total, how many of them came once, twice and more often; words before it.
        about = np.zeros((2 * len(n), 5), dtype=np.uint32)  # a part has far fewer than 2**32 tokens
        about[: len(n), 0] = n
        about[np.arange(len(n)), np.minimum(n, 3)] = 1
        about[len(n) :, 4] = 1
        words, about = _summed(np.concatenate((first, second)), about)
        part = (words % np.uint64(model.parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.r_[_starts(part[order]), len(order)].tolist()
        number = table["part"][0].as_py()
        totals = [*(int((n == i).sum()) for i in range(1, 5)), len(n), int(n.sum())]
        rows = [{"part": number, "of_words": False, "file": file, "totals": totals}]
        for a, b in zip(cuts, cuts[1:], strict=False):
            at = order[a:b]
            rows.append({"part": int(part[at[0]]), "word": words[at].tobytes(), "n": about[at].astype("<u4").tobytes()})
        return pa.Table.from_pylist(rows, schema=_MERGED_ARROW)

    return merged


def _summed(words: np.ndarray, about: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(words)
    starts = _starts(words[order])
    return words[order[starts]], np.add.reduceat(about[order], starts, axis=0)


def _merge_words(model: Model, texts: int) -> Callable:
    """Stores the words of a part. Every word but an end comes before another, so its pairs count it."""

    def merged(table: pa.Table) -> pa.Table:
        rows = table.filter(table["file"].is_valid()).to_pylist()
        words = _joined(table["word"], "<u8")
        if len(words):
            words, about = _summed(words, _joined(table["n"], "<u4").astype(np.int64).reshape(-1, 5))
            about[words == np.uint64(xxhash.xxh64_intdigest(END)), 0] = texts
            names = ("count", "once", "twice", "often", "before")
            file = _store(model.folder, {"word": words} | {name: about[:, i] for i, name in enumerate(names)})
            token = words != np.uint64(xxhash.xxh64_intdigest(START))
            before = about[token, 4]
            totals = [*(int((before == i).sum()) for i in range(1, 5)), int(token.sum()), int(about[token, 0].sum())]
            rows.append({"part": table["part"][0].as_py(), "of_words": True, "file": file, "totals": totals})
        return pa.Table.from_pylist(rows, schema=_MERGED_ARROW)

    return merged


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _store(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays as files of their own under a new name, which only a task that succeeds reports."""
    system, path = _filesystem(folder)
    name = uuid.uuid4().hex
    system.create_dir(path)
    for key, values in arrays.items():
        if values.dtype == np.int64:
            values = values.astype(np.min_scalar_type(values.max(initial=0)))
        header = io.BytesIO()
        np.lib.format.write_array_header_1_0(header, np.lib.format.header_data_from_array_1_0(values))
        with system.open_output_stream(f"{path}/{name}-{key}.npy") as out:
            out.write(header.getvalue())
            out.write(np.ascontiguousarray(values).view(np.uint8))
    return name


@lru_cache(maxsize=4096)
def _stored(folder: str, name: str, key: str) -> np.ndarray:
    """A stored array, mapped into memory; from a remote store, through a file that goes when it is closed."""
    system, path = _filesystem(folder)
    path = f"{path}/{name}-{key}.npy"
    if isinstance(system, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    copy, target = tempfile.mkstemp(suffix=".npy")
    try:
        with os.fdopen(copy, "wb") as out, system.open_input_stream(path) as source:
            while piece := source.read(1 << 24):
                out.write(piece)
        return np.load(target, mmap_mode="r")
    finally:
        os.unlink(target)  # the map keeps the pages


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands among sorted ones, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _by_part(part: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Indexes of the keys of each part, in key order, so that files are read from front to back."""
    order = np.lexsort((keys, part))
    cuts = np.r_[_starts(part[order]), len(order)].tolist()
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield int(part[order[a]]), order[a:b]


def _about_words(model: Model, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its count, its probability whatever comes before, and what its pairs leave to others."""
    count = np.zeros(len(words), dtype=np.int64)
    alone = np.full(len(words), model.unseen)
    left = np.ones(len(words))
    for part, rows in _by_part((words % np.uint64(model.parts)).astype(np.int64), words):
        if part not in model.word_files:
            continue
        load = lambda key, file=model.word_files[part]: _stored(model.folder, file, key)
        at, known = _found(load("word"), words[rows])
        at, rows = at[known], rows[known]
        count[rows] = load("count")[at]
        before = load("before")[at].astype(np.int64)
        alone[rows] += (before - model.word_discounts[np.minimum(before, 3)]) / max(model.pairs, 1)
        taken = sum(d * load(key)[at] for d, key in zip(model.pair_discounts[1:], ("once", "twice", "often"), strict=True))
        left[rows] = np.where(taken > 0, taken / np.maximum(count[rows], 1), 1.0)
    return count, alone, left


def _pair_counts(model: Model, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    keys, n = _pair_keys(first, second), np.zeros(len(first), dtype=np.int64)
    for part, rows in _by_part(model.part_of(first, second), keys):
        if part in model.pair_files:
            file, wanted = model.pair_files[part], keys[rows]
            n[rows[_found(_stored(model.folder, file, "once"), wanted)[1]]] = 1
            at, known = _found(_stored(model.folder, file, "more"), wanted)
            n[rows[known]] = _stored(model.folder, file, "n")[at[known]]
    return n


def _scores(shared) -> Callable:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            parts = [_score_texts(model, texts) for texts in text_chunks(batch.column("text"), CHUNK // 3)]
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.zeros(0)] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    return scored


def _score_texts(model: Model, texts: list[str]) -> tuple[np.ndarray, ...]:
    words, run, starts = _tokenised(texts)
    count, alone, left = _about_words(model, words)
    pairs, which = np.unique(_pairs(run), return_inverse=True)
    first, second = pairs >> 32, pairs & 0xFFFFFFFF
    n = _pair_counts(model, words[first], words[second])
    own = (n - model.pair_discounts[np.minimum(n, 3)]) / np.maximum(count[first], 1)
    likely = np.log10(own + left[first] * alone[second])
    base = np.log10((count + 1) / (model.tokens + model.words + 1))
    tokens = run[run != 0]
    starts = starts - np.arange(len(starts))  # without the start of each text before it
    return (
        np.diff(np.r_[starts, len(tokens)]),
        np.add.reduceat((count[tokens] > 0).astype(np.int64), starts),
        np.add.reduceat(base[tokens], starts),
        np.add.reduceat(likely[which], starts),
    )
