"""Find passages of benchmark items in documents, whole or slightly changed.

For every item length, a window of as many words slides over a document. Windows that can't
share enough word shingles with any item are passed over, which loses none. The others get a
SimHash fingerprint, whose blocks are looked up in an index of the items' fingerprints; that
finds every item within the radius. The exact similarity of the weighted shingles decides.

All of it happens beside each text, so documents are never shuffled. The items are sent to
every task in blocks of bounded size; a larger benchmark takes more passes, not more memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import save_table, words_of

#: Bits by which the fingerprints of a window and an item may differ. At a similarity of 0.8
#: fewer than one in 100,000 pairs differ in more, for items of any length.
RADIUS = 23
#: Fingerprints within the radius differ in at most one bit of some block of these widths.
WIDTHS = (6, 6, 6, 6, 5, 5, 5, 5, 5, 5, 5, 5)
SHIFTS = np.cumsum((0, *WIDTHS[:-1])).tolist()
LEAKS = "doc_id long, item_id long, first_word int, n_words int, similarity double"
FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8, block_bytes: int = 4 << 20
) -> DataFrame:
    """A row for each document and benchmark item that it holds.

    ``doc_id``, ``item_id``, ``first_word`` and ``n_words`` of a window that holds it, and their
    weighted Jaccard ``similarity`` of word shingles, at least the one asked for.

    An item of fewer than ``shingle`` words is a single shingle, so it is found wherever exactly
    these words follow each other. Items without words, with a null text or a null item_id, and
    null or empty texts give no rows. Repeated items and documents are each reported.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [ids.mapInArrow(_report(index), LEAKS) for index in _indexes(benchmark, shingle, similarity, block_bytes)]
    return reduce(DataFrame.unionAll, found)


def drop_leaking(
    docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8, block_bytes: int = 4 << 20
) -> DataFrame:
    """``docs`` without the rows in which ``find_leaks`` finds an item, rows with a null doc_id included.

    A benchmark of several blocks is looked up one block after the other, so a task never holds more
    than one. The documents are then saved once, to tell repeated rows apart.
    """
    indexes = list(_indexes(benchmark, shingle, similarity, block_bytes))
    if len(indexes) == 1:
        return docs.mapInArrow(_clean(indexes[0]), docs.schema)
    row = f"row_{uuid4().hex}"
    table = save_table(docs.withColumn(row, F.monotonically_increasing_id()), "decontamination")
    texts = table.select(F.col(row).alias("doc_id"), "text")
    leaking = reduce(DataFrame.unionAll, (texts.mapInArrow(_report(index), LEAKS) for index in indexes)).select(F.col("doc_id").alias(row))
    return table.join(leaking.distinct(), row, "left_anti").select(*docs.columns)


def _indexes(benchmark: DataFrame, shingle: int, similarity: float, block_bytes: int) -> Iterator:
    """Broadcast indexes over the items, each of about ``block_bytes`` of text."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "item_id is not null and text is not null"
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield items.sparkSession.sparkContext.broadcast(LeakIndex([(r.item_id, r.text) for r in part], shingle, similarity))


def _report(index) -> Callable:
    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, *leak)
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                for leak in index.value.leaks(words_of(text.as_py()))
            ]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "item_id", "first_word", "n_words", "similarity"],
            )

    return reported


def _clean(index) -> Callable:
    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([not index.value.leaks(words_of(t.as_py())) for t in texts], pa.bool_()))

    return cleaned


class LeakIndex:
    """Benchmark items by the blocks of their fingerprints and by their word shingles."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, similarity: float) -> None:
        self.shingle, self.similarity = shingle, similarity
        self.number: dict[bytes, int] = {}  # of the words of items, from 1
        short: dict[int, list[tuple[int, int]]] = {}  # key and id of the items of each length below a shingle's
        self.ids, self.keys, lengths = [], [], []
        for item, text in items:
            words = words_of(text)
            numbers = np.array([self.number.setdefault(w, len(self.number) + 1) for w in words], dtype=np.uint64)
            if len(words) >= shingle:
                self.ids.append(item)
                self.keys.append(_keys(numbers, shingle))
                lengths.append(len(words))
            elif words:
                short.setdefault(len(words), []).append((int(_keys(numbers, len(words))[0]), item))
        self.short = {
            size: (np.array([key for key, _ in some], dtype=np.uint64), [item for _, item in some])
            for size, some in ((size, sorted(some)) for size, some in short.items())
        }
        self.counts = [Counter(keys.tolist()) for keys in self.keys]
        self.lengths = np.array(lengths, dtype=np.int64)
        self.known = np.unique(np.concatenate(self.keys)) if self.keys else np.zeros(0, dtype=np.uint64)
        marks = [_majority(_spread(keys).sum(axis=0, dtype=np.int64), len(keys)) for keys in self.keys]
        self.marks = np.array(marks, dtype=np.uint64)
        self.items, self.values = [], []  # for each block: items by length and each value within a bit of theirs
        for shift, width in zip(SHIFTS, WIDTHS, strict=True):
            ball = _block(self.marks, shift, width)[:, None] ^ np.array([0, *(1 << b for b in range(width))])
            value = (self.lengths[:, None] << 6 | ball).ravel()
            order = np.argsort(value, kind="stable")
            self.items.append(order // (width + 1))
            self.values.append(value[order])

    def leaks(self, words: list[bytes]) -> list[tuple[int, int, int, float]]:
        """Item, first word, number of words and similarity of each item that the words hold."""
        numbers = np.fromiter(map(self.number.get, words, repeat(0)), dtype=np.uint64, count=len(words))
        short = [leak for size in self.short if size <= len(words) for leak in self._short_leaks(numbers, size)]
        if not self.ids or len(words) < self.shingle:
            return short
        keys = _keys(numbers, self.shingle)
        maybe = np.flatnonzero(keys)
        at = np.minimum(np.searchsorted(self.known, keys[maybe]), len(self.known) - 1)
        shared = np.zeros(len(keys) + 1, dtype=np.int64)
        shared[maybe + 1] = self.known[at] == keys[maybe]
        if not shared.any():
            return short
        shared = np.cumsum(shared)
        windows = []
        for length in np.unique(self.lengths).tolist():
            size = length - self.shingle + 1  # shingles of an item, and of a window unless the text is shorter
            own = min(size, len(keys))
            least = self.similarity * (size + own) / (1 + self.similarity) - 1e-9
            starts = np.flatnonzero(shared[own:] - shared[: len(shared) - own] >= least)
            windows.append(np.stack([starts, starts + own, np.full(len(starts), length)]))
        start, end, length = np.concatenate(windows, axis=1)
        found: dict[int, tuple[int, int, int, float]] = {}
        order = np.argsort(start, kind="stable")
        for at in range(0, len(order), 10_000):  # bounds the memory for a very long text
            part = order[at : at + 10_000]
            self._compare(keys, start[part], end[part], length[part], found)
        return short + list(found.values())

    def _short_leaks(self, numbers: np.ndarray, size: int) -> list[tuple[int, int, int, float]]:
        """Leaks of the items of ``size`` words, fewer than a shingle has, each where it stands first."""
        known, items = self.short[size]
        keys = _keys(numbers, size)
        here = np.flatnonzero(known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys)
        found, first = np.unique(keys[here], return_index=True)
        return [
            (items[i], start, size, 1.0)
            for key, start in zip(found, here[first].tolist(), strict=True)
            for i in range(np.searchsorted(known, key, "left"), np.searchsorted(known, key, "right"))
        ]

    def _compare(self, keys: np.ndarray, start: np.ndarray, end: np.ndarray, length: np.ndarray, found: dict) -> None:
        """Add to ``found`` the items like the windows, each from one shingle to before another."""
        first = start.min()
        ones = np.zeros((end.max() - first + 1, 64), dtype=np.int32)
        np.cumsum(_spread(keys[first : end.max()]), axis=0, out=ones[1:])
        marks = _majority(ones[end - first] - ones[start - first], (end - start)[:, None])
        pairs = []
        for items, values, shift, width in zip(self.items, self.values, SHIFTS, WIDTHS, strict=True):
            wanted = length << 6 | _block(marks, shift, width)
            low = np.searchsorted(values, wanted, "left")
            many = np.searchsorted(values, wanted, "right") - low
            window = np.repeat(np.arange(len(start)), many)
            item = items[np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(window))]
            distance = np.bitwise_count(marks[window] ^ self.marks[item]).astype(np.int64)
            pairs.append(np.stack([item, distance, window])[:, distance <= RADIUS])
        pairs = np.concatenate(pairs, axis=1)
        for item, _, window in sorted(set(zip(*pairs.tolist(), strict=True))):
            if item in found:
                continue
            at, to = int(start[window]), int(end[window])
            shared = (Counter(keys[at:to].tolist()) & self.counts[item]).total()
            likeness = shared / (to - at + len(self.keys[item]) - shared)
            if likeness >= self.similarity:
                found[item] = (self.ids[item], at, to - at + self.shingle - 1, likeness)


def _keys(numbers: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit key of every ``size`` words in a row; 0 if one of them is in no item."""
    n = len(numbers) - size + 1
    unknown = np.r_[0, np.cumsum(numbers == 0)]
    keys = np.zeros(n, dtype=np.uint64)
    at = np.flatnonzero(unknown[size:] == unknown[:n])
    for i in range(size):
        keys[at] += numbers[at + i] * FACTORS[i % 64]
    return keys


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spread(keys: np.ndarray) -> np.ndarray:
    """The 64 bits of the hash of every key, as rows."""
    return np.unpackbits(_mix(keys).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _majority(ones: np.ndarray, of: np.ndarray | int) -> np.ndarray:
    """Fingerprint with the bits that are set in over half of the hashes, on the last axis."""
    return np.packbits(2 * ones > of, axis=-1, bitorder="little").view("<u8")[..., 0].astype(np.uint64)


def _block(marks: np.ndarray, shift: int, width: int) -> np.ndarray:
    return (marks >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64)
