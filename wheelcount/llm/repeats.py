"""Remove long passages that stand anywhere else in the corpus, to the byte.

Every window of the least length is named by its anchor: the short string inside it whose
hash is smallest. Equal windows have equal anchors, so only texts around equal anchors need
comparing, and windows in a row with one anchor travel together as a stretch. Equal stretches
are merged first, which leaves little of a repetitive corpus.

The different stretches around an anchor go into a run-length index: the Burrows-Wheeler
transform of their text, with samples where its runs begin and end. Only there is the longest
match with a neighbour in suffix order measured. Between samples it shrinks by one at each
byte, so the matching statistics of the whole text follow in one pass over it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import save_table, text_chunks

#: Bytes of an anchor, bytes of text looked at at once, and bytes of stretches in one index.
ANCHOR, PIECE, INDEXED = 32, 1 << 21, 1 << 21
#: Different stretches around one anchor beyond which each of their windows is compared by its hash,
#: as an index holds all stretches around an anchor.
CROWDED = 4_000

_RANDOM = np.random.default_rng(11)
LETTERS = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64)
FACTORS = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every document without the bytes of any string of ``length`` bytes that also starts elsewhere.

    Texts are taken as UTF-8 bytes, null as empty. A string counts wherever else it starts, in the
    same document too, and strings are judged in the texts as given. ``length`` is from 64 to 60,000.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes left, in
    which a character may be cut. Of repeated rows, each is returned, and each repeats the others.
    """
    scanned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scanned(length), "doc_id long, n_bytes long, packed binary, stretches binary"
    )
    table = save_table(scanned.withColumn("row", F.monotonically_increasing_id()), "repeats")
    stretches = table.select("row", "stretches").mapInArrow(_unpacked, "row long, place long, anchor long, digest long")

    counts = stretches.groupBy("anchor", "digest").agg(F.count("*").alias("copies"))
    around = counts.groupBy("anchor").agg(F.count("*").alias("different"), F.sum("copies").alias("all")).where("all > 1")
    known = counts.join(around.drop("all"), "anchor")
    found = save_table(stretches.join(known, ["anchor", "digest"]), "repeats")

    # A stretch that has a copy repeats as a whole. Others may share windows with different ones.
    different = found.where("different > 1")
    one_each = different.where("copies > 1").groupBy("anchor", "digest", "different").agg(
        F.min("row").alias("row"), F.min_by("place", "row").alias("place"), F.lit(False).alias("alone")
    )
    compared = different.where("copies = 1").withColumn("alone", F.lit(True)).select(*one_each.columns).unionByName(one_each)
    wanted = compared.groupBy("row").agg(
        F.collect_list(F.struct("place", "anchor", "alone", (F.col("different") > CROWDED).alias("crowded"))).alias("wanted")
    )
    cut = table.select("row", "packed").join(wanted, "row").mapInArrow(
        _cut(length), "row long, place long, anchor long, alone boolean, crowded boolean, bytes binary"
    )
    matched = save_table(
        cut.repartition("anchor", F.when(F.col("crowded"), F.col("row")))
        .sortWithinPartitions("crowded", "anchor")
        .mapInArrow(_matched(length), "row long, place long, alone boolean, high long, low long"),
        "repeats",
    )
    windows = matched.where("high is not null")
    again = windows.groupBy("high", "low").agg(F.count("*").alias("copies")).where("copies > 1")
    repeated = (
        found.where("copies > 1").select("row", "place")
        .unionAll(matched.where("high is null").select("row", "place"))
        .unionAll(windows.where("alone").join(again, ["high", "low"]).select("row", "place"))
    )
    spans = repeated.groupBy("row").agg(F.collect_list("place").alias("places"))
    return table.select("row", "doc_id", "n_bytes", "packed").join(spans, "row", "left").mapInArrow(
        _kept(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def hash_strings(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the string of ``length`` bytes that starts at each byte, where it fits."""
    hashes, covered = LETTERS[data], 1
    while covered < length:  # doubles the strings; the last step may overlap
        step = min(covered, length - covered)
        first = hashes[: len(hashes) - step]
        hashes = (first ^ first >> np.uint64(29)) * FACTORS[step % 64] + hashes[step:]
        covered += step
    return hashes ^ hashes >> np.uint64(32)


def sliding_first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbours is, the first of equal ones; the lower 24 bits don't count."""
    tagged = values & np.uint64(0xFFFFFFFFFF000000) | np.arange(len(values), dtype=np.uint64)
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = tagged
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(down[:count], up[width - 1 :][:count]) & np.uint64(0xFFFFFF)).astype(np.int64)


def _places(start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where a stretch starts and how many windows it has, in one integer."""
    return start.astype(np.int64) << 16 | windows.astype(np.int64)


def _scanned(length: int) -> Callable:
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            start = 0
            for texts in text_chunks(batch.column("text"), PIECE):
                texts = [text.encode("utf-8", "replace") for text in texts]
                sizes = np.array(list(map(len, texts)))
                found = np.concatenate([_NO_STRETCH, *stretches_of(b"".join(texts), sizes, length)])
                ends = np.searchsorted(found["text"], np.arange(len(texts)), side="right").tolist()
                found = found[["place", "anchor", "digest"]].astype(_STRETCH)
                packed = [found[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False)]
                columns = batch.column(0).slice(start, len(texts)), pa.array(sizes), *(
                    pa.array(values, pa.binary()) for values in (list(map(pack, texts)), packed)
                )
                start += len(texts)
                yield pa.RecordBatch.from_arrays(list(columns), names=["doc_id", "n_bytes", "packed", "stretches"])

    return scanned


_STRETCH = np.dtype([("place", "<i8"), ("anchor", "<i8"), ("digest", "<i8")])
_NO_STRETCH = np.zeros(0, dtype=[("text", "<i8"), *_STRETCH.descr])


def stretches_of(texts: bytes, sizes: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """The stretches of texts that lie in a row: number of the text, place in it, anchor's hash and digest.

    Long texts are looked at in pieces; a stretch may be cut there, which loses no window.
    """
    data, ends = np.frombuffer(texts, dtype=np.uint8), np.cumsum(sizes)
    for low in range(0, len(data) - length + 1, PIECE):
        piece = data[low : low + PIECE + length - 1]
        hashes = hash_strings(piece, ANCHOR)
        least = sliding_first_least(hashes, length - ANCHOR + 1)
        # A window ends in the text in which it starts, or it is none.
        first, last = np.searchsorted(ends, (low, low + len(least) - 1), side="right")
        stops = np.clip(ends[first : last + 1] - low, 0, len(least))
        text = np.repeat(np.arange(first, last + 1), np.diff(np.r_[0, stops]))
        inside = np.flatnonzero(np.arange(low + length, low + length + len(least)) <= ends[text])
        if not len(inside):
            continue
        least, text = least[inside], text[inside]
        first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
        windows = np.diff(np.r_[first, len(inside)])
        starts = inside[first]
        view, digest = memoryview(piece), xxhash.xxh3_64_intdigest
        spans = zip(starts.tolist(), (starts + windows + length - 1).tolist(), strict=True)
        found = np.zeros(len(first), dtype=_NO_STRETCH.dtype)
        found["text"] = text[first]
        found["place"] = _places(starts + low - (ends - sizes)[text[first]], windows)
        found["anchor"] = hashes[least[first]].view(np.int64)
        found["digest"] = np.array([digest(view[a:b]) for a, b in spans], dtype=np.uint64).view(np.int64)
        yield found


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = batch.column(1).to_pylist()
        for low in range(0, len(packed), 1000):
            some = packed[low : low + 1000]
            found = np.frombuffer(b"".join(some), dtype=_STRETCH)
            row = np.repeat(batch.column(0).to_numpy()[low : low + 1000], [len(p) // _STRETCH.itemsize for p in some])
            columns = row, *(np.ascontiguousarray(found[name]) for name in _STRETCH.names)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["row", *_STRETCH.names])


def _cut(length: int) -> Callable:
    """The bytes of the wanted stretches of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row, packed, wanted in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text = unpack(packed)
                place, anchor, alone, crowded = zip(*(w.values() for w in wanted), strict=True)
                parts = [text[p >> 16 : (p >> 16) + (p & 0xFFFF) + length - 1] for p in place]
                yield pa.RecordBatch.from_pydict(
                    {"row": [row] * len(place), "place": place, "anchor": anchor, "alone": alone, "crowded": crowded, "bytes": parts}
                )

    return cut


def _matched(length: int) -> Callable:
    """Windows that repeat, as places; those of crowded anchors come with a hash of 128 bits instead."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row, place, anchor, alone, crowded, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if crowded:
                    digests = [xxhash.xxh3_128_digest(part[i : i + length]) for i in range(place & 0xFFFF)]
                    hashes = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
                    yield _batch(row, _places((place >> 16) + np.arange(len(hashes)), np.ones(len(hashes))), alone, *hashes.T)
                    continue
                if anchor != last and size >= INDEXED:
                    yield _batch(*_repeated(held, length))
                    held, size = [], 0
                last = anchor
                held.append((row, place, alone, part))
                size += len(part)
        if held:
            yield _batch(*_repeated(held, length))

    return matched


def _batch(row, place: np.ndarray, alone: bool = True, high=None, low=None) -> pa.RecordBatch:
    """Rows with these values; a single value counts for all of them."""
    count = len(place)
    hashes = (pa.nulls(count, pa.int64()) if h is None else pa.array(np.ascontiguousarray(h)) for h in (high, low))
    columns = pa.array(np.broadcast_to(row, count).copy()), pa.array(place), pa.array(np.full(count, alone)), *hashes
    return pa.RecordBatch.from_arrays(list(columns), names=["row", "place", "alone", "high", "low"])


def _repeated(held: list[tuple], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of the windows of stretches without a copy that match elsewhere among those held."""
    rows, places, alone, parts = zip(*held, strict=True)
    rows, places, alone = np.array(rows), np.array(places), np.array(alone)
    index = RunLengthIndex(np.frombuffer(b"\xff".join(parts) + b"\xff", dtype=np.uint8))  # no byte of UTF-8
    longest = index.matching_statistics()
    starts = np.cumsum([0, *(len(part) + 1 for part in parts[:-1])])[alone]
    windows = places[alone] & 0xFFFF
    of = np.repeat(np.arange(len(windows)), windows)
    step = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    hit = np.flatnonzero(longest[starts[of] + step] >= length)
    first = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(of[hit]) != 0)][: len(hit)])
    of, step = of[hit[first]], step[hit[first]]
    return rows[alone][of], _places((places[alone][of] >> 16) + step, np.diff(np.r_[first, len(hit)]))


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of a text that doesn't end in a zero byte.

    Both ends of each run are sampled. A sample is a text position and its longest common
    prefix with the neighbour in suffix order beyond the run: the one before for a run's
    first suffix, the one after for its last.
    """

    def __init__(self, text: np.ndarray) -> None:
        self.size = len(text)
        padded = np.r_[text, np.zeros(15, dtype=np.uint8)].astype(np.uint64)
        self.eight = np.zeros(self.size + 8, dtype=np.uint64)  # the next eight bytes as one number
        for i in range(8):
            self.eight = self.eight << np.uint64(8) | padded[i : i + len(self.eight)]
        order = self._suffix_order()
        before = np.where(order > 0, text[order - 1], -1).astype(np.int16)  # the transform
        run = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        self.letters, self.lengths = before[run], np.diff(np.r_[run, self.size])
        common = np.r_[0, self._common_prefix(order[run[1:]], order[run[1:] - 1]), 0]
        self.first = order[run], common[:-1]
        self.last = order[np.r_[run[1:], self.size] - 1], common[1:]

    def matching_statistics(self) -> np.ndarray:
        """For each position, the length of the longest string from there that starts elsewhere too."""
        best = np.zeros(self.size, dtype=np.int64)
        position = np.arange(self.size)
        for at, common in (self.first, self.last):
            sampled = np.zeros(self.size, dtype=np.int64)
            sampled[at] = at
            reach = np.zeros(self.size, dtype=np.int64)
            reach[at] = at + common
            best = np.maximum(best, reach[np.maximum.accumulate(sampled)] - position)
        return best

    def _suffix_order(self) -> np.ndarray:
        """Start of every suffix in sorted order, by doubling the sorted prefixes of those still equal."""
        rank = np.zeros(self.size + 1, dtype=np.int64)  # the end of the text comes first
        some, key, old, step = np.arange(self.size), self.eight[: self.size], np.zeros(self.size, dtype=np.int64), 8
        while True:
            by = np.argsort(key)
            some, key, old = some[by], key[by], old[by]
            index = np.arange(len(some))
            new = np.r_[True, key[1:] != key[:-1]]
            start = np.maximum.accumulate(np.where(new, index, 0))
            group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], index, 0))
            rank[some] = old + start - group + (step == 8)
            tied = ~new | np.r_[~new[1:], False]
            some = some[tied]
            if not len(some):
                break
            old = rank[some]
            key = old << 32 | rank[np.minimum(some + step, self.size)]
            step *= 2
        order = np.empty(self.size, dtype=np.int64)
        order[rank[:-1] - 1] = np.arange(self.size)
        return order

    def _common_prefix(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        common = np.zeros(len(one), dtype=np.int64)
        room = self.size - np.maximum(one, other)
        some = np.arange(len(one))
        while len(some):
            a, b = one[some] + common[some], other[some] + common[some]
            differs = self.eight[a] ^ self.eight[b]
            common[some] += 8
            for bits in range(0, 64, 8):  # as many bytes less as differ from the first difference on
                common[some] -= differs >> np.uint64(bits) != 0
            some = some[(differs == 0) & (common[some] < room[some])]
        return np.minimum(common, room)


def _kept(length: int) -> Callable:
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for _, doc_id, n_bytes, packed, places in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text = unpack(packed)
                spans, end, left, removed = 0, -1, [], 0
                for place in sorted(places or ()):
                    start, stop = place >> 16, (place >> 16) + (place & 0xFFFF) + length - 1
                    if start > end:
                        left.append(text[max(end, 0) : start])
                        spans += 1
                    removed += stop - max(start, end)
                    end = stop
                left.append(text[max(end, 0) :])
                yield doc_id, n_bytes, removed, spans, b"".join(left)

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = "doc_id", "n_bytes", "n_removed", "n_spans", "kept"
        kinds = *(pa.int64(),) * 4, pa.binary()
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                columns = zip(*kept([batch.slice(low, 1000)]), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return batched
