"""Drop lines that recur in many documents, such as boilerplate and licence headers.

Only hashes travel: each long line becomes a 128-bit hash with its document and position.
They are range-partitioned by hash and document and sorted so that a line's largest
doc_id comes first; one pass over each sorted partition then sees the first occurrence
before all others. A very common line may span many partitions; a table of at most two
lines for each partition settles such lines. The result is a compressed bitmap of kept
lines for each document that loses any, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from .common import BLANKS, save_partitions

_POSTING = "high long, low long, doc_id long, version long, position int"


def drop_repeated_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with recurring lines cut from ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines are equal if they are so after stripping blanks at both ends and lower-casing
    A-Z. A line of at least ``min_length`` code points found in at least ``min_docs``
    documents stays only in the one with the largest doc_id, there in every place.
    Other columns stay; ``n_chars``, if present, follows the new text.

    A null text counts as one empty line. Rows with a null doc_id keep all lines and count
    for no line. Equal rows count as one document and are all cut alike; rows that share
    a doc_id but not the text count as one document and are each cut by their own lines.
    """
    bits = line_bitmaps(docs, min_length, min_docs).withColumnRenamed("doc_id", "bits_id")
    whole = F.coalesce("row.text", F.lit(""))
    joined = (
        docs.select(F.struct("*").alias("row"))  # keeps other columns apart from ours, whatever their names
        .join(bits, (F.col("row.doc_id") == F.col("bits_id")) & (F.xxhash64(whole) == F.col("version")), "left")
        .withColumn("cut", F.coalesce(_cut_lines(F.when(F.col("keep").isNotNull(), whole), "keep"), whole))
    )
    n_lines = F.char_length(whole) - F.char_length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1
    new = {
        "text": F.col("cut"),
        "n_chars": F.char_length("cut").cast("long"),
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long"),
    }
    names = [*(c for c in docs.columns if c not in ("n_lines", "n_dropped")), "n_lines", "n_dropped"]
    return joined.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in names))


def line_bitmaps(docs: DataFrame, min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines stay, for each document that loses any.

    ``doc_id``, ``version`` (hash of its text), ``n_dropped``, ``keep``: a zlib-compressed
    bitmap, a bit for each line, 1 where it stays; lines beyond its end all stay.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    postings = ids.mapInArrow(_postings(min_length), _POSTING)
    order = [F.col("high"), F.col("low"), F.col("doc_id").desc()]
    ranged = save_partitions(postings.repartitionByRange(*order).sortWithinPartitions(*order))
    edges = ranged.mapInArrow(_edge_lines, "high long, low long, n_docs long, top_doc long")
    spread = (
        edges.groupBy("high", "low")
        .agg(F.sum("n_docs").alias("n_docs"), F.max("top_doc").alias("top_doc"), F.count("*").alias("parts"))
        .where("parts > 1")
    )
    # At most two lines for each partition, whatever the number of documents.
    known = {(r.high, r.low): (r.n_docs, r.top_doc) for r in spread.collect()}
    dropped = ranged.mapInArrow(_repeats(known, min_docs), "doc_id long, version long, position int")
    return (
        dropped.groupBy("doc_id", "version")
        .agg(F.collect_set("position").alias("positions"))
        .select("doc_id", "version", F.size("positions").alias("n_dropped"), _bitmap("positions").alias("keep"))
    )


def _postings(min_length: int) -> Callable:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, docs, versions, positions = [], [], [], []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py() or ""
                lines = [(i, key) for i, line in enumerate(text.split("\n"))
                         if len(line) >= min_length and len(key := line.strip(BLANKS)) >= min_length]
                if lines:
                    digests += [xxhash.xxh3_128_digest(key.encode("utf-8", "replace").lower()) for _, key in lines]
                    positions += [i for i, _ in lines]
                    docs += [doc] * len(lines)
                    versions += [xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), 42)] * len(lines)
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs, pa.int64()),
                 pa.array(np.array(versions, dtype=np.uint64).view(np.int64)), pa.array(positions, pa.int32())],
                names=["high", "low", "doc_id", "version", "position"],
            )

    return hashed


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Columns of a sorted batch, where its runs of one line start, and where a document starts in them."""
    high, low, doc = (batch.column(i).to_numpy() for i in range(3))
    line = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
    return high, low, doc, np.flatnonzero(line), line | np.r_[True, doc[1:] != doc[:-1]]


def _edge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last line of a partition, with their number of documents and largest doc_id in it."""
    first = last = None  # line, documents, largest doc_id, doc_id seen last
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc, starts, new_doc = _runs(batch)
        ends = np.r_[starts[1:], len(doc)]
        for k in sorted({0, len(starts) - 1}):
            at, end = starts[k], ends[k]
            run = [(int(high[at]), int(low[at])), int(new_doc[at:end].sum()), int(doc[at]), int(doc[end - 1])]
            if last and last[0] == run[0]:
                last[1] += run[1] - (last[3] == run[2])
                last[3] = run[3]
            else:
                first = first or last
                last = run
    found = [run for run in (first, last) if run]
    if found:
        yield pa.RecordBatch.from_pylist(
            [{"high": k[0], "low": k[1], "n_docs": n, "top_doc": top} for k, n, top, _ in found],
            schema=pa.schema([(c, pa.int64()) for c in ("high", "low", "n_docs", "top_doc")]),
        )


def _repeats(known: dict, min_docs: int) -> Callable:
    """Postings to drop. ``known`` has the documents of lines that span partitions."""

    def dropped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, seen, last_doc, held = None, 0, None, []  # of the run that the last batch ended in
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, doc, starts, new_doc = _runs(batch)
            goes_on = line == (int(high[0]), int(low[0]))
            if goes_on and last_doc == doc[0]:
                new_doc[0] = False
            count = np.cumsum(new_doc)
            length = np.diff(np.r_[starts, len(doc)])
            base = np.repeat(count[starts] - new_doc[starts], length)
            rank = count - base + np.where(np.arange(len(doc)) < length[0], seen * goes_on, 0)
            total = np.repeat(rank[np.cumsum(length) - 1], length)
            drop = (rank > 1) & (total >= min_docs)
            for k in {0, len(starts) - 1}:  # only these can be lines that span partitions
                key = (int(high[starts[k]]), int(low[starts[k]]))
                if key in known:
                    run = slice(starts[k], starts[k] + length[k])
                    drop[run] = (known[key][0] >= min_docs) & (doc[run] != known[key][1])
            if goes_on and line not in known and total[0] >= min_docs:
                yield from held
            held = held if goes_on and len(starts) == 1 and total[0] < min_docs else []
            line, seen, last_doc = (int(high[-1]), int(low[-1])), int(rank[-1]), doc[-1]
            out = batch.select(["doc_id", "version", "position"])
            if line not in known and seen < min_docs:  # a later batch may bring more documents
                run = slice(starts[-1], None)
                held.append(out.filter(pa.array((np.arange(len(doc)) >= run.start) & (rank > 1))))
            yield out.filter(pa.array(drop))

    return dropped


@F.pandas_udf(BinaryType())
def _bitmap(positions: pd.Series) -> pd.Series:
    def packed(lost: np.ndarray) -> bytes:
        keep = np.ones(max(lost) // 8 * 8 + 8, dtype=bool)  # whole bytes, as packbits fills up with zeros
        keep[lost] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return positions.map(packed)


@F.pandas_udf(StringType())
def _cut_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    def cut(whole: str | None, bits: bytes | None) -> str | None:
        if whole is None or bits is None:
            return None
        lines = whole.split("\n")
        stays = np.unpackbits(np.frombuffer(zlib.decompress(bits), dtype=np.uint8))
        stays = np.r_[stays, np.ones(max(0, len(lines) - len(stays)), dtype=np.uint8)]
        return "\n".join(line for line, stay in zip(lines, stays, strict=False) if stay)

    return pd.Series([cut(t, b) for t, b in zip(text, keep, strict=True)], dtype=object)
