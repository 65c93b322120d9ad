"""Assign documents to shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a hash of the document's key. Bytes are first
summed for fine hash prefixes. A bucket that fits its limit is a shard; only oversized ones
split on another bit. Just keys, hashes and sizes are shuffled, never text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import save_table

#: Bits beyond the expected depth in the first pass, so that few buckets need another.
SPARE_BITS = 4


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20, key: str = "doc_id") -> DataFrame:
    """The shard of every document: ``doc_id``, ``shard``, ``shard_bytes``, ``n_bytes``.

    ``shard`` is the hash prefix in binary digits. Its documents hold at most ``max_bytes`` of UTF-8 text
    in total, unless it is a single document that is larger. If equal keys alone exceed the limit,
    hashing can't part them; they are then cut by their place in the table, which ``shard`` names
    after the prefix.

    A null or empty text has no bytes. Null keys count as equal keys.
    """
    sizes = save_table(
        docs.select(
            F.col(key).alias("doc_id"),
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.xxhash64(key).alias("hash"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "shard-sizes",
    )
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(64, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS)
    open_rows, shards, start = sizes, None, 0
    while True:
        placed = save_table(_split(open_rows, start, depth, max_bytes), "shards")
        done = placed.where("shard is not null")
        shards = done if shards is None else shards.unionAll(done)
        open_rows = placed.where("shard is null").select(*sizes.columns)
        if open_rows.isEmpty():
            break
        if depth == 64:
            shards = shards.unionAll(_deal_out(open_rows, max_bytes))
            break
        start, depth = depth + 1, min(64, depth + 2 * SPARE_BITS)
    return shards.select("doc_id", "shard", "shard_bytes", "n_bytes")


def _prefix(depth: int | Column) -> Column:
    """The leading bits of the hash as text, for a depth up to 64."""
    return F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def _split(rows: DataFrame, start: int, depth: int, max_bytes: int) -> DataFrame:
    """Rows with the shortest prefix, of ``start`` to ``depth`` bits, that fits; null if none does."""
    fine = rows.groupBy(_prefix(depth).alias("bits")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
    levels = F.explode(F.sequence(F.lit(start), F.lit(depth)))
    buckets = fine.select("bits", "bytes", "n", levels.alias("level")).withColumn(
        "prefix", F.substring("bits", F.lit(1), F.col("level"))
    )
    fitting = buckets.groupBy("prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).where(
        (F.col("bytes") <= max_bytes) | (F.col("n") == 1)
    )
    directory = (
        buckets.select("bits", "prefix")
        .join(fitting, "prefix")
        .groupBy("bits")
        .agg(F.min_by(F.struct("prefix", "bytes"), F.length("prefix")).alias("bucket"))
    )
    return rows.withColumn("bits", _prefix(depth)).join(directory, "bits", "left").select(
        *rows.columns, F.col("bucket.prefix").alias("shard"), F.col("bucket.bytes").alias("shard_bytes")
    )


def _deal_out(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Cut the rows of equal keys in each part of the table into runs of at most ``max_bytes``."""
    part = F.shiftright("place", 33)  # the place's high bits number the partition it was given in
    order = Window.partitionBy("hash", part).orderBy("place")
    # Steps of half the limit: a run holds less than a step before its last row, or only a larger row.
    run = F.floor((F.sum("n_bytes").over(order) - F.col("n_bytes")) / (max_bytes / 2))
    large = F.when(F.col("n_bytes") > max_bytes / 2, F.concat(F.lit("-"), F.col("place"))).otherwise("")
    dealt = rows.withColumn("shard", F.concat(_prefix(64), F.lit("-"), part, F.lit("-"), run, large))
    sizes = dealt.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return dealt.join(sizes, "shard").select(*rows.columns, "shard", "shard_bytes")
