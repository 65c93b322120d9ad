"""Stable order, a per-site row cap, and exact-size repeatable samples.

Spark gives no row order unless one is asked for, so order is expressed as an
explicit position column. Sampling is a top-k by a seeded hash of the row key,
planned as ``TakeOrderedAndProject``: each task keeps only its own best ``n``
rows and the driver merges ``n`` rows per task, so the sample costs one scan
and no shuffle of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelcount.session import cut_lineage

READING_KEY = ["site_id", "ts", "total", "dir_a", "dir_b"]


def with_position(hourly: DataFrame) -> DataFrame:
    """Hourly readings with their 1-based position within the site by (ts, total, dir_a, dir_b).

    A window per site would put a whole site into one task. Instead the rows
    are range-partitioned on the full key, so a dominant site spans many
    tasks, and sorted within each task; a row's position is its index among
    its site's rows in its task plus the number of the site's rows in earlier
    tasks. Those per-(site, task) counts form a table of at most (tasks +
    sites) rows, the only thing a window runs over.
    """
    spark = hourly.sparkSession
    located = (
        hourly.select(*READING_KEY)
        .repartitionByRange(*READING_KEY)
        .sortWithinPartitions(*READING_KEY)
        .select(
            *READING_KEY,
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    # Fix the task of every row once, so the counts and the rows agree on it.
    located = cut_lineage(located, spark)
    per_task = located.groupBy("site_id", "part").agg(
        F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row_id")
    )
    earlier = Window.partitionBy("site_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "site_id", "part", "first_row_id", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")
    )
    return located.join(offsets, ["site_id", "part"]).select(
        *READING_KEY,
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).cast("long").alias("position"),
    )


def order_readings(hourly: DataFrame) -> DataFrame:
    """Hourly readings in a stable total order, delivered sorted by site and position."""
    return with_position(hourly).orderBy("site_id", "position")


def save_ordered(hourly: DataFrame, path: str) -> DataFrame:
    """Save the ordered readings below ``path`` and return them, in order, from there.

    The files follow each other by site and position and are sorted inside, so a reader of one
    site or period opens few of them.
    """
    with_position(hourly).repartitionByRange("site_id", "position").sortWithinPartitions("site_id", "position").write.parquet(path)
    return hourly.sparkSession.read.parquet(path).orderBy("site_id", "position")


def cap_readings(hourly: DataFrame, n: int = 500_000) -> DataFrame:
    """At most ``n`` readings per site, the earliest first."""
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    return with_position(hourly).where(F.col("position") <= n)


def sample_rows(hourly: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, the same for the same seed and data."""
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    key = [F.col(c) for c in READING_KEY]
    return (
        hourly.select(*READING_KEY)
        .orderBy(F.xxhash64(F.lit(seed), *key), *key)
        .limit(n)
    )
