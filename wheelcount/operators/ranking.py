"""Top-k per group that stays cheap when one group is huge.

Ranking every row of a group in one window sorts the whole group in one task.
Here the rows are first folded into a histogram of values per group (a
map-side-combined aggregate), the ranks are computed over that histogram (one
row per distinct value, so small even for a dominant group), and only the rows
whose value reaches the top are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_top_ranked(
    df: DataFrame, by: list[str], value: str, top: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows of ``df`` whose competition rank within ``by`` by descending ``value`` is at most ``top``.

    The rank is ``1 + (rows of the group with a strictly greater value)``, so
    ties share a rank and ties at the edge are all kept. Rows with a null
    value are never ranked.
    """
    histogram = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    greater = (
        Window.partitionBy(*by)
        .orderBy(F.col(value).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        histogram.withColumn(rank_name, (F.coalesce(F.sum("_rows").over(greater), F.lit(0)) + 1).cast("int"))
        .where(F.col(rank_name) <= top)
        .drop("_rows")
    )
    return df.join(ranks, [*by, value])
