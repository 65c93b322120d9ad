"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import save_table


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node``, ``component`` (its smallest node).

    ``links`` has two columns of one orderable type; direction, repeats and order don't
    matter. Links with a null end or with equal ends add nothing. No links: an empty table.

    Every round points the larger neighbours of each node to its smallest one, then does
    the same among each node's smaller neighbours. Links never outgrow their first number,
    a long chain halves in each round, and a node with very many links is only ever seen
    by a pre-aggregated minimum and a join that adaptive execution can split.
    """
    one, other = links.columns
    ends = links.select(F.col(one).alias("a"), F.col(other).alias("b")).where("a <> b")
    tree = save_table(
        ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "component-links",
    )
    before = None
    while (now := _signature(tree)) != before:
        before = now
        both = tree.select(F.col("high").alias("node"), F.col("low").alias("near")).unionAll(
            tree.select(F.col("low").alias("node"), F.col("high").alias("near"))
        )
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        wide = (
            both.where("near > node")
            .join(least, "node")
            .select(F.col("near").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        least = wide.groupBy("high").agg(F.min("low").alias("least"))
        deep = wide.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
        tree = save_table(
            deep.unionAll(least.select("high", "least")).distinct().withColumnRenamed("least", "low"),
            "component-links",
        )
    roots = tree.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return tree.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)


def _signature(tree: DataFrame) -> tuple:
    """Equal for equal tables of links."""
    return tuple(
        tree.agg(
            F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("low", "high") % (1 << 31))
        ).first()
    )
