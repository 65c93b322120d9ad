"""Groups of sites that fail together, found from the dates on which each is out.

A group is told by its dates: the sites out on all of them. So only sets of dates are sought,
never sets of sites, of which a network-wide outage alone would give millions. Each pass cuts the
date sets found last with the dates of every single site, in one join and two groupings.

A date set may be long and meets every site that is out on any of its dates. So the joins carry
a short digest in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelcount.session import cut_lineage


def joint_outages(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Sets of two or more sites that are all out on at least ``min_days`` dates.

    A site is out on a date with a total of zero; a date without readings is no outage. A set is
    left out if a larger one is out on exactly the same dates. ``any_days`` counts the dates with
    at least one of the sites out, ``together`` is the share of those with all of them out.
    """
    if min_days < 1:
        raise ValueError(f"min_days must be at least 1, got {min_days}")
    spark = daily.sparkSession
    out = cut_lineage(daily.where("total = 0").select("site_id", "date").distinct(), spark)
    shared = _date_sets(out.select(F.col("site_id").alias("of"), "date"), ["of"], min_days)
    found = new = cut_lineage(shared, spark)
    while not new.isEmpty():
        dates = new.select(_digest().alias("of"), F.explode("dates").alias("date"))
        cut = _date_sets(dates.join(out, "date"), ["of", "site_id"], min_days)
        new = cut_lineage(cut.join(found, "dates", "left_anti"), spark)
        found = cut_lineage(found.unionByName(new), spark)

    found = found.select(_digest().alias("of"), "dates")
    shared_days = (
        found.select("of", F.size("dates").alias("size"), F.explode("dates").alias("date"))
        .join(out, "date")
        .groupBy("of", "size", "site_id")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    members = shared_days.where("days = size").groupBy("of").agg(F.sort_array(F.collect_list("site_id")).alias("members"))
    groups = cut_lineage(members.where(F.size("members") > 1), spark)
    any_days = (
        groups.select("of", F.explode("members").alias("site_id"))
        .join(out, "site_id")
        .select("of", "date")
        .distinct()
        .groupBy("of")
        .agg(F.count(F.lit(1)).alias("any_days"))
    )
    days = F.size("dates").cast("long")
    return groups.join(any_days, "of").join(found, "of").select(
        F.array_join(F.col("members").cast("array<string>"), ",").alias("site_ids"),
        F.size("members").alias("sites"),
        days.alias("days"),
        "any_days",
        (days / F.col("any_days")).alias("together"),
        F.col("dates")[0].alias("first_date"),
        F.element_at("dates", -1).alias("last_date"),
    )


def _digest() -> Column:
    """A key of 32 bytes for the set in ``dates``."""
    return F.unhex(F.sha2(F.array_join(F.col("dates").cast("array<string>"), ","), 256))


def _date_sets(rows: DataFrame, keys: list[str], min_days: int) -> DataFrame:
    """The different sets of ``min_days`` dates or more that the groups of ``rows`` have."""
    sets = rows.groupBy(*keys).agg(F.sort_array(F.collect_list("date")).alias("dates"))
    return sets.where(F.size("dates") >= min_days).select("dates").distinct()
