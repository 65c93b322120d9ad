"""The clean hourly table and the reports read straight from it.

Deduplication is whole-row: two readings for one hour with different counts
both survive (and both count in daily sums), as the repeated 01:00 of the
autumn clock change does. Every grouping includes ``site_id`` and ``ts`` or a
calendar part, so a site holding a large share of the records still spreads
over many groups, and each aggregate runs with a map-side partial stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelcount.functions.calendar import whole_hours_between, with_hour_calendar
from wheelcount.operators.ranking import keep_top_ranked

READING_KEY = ["site_id", "ts", "total", "dir_a", "dir_b"]
HOURLY_COLUMNS = READING_KEY + [
    "year", "month", "day", "hour", "weekday", "dayofyear", "dayofyear_float", "day_name",
]


def dedupe_readings(clean: DataFrame) -> DataFrame:
    """Distinct clean readings with how many copies of each were landed."""
    return clean.groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("copies"))


def hourly_readings(clean: DataFrame) -> DataFrame:
    """The clean hourly table: distinct readings with their calendar attributes."""
    return with_hour_calendar(clean.select(*READING_KEY).distinct()).select(*HOURLY_COLUMNS)


def conflicting_hours(hourly: DataFrame) -> DataFrame:
    """Hours holding two or more distinct readings, with the spread of their totals."""
    return (
        hourly.groupBy("site_id", "ts")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
            F.sum("total").alias("sum_total"),
        )
        .where(F.col("readings") >= 2)
    )


def sites_with_directions(sites: DataFrame) -> DataFrame:
    """Ids of sites whose layout names both direction keys."""
    return sites.where(F.col("a_column").isNotNull() & F.col("b_column").isNotNull()).select(
        "site_id"
    )


def direction_mismatch(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings whose published total differs from the sum of the two direction counts."""
    return (
        hourly.join(sites_with_directions(sites), "site_id", "left_semi")
        .where(F.col("total") != F.col("dir_a") + F.col("dir_b"))
        .select(*READING_KEY, (F.col("total") - F.col("dir_a") - F.col("dir_b")).alias("difference"))
    )


def monthly_direction_share(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and month, the share of directional counts going the first direction."""
    per_month = (
        hourly.join(sites_with_directions(sites), "site_id", "left_semi")
        .groupBy("site_id", "year", "month")
        .agg(
            F.sum("dir_a").alias("dir_a"),
            F.sum("dir_b").alias("dir_b"),
            F.sum("total").alias("total"),
        )
    )
    both = F.col("dir_a") + F.col("dir_b")
    return per_month.select(
        "site_id",
        "year",
        "month",
        "dir_a",
        "dir_b",
        F.when(both != 0, F.col("dir_a") / both).alias("a_share"),
        (F.col("total") - both).alias("total_gap"),
    )


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Mean hourly total per site, weekday-or-weekend and hour of day, with the first direction's share."""
    day_type = F.when(F.col("weekday") < 5, F.lit("weekday")).otherwise(F.lit("weekend"))
    per_hour = (
        hourly.withColumn("day_type", day_type)
        .groupBy("site_id", "day_type", "hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("total").alias("mean_total"),
            F.sum("dir_a").alias("dir_a"),
            F.sum(F.col("dir_a") + F.col("dir_b")).alias("both"),
        )
    )
    return per_hour.select(
        "site_id",
        "day_type",
        "hour",
        "rows",
        "mean_total",
        F.when(F.col("both") != 0, F.col("dir_a") / F.col("both")).alias("a_share"),
    )


def hourly_direction_balance(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Share of each direction per site, year and hour of day, for sites that count both directions.

    Shares are null where neither direction counted anyone.
    """
    two_way = sites.where("a_column is not null and b_column is not null").select("site_id")
    sums = (
        hourly.join(two_way, "site_id", "left_semi")
        .groupBy("site_id", F.year("ts").alias("year"), F.hour("ts").alias("hour"))
        .agg(F.sum("dir_a").alias("dir_a"), F.sum("dir_b").alias("dir_b"))
    )
    both = F.col("dir_a") + F.col("dir_b")
    return sums.select(
        "*",
        F.when(both != 0, F.col("dir_a") / both).alias("a_share"),
        F.when(both != 0, F.col("dir_b") / both).alias("b_share"),
    )


def hour_sums(hourly: DataFrame) -> DataFrame:
    """Total per site and hour, adding up both readings of a repeated hour."""
    return hourly.groupBy("site_id", "ts").agg(F.sum("total").alias("total"))


def busiest_hours(hourly: DataFrame, top: int = 10) -> DataFrame:
    """The top hours per site by summed total; ties at the edge are all kept.

    ``rank`` is ``1 + (hours of the site with a strictly greater total)``.
    """
    return keep_top_ranked(hour_sums(hourly), ["site_id"], "total", top)


def peak_hour_per_day(hourly: DataFrame) -> DataFrame:
    """Each day's busiest clock hour per site (earliest on ties); days summing to zero are left out."""
    per_hour = hourly.groupBy("site_id", F.to_date("ts").alias("date"), "hour").agg(
        F.sum("total").alias("hour_total")
    )
    per_day = per_hour.groupBy("site_id", "date").agg(
        F.max_by("hour", F.struct(F.col("hour_total"), -F.col("hour"))).alias("peak_hour"),
        F.max("hour_total").alias("peak_total"),
        F.sum("hour_total").alias("day_total"),
    )
    return per_day.where(F.col("peak_total") > 0).select(
        "site_id", "date", F.col("peak_hour").cast("int"), "peak_total", "day_total"
    )


def site_coverage(hourly: DataFrame, daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Per registered site: span, row and hour counts, missing hours and zero-total days."""
    extent = hourly.groupBy("site_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ts").alias("distinct_hours"),
    )
    zero_days = (
        daily.where(F.col("total") == 0).groupBy("site_id").agg(F.count(F.lit(1)).alias("zero_days"))
    )
    expected = F.coalesce(whole_hours_between(F.col("first_ts"), F.col("last_ts")) + 1, F.lit(0))
    return (
        sites.select("site_id")
        .join(extent, "site_id", "left")
        .join(zero_days, "site_id", "left")
        .select(
            "site_id",
            "first_ts",
            "last_ts",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("distinct_hours", F.lit(0)).cast("long").alias("distinct_hours"),
            expected.cast("long").alias("expected_hours"),
            (expected - F.coalesce("distinct_hours", F.lit(0))).cast("long").alias("missing_hours"),
            F.coalesce("zero_days", F.lit(0)).cast("long").alias("zero_days"),
        )
    )


def reading_gaps(hourly: DataFrame) -> DataFrame:
    """Stretches of missing hours between consecutive distinct readings of a site.

    A site's distinct hours are cut into calendar months: a window per
    (site, month) pairs each hour with the next one in its month, and the
    last hour of each month is paired with the first hour of the site's next
    month with data through a table of one row per (site, month). No window
    holds more than one month of one site, however long its history.
    """
    hours = hourly.select("site_id", "ts").distinct().withColumn("chunk", F.date_trunc("month", "ts"))
    in_month = Window.partitionBy("site_id", "chunk").orderBy("ts")
    within = hours.select("site_id", "ts", F.lead("ts").over(in_month).alias("next_ts"))
    edges = hours.groupBy("site_id", "chunk").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    next_month = Window.partitionBy("site_id").orderBy("chunk")
    across = edges.select(
        "site_id", F.col("last_ts").alias("ts"), F.lead("first_ts").over(next_month).alias("next_ts")
    )
    pairs = within.unionByName(across).where(F.col("next_ts").isNotNull())
    gap_start = F.col("ts") + F.expr("INTERVAL 1 HOUR")
    gap_end = F.col("next_ts") - F.expr("INTERVAL 1 HOUR")
    return (
        pairs.where(F.col("next_ts") > gap_start)
        .select("site_id", gap_start.alias("gap_start"), gap_end.alias("gap_end"))
        .withColumn(
            "missing_hours", whole_hours_between(F.col("gap_start"), F.col("gap_end")) + 1
        )
    )


def approx_distinct_hours(hourly: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of each site's distinct hours, in one pass with mergeable sketches."""
    return hourly.groupBy("site_id").agg(
        F.approx_count_distinct("ts", rsd=relative_error).cast("double").alias("approx_hours")
    )
