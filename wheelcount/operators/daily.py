"""Daily roll-up of the hourly table and the day-level facts read from it.

A day's attributes come from its date, so every day present is one row
(:func:`daily_totals`). :func:`anchor_at_midnight` instead keeps the older
layout in which a day's attributes come from its midnight reading: a day with
no midnight reading then has null attributes and a day with two different
midnight readings appears twice. It exists to reproduce profiles built that
way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelcount.functions.calendar import with_day_calendar, with_hour_calendar

MEASURES = ["total", "dir_a", "dir_b"]
DAILY_COLUMNS = [
    "site_id", "date", *MEASURES, "year", "month", "day", "weekday", "dayofyear", "day_name",
]


def daily_sums(hourly: DataFrame) -> DataFrame:
    """Sums of every measure per site and calendar day, both readings of a repeated hour included."""
    return hourly.groupBy("site_id", F.to_date("ts").alias("date")).agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )


def daily_totals(hourly: DataFrame) -> DataFrame:
    """One row per site and day with rows: sums and the date's calendar attributes."""
    return with_day_calendar(daily_sums(hourly)).select(*DAILY_COLUMNS)


def midnights_apart(hourly: DataFrame) -> DataFrame:
    """The hourly rows with each day's readings after its midnight hour summed to one, at noon.

    It gives the same daily sums and midnight readings as the whole hourly table, from about two
    rows a day. So a job that needs both can save these rows and read the hourly table once.
    """
    midnight = F.hour("ts") == 0
    noon = F.to_date("ts").cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
    rows = hourly.groupBy(
        "site_id",
        F.when(midnight, F.col("ts")).otherwise(noon).alias("ts"),
        *[F.when(midnight, F.col(m)).alias(f"midnight_{m}") for m in MEASURES],
    ).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return with_hour_calendar(rows.select("site_id", "ts", *MEASURES))


def anchor_at_midnight(hourly: DataFrame) -> DataFrame:
    """Daily sums beside that day's midnight readings, which give its attributes.

    ``k`` midnight readings give ``k`` copies of the day; none gives one row
    with null ``ts``, ``weekday``, ``day_name``, ``day``, ``month`` and
    ``dayofyear_float``.
    """
    attributes = ["ts", "weekday", "day_name", "day", "month", "dayofyear_float"]
    # Gathered beside the sums, so the hourly table is computed once. A list holds one hour of one day.
    is_midnight = (F.col("hour") == 0) & F.col("site_id").isNotNull()
    days = hourly.groupBy("site_id", "year", "dayofyear").agg(
        *[F.sum(m).alias(m) for m in MEASURES],
        F.collect_list(F.when(is_midnight, F.struct(*attributes))).alias("midnights"),
    )
    return days.select("site_id", "year", "dayofyear", *MEASURES, F.inline_outer("midnights"))


def repaired_site_ids(sites: DataFrame) -> DataFrame:
    """Ids of the sites whose whole-day outages are repaired."""
    return sites.where(F.col("repair")).select("site_id")


def outage_days(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Days with a total of exactly zero at sites flagged for repair."""
    return (
        daily.where(F.col("total") == 0)
        .join(repaired_site_ids(sites), "site_id", "left_semi")
        .select("site_id", "date", "year", "weekday", "dayofyear")
    )


def outage_runs(daily: DataFrame) -> DataFrame:
    """Runs of consecutive zero-total days per site; an absent date ends a run.

    Gaps-and-islands: among a site's zero days, ``date - row_number`` is
    constant along a run of consecutive dates, so one window and one grouping
    label every run. Only zero days enter the window.
    """
    zeros = daily.where(F.col("total") == 0).select("site_id", "date")
    order = Window.partitionBy("site_id").orderBy("date")
    labelled = zeros.withColumn(
        "run", F.date_sub(F.col("date"), F.row_number().over(order).cast("int"))
    )
    return (
        labelled.groupBy("site_id", "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
        .select(
            "site_id",
            "start_date",
            "end_date",
            (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
        )
    )


def years_covered(daily: DataFrame) -> DataFrame:
    """Distinct years per site with how many days each holds."""
    return daily.groupBy("site_id", "year").agg(F.count(F.lit(1)).alias("days"))
