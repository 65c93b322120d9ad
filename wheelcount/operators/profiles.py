"""Seasonal profiles, rolling sums and summaries of the repaired daily table.

All of these read the repaired daily table (one row per site and date). A
site's daily history is one row per day, so per-site windows are bounded by
the length of its history (about 365 rows a year) whatever the volume of raw
readings behind it. Date filters belong after these operators: the repair and
the rolling sums read history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelcount.functions.calendar import month_name, weekday_name, with_day_calendar
from wheelcount.operators.ranking import keep_top_ranked
from wheelcount.operators.repair import REPAIRED

REPAIRED_DAILY_COLUMNS = [
    "site_id", "date", "total", "observed_total", "dir_a", "dir_b", "repair_status",
    "year", "month", "day", "weekday", "dayofyear", "day_name",
]


def repaired_daily(repaired: DataFrame) -> DataFrame:
    """The repaired daily table with the calendar attributes of each date."""
    return with_day_calendar(repaired).select(*REPAIRED_DAILY_COLUMNS)


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of daily totals per site, weekday and year."""
    return (
        daily.groupBy("site_id", "weekday", "year")
        .agg(
            F.avg("total").alias("total_crossings_mean"),
            F.stddev_samp("total").alias("total_crossings_std"),
        )
        .select(
            "site_id",
            "weekday",
            "year",
            weekday_name(F.col("weekday")).alias("day_name"),
            "total_crossings_mean",
            "total_crossings_std",
        )
    )


def holiday_adjusted_profile(daily: DataFrame, site_regions: DataFrame, holidays: DataFrame) -> DataFrame:
    """Weekday profile per site and year in which public holidays are a day of their own.

    A holiday of the site's region has weekday 7 and the name ``Holiday``, whatever day it
    falls on; several entries for a date count once. A site without a region has none.
    """
    off = site_regions.join(holidays, "region_id").select("site_id", "date", F.lit(True).alias("off")).distinct()
    return (
        daily.join(off, ["site_id", "date"], "left")
        .withColumn("weekday", F.when(F.col("off"), F.lit(7)).otherwise(F.col("weekday")).cast("int"))
        .groupBy("site_id", "weekday", "year")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("total").alias("total_crossings_mean"),
            F.stddev_samp("total").alias("total_crossings_std"),
        )
        .select(
            "site_id",
            "weekday",
            "year",
            F.when(F.col("weekday") == 7, F.lit("Holiday")).otherwise(weekday_name(F.col("weekday"))).alias("day_name"),
            "days",
            "total_crossings_mean",
            "total_crossings_std",
        )
    )


def monthly_profile(daily: DataFrame) -> DataFrame:
    """Sum and mean (over days present) of daily totals per site, month and year."""
    return (
        daily.groupBy("site_id", "month", "year")
        .agg(
            F.sum("total").alias("total_crossings"),
            F.avg("total").alias("total_crossings_mean"),
        )
        .select(
            "site_id",
            "month",
            "year",
            month_name(F.col("month")).alias("month_name"),
            "total_crossings",
            "total_crossings_mean",
        )
    )


def _anchored_repaired(anchored: DataFrame, repaired: DataFrame) -> DataFrame:
    """Midnight-anchored daily rows with each total replaced by the repaired total of its date."""
    date = F.date_add(F.make_date(F.col("year"), F.lit(1), F.lit(1)), F.col("dayofyear") - 1)
    return (
        anchored.drop("total")
        .withColumn("date", date)
        .join(repaired.select("site_id", "date", "total"), ["site_id", "date"])
    )


def anchored_weekday_profile(anchored: DataFrame, repaired: DataFrame) -> DataFrame:
    """Weekday profile over the midnight-anchored table: a day counts once per midnight reading."""
    rows = _anchored_repaired(anchored, repaired).where(F.col("weekday").isNotNull())
    return weekday_profile(rows)


def anchored_monthly_profile(anchored: DataFrame, repaired: DataFrame) -> DataFrame:
    """Monthly profile over the midnight-anchored table: a day counts once per midnight reading."""
    rows = _anchored_repaired(anchored, repaired).where(F.col("month").isNotNull())
    return monthly_profile(rows)


def rolling_yearly_sum(daily: DataFrame, rows: int = 365) -> DataFrame:
    """Sum of the total over each row and the ``rows - 1`` rows before it, per site in date order.

    The frame counts rows, not days: absent days stretch it, across year ends.
    The sum is null until the frame is full.
    """
    frame = Window.partitionBy("site_id").orderBy("date").rowsBetween(-(rows - 1), 0)
    full = F.count(F.lit(1)).over(frame) == rows
    return daily.select(
        "site_id",
        "date",
        "total",
        F.when(full, F.sum("total").over(frame)).alias("rolling_total"),
        "year",
        "month",
        "day",
        "weekday",
        "day_name",
    )


def rolling_365_day_sum(daily: DataFrame, days: int = 365) -> DataFrame:
    """Sum of the total over the ``days`` calendar days ending on each date, per site.

    Null while the site's history does not yet reach back ``days - 1`` days;
    absent days inside the frame simply add nothing.
    """
    order = Window.partitionBy("site_id").orderBy(F.unix_date("date"))
    frame = order.rangeBetween(-(days - 1), 0)
    first_date = F.min("date").over(Window.partitionBy("site_id"))
    covered = first_date <= F.date_sub(F.col("date"), days - 1)
    return daily.select(
        "site_id",
        "date",
        F.when(covered, F.sum("total").over(frame)).alias("rolling_total"),
        F.count(F.lit(1)).over(frame).cast("int").alias("days_present"),
    )


def site_year_summary(daily: DataFrame) -> DataFrame:
    """Per site and year: repaired and observed totals, days, outages and the busiest day."""
    return daily.groupBy("site_id", "year").agg(
        F.sum("total").alias("total"),
        F.sum("observed_total").alias("observed_total"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("observed_total") == 0, F.lit(1))).alias("zero_days"),
        F.count(F.when(F.col("repair_status") == REPAIRED, F.lit(1))).alias("repaired_days"),
        (F.sum("total") / F.count(F.lit(1))).alias("mean_daily"),
        F.min_by("date", F.struct(-F.col("total"), F.col("date"))).alias("max_day"),
    )


def seasonal_index(daily: DataFrame) -> DataFrame:
    """Each calendar month's mean daily total, all years pooled, relative to the site's overall mean."""
    per_month = daily.groupBy("site_id", "month").agg(
        F.count(F.lit(1)).alias("days"), F.avg("total").alias("month_mean")
    )
    per_site = daily.groupBy("site_id").agg(F.avg("total").alias("site_mean"))
    return per_month.join(per_site, "site_id").select(
        "site_id",
        "month",
        month_name(F.col("month")).alias("month_name"),
        "days",
        "month_mean",
        "site_mean",
        F.when(F.col("site_mean") != 0, F.col("month_mean") / F.col("site_mean")).alias("ratio"),
    )


def weekend_weekday_ratio(daily: DataFrame) -> DataFrame:
    """Per site and year, the mean daily total on weekends against that on weekdays."""
    weekend = F.col("weekday") >= 5
    per_year = daily.groupBy("site_id", "year").agg(
        F.count(F.when(~weekend, F.lit(1))).alias("weekday_days"),
        F.count(F.when(weekend, F.lit(1))).alias("weekend_days"),
        F.avg(F.when(~weekend, F.col("total"))).alias("weekday_mean"),
        F.avg(F.when(weekend, F.col("total"))).alias("weekend_mean"),
    )
    return per_year.withColumn(
        "ratio",
        F.when(F.col("weekday_mean") != 0, F.col("weekend_mean") / F.col("weekday_mean")),
    )


def record_days_by_month(daily: DataFrame) -> DataFrame:
    """Highest and lowest daily total per site, year and month, with the earliest dates holding them."""
    return daily.groupBy("site_id", "year", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.max("total").alias("max_total"),
        F.min_by("date", F.struct(-F.col("total"), F.col("date"))).alias("max_date"),
        F.min("total").alias("min_total"),
        F.min_by("date", F.struct(F.col("total"), F.col("date"))).alias("min_date"),
    )


def weekly_totals(daily: DataFrame) -> DataFrame:
    """Daily totals rolled up to ISO weeks (Monday to Sunday; week 1 holds the first Thursday)."""
    week_start = F.date_sub(F.col("date"), F.col("weekday"))
    thursday = F.date_add(week_start, 3)
    return daily.groupBy(
        "site_id",
        F.year(thursday).alias("iso_year"),
        F.weekofyear("date").alias("iso_week"),
        week_start.alias("week_start"),
    ).agg(F.sum("total").alias("total"), F.count(F.lit(1)).cast("int").alias("days"))


def network_daily_totals(daily: DataFrame) -> DataFrame:
    """Per date, the totals summed across all sites and how many sites reported."""
    return daily.groupBy("date").agg(
        F.count(F.lit(1)).alias("sites"),
        F.sum("total").alias("total"),
        F.sum("observed_total").alias("observed_total"),
        F.count(F.when(F.col("repair_status") == REPAIRED, F.lit(1))).alias("repaired_sites"),
    )


def site_rank_by_year(daily: DataFrame) -> DataFrame:
    """Sites ranked by repaired yearly total within each year (ties share a rank)."""
    per_year = daily.groupBy("site_id", "year").agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("days")
    )
    order = Window.partitionBy("year").orderBy(F.col("total").desc())
    return per_year.withColumn("rank", F.rank().over(order).cast("int"))


def busiest_days(daily: DataFrame, top: int = 10) -> DataFrame:
    """The top repaired daily totals per site; ties at the edge are all kept."""
    return keep_top_ranked(daily.select("site_id", "date", "total"), ["site_id"], "total", top)


def year_over_year_monthly_change(monthly: DataFrame) -> DataFrame:
    """Each monthly sum beside the same month a year earlier."""
    previous = monthly.select(
        "site_id", "month", (F.col("year") + 1).alias("year"), F.col("total_crossings").alias("prev_total")
    )
    change = F.col("total_crossings") - F.col("prev_total")
    return (
        monthly.select("site_id", "year", "month", "total_crossings")
        .join(previous, ["site_id", "month", "year"], "left")
        .select(
            "site_id",
            "year",
            "month",
            "total_crossings",
            "prev_total",
            change.alias("change"),
            F.when(F.col("prev_total") != 0, change / F.col("prev_total")).alias("change_ratio"),
        )
    )


def year_to_date_comparison(daily: DataFrame, cutoff_doy: int | None = None) -> DataFrame:
    """Per site and year, totals up to a common day of year.

    Without ``cutoff_doy`` each site uses the day of year of its latest date.
    """
    if cutoff_doy is None:
        cutoff = daily.groupBy("site_id").agg(
            F.max_by("dayofyear", "date").cast("int").alias("cutoff_doy")
        )
    else:
        if not 1 <= cutoff_doy <= 366:
            raise ValueError(f"cutoff_doy must be 1-366, got {cutoff_doy}")
        cutoff = daily.select("site_id").distinct().withColumn("cutoff_doy", F.lit(cutoff_doy))
    within = F.col("dayofyear") <= F.col("cutoff_doy")
    return (
        daily.join(cutoff, "site_id")
        .groupBy("site_id", "year", "cutoff_doy")
        .agg(
            F.coalesce(F.sum(F.when(within, F.col("total"))), F.lit(0)).cast("long").alias("ytd_total"),
            F.count(F.when(within, F.lit(1))).alias("ytd_days"),
        )
        .select("site_id", "year", "cutoff_doy", "ytd_total", "ytd_days")
    )


def approx_daily_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily totals per site and year, in one pass.

    Greenwald-Khanna sketches with relative rank error ``1 / accuracy``; the
    sketches merge map-side, so a dominant site costs no more than others.
    """
    return daily.groupBy("site_id", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "site_id",
        "year",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
    )


def anomalous_days(daily: DataFrame, profile: DataFrame, k: float = 3.0) -> DataFrame:
    """Days further than ``k`` sample deviations from their site's weekday-and-year mean."""
    usable = profile.where(
        F.col("total_crossings_std").isNotNull() & (F.col("total_crossings_std") != 0)
    ).select("site_id", "weekday", "year", "total_crossings_mean", "total_crossings_std")
    deviation = F.col("total") - F.col("total_crossings_mean")
    return (
        daily.join(usable, ["site_id", "weekday", "year"])
        .where(F.abs(deviation) > F.lit(k) * F.col("total_crossings_std"))
        .select(
            "site_id",
            "date",
            "total",
            F.col("total_crossings_mean").alias("expected"),
            (deviation / F.col("total_crossings_std")).alias("z"),
        )
    )
