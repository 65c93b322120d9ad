"""The tables behind the comparison charts.

Each bar of a chart is one already aggregated row, so these operators only
reshape: filter a year, pivot years or months into columns, or line the daily
totals up beside their rolling sum. Pivot values are passed explicitly, so the
plan needs no extra job to discover them and the output schema is fixed; a
missing bar is null, never 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelcount.functions.calendar import REPORT_YEARS


def year_slice(monthly: DataFrame, year: int) -> DataFrame:
    """One year's monthly totals per site, for a single-year bar chart."""
    return monthly.where(F.col("year") == year).select(
        "site_id", "month", "month_name", "total_crossings"
    )


def _pivot_years(df: DataFrame, keys: list[str], value: str, years: list[int]) -> DataFrame:
    wide = df.groupBy(*keys).pivot("year", years).agg(F.first(value))
    return wide.select(*keys, *[F.col(str(y)).alias(f"y{y}") for y in years])


def weekday_by_year(weekday_profile: DataFrame, years: list[int] = REPORT_YEARS) -> DataFrame:
    """Per site and weekday, each year's mean daily total as a column ``yYYYY``."""
    return _pivot_years(weekday_profile, ["site_id", "weekday", "day_name"], "total_crossings_mean", years)


def month_by_year(monthly: DataFrame, years: list[int] = REPORT_YEARS) -> DataFrame:
    """Per site and month number, each year's monthly sum as a column ``yYYYY``."""
    return _pivot_years(monthly, ["site_id", "month", "month_name"], "total_crossings", years)


def year_by_month(monthly: DataFrame) -> DataFrame:
    """Per site and year, the twelve monthly sums as columns ``m01`` ... ``m12``."""
    months = list(range(1, 13))
    wide = monthly.groupBy("site_id", "year").pivot("month", months).agg(F.first("total_crossings"))
    return wide.select("site_id", "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in months])


def trend_series(rolling: DataFrame) -> DataFrame:
    """Each day's total beside its rolling sum, with the day's 1-based position within its site."""
    order = Window.partitionBy("site_id").orderBy("date")
    return rolling.select(
        "site_id",
        "date",
        F.row_number().over(order).cast("int").alias("position"),
        "total",
        "rolling_total",
    )
