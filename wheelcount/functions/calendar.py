"""Calendar attributes as built-in column expressions.

Readings carry local wall-clock time without a zone, so every attribute is
taken from ``TIMESTAMP_NTZ`` or ``DATE`` values; nothing here depends on the
session time zone. Weekdays count from Monday = 0, as the profiles number them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English weekday names, Monday first, indexed by weekday number 0-6.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# English month names, January first, indexed by month number 1-12.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Years shown as columns of the year-by-year comparison tables.
REPORT_YEARS = list(range(2012, 2027))


def weekday_name(weekday: Column) -> Column:
    """English name of a Monday-0 weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday + 1)


def month_name(month: Column) -> Column:
    """English name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month)


def with_hour_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the hourly calendar columns of a wall-clock timestamp.

    ``dayofyear_float`` is the day of year plus the hour as a fraction of a
    day; minutes and seconds are ignored, as the hourly feed has none.
    """
    t = F.col(ts)
    return df.withColumns(
        {
            "year": F.year(t),
            "month": F.month(t),
            "day": F.dayofmonth(t),
            "hour": F.hour(t),
            "weekday": F.weekday(t),
            "dayofyear": F.dayofyear(t),
            "dayofyear_float": F.dayofyear(t) + F.hour(t).cast("double") / F.lit(24.0),
            "day_name": weekday_name(F.weekday(t)),
        }
    )


def with_day_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Add the daily calendar columns of a date."""
    d = F.col(date)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "weekday": F.weekday(d),
            "dayofyear": F.dayofyear(d),
            "day_name": weekday_name(F.weekday(d)),
        }
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floor; negative if end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (floor)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(3_600_000_000)).cast("long")
