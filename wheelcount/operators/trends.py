"""Lasting changes in a site's traffic: its trend apart from the seasons, and shifts of its level.

Both look at a whole history at once, so a task holds one site's months or days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PASSES = 16
#: A trend line looks at this many of the nearest months, the month itself counted.
NEAR_MONTHS = 19
#: Remainders of this many times the median count as freaks.
FREAK = 6
FEWEST_MONTHS = 24

TREND_SCHEMA = "site_id long, year int, month int, y double, trend double, season double, remainder double"
SEGMENT_SCHEMA = "site_id long, first_date date, last_date date, days long, level double, change double"


def trend_decomposition(monthly: DataFrame) -> DataFrame:
    """Each site's mean daily traffic per month as ``trend + season + remainder``.

    Freak months lose their weight, so they show in the remainder and bend neither trend nor
    season, unless one is so far beyond the usual noise that its calendar month keeps no weight in
    any year: then that month's season takes a part of it. Months without days lie on the line
    between their neighbours. Sites with a history of under 24 months are left out.
    """
    means = monthly.select("site_id", (F.col("year") * 12 + F.col("month") - 1).alias("at"), F.col("total_crossings_mean").alias("y"))
    return means.groupBy("site_id").applyInPandas(_site_trend, TREND_SCHEMA)


def _site_trend(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("at")
    at = np.arange(months["at"].iloc[0], months["at"].iloc[-1] + 1)
    if len(at) < FEWEST_MONTHS:
        at = at[:0]
    y = np.interp(at, months["at"], months["y"].astype(float))
    trend, season, remainder = decomposed(y, at % 12) if len(at) else (y, y, y)
    return pd.DataFrame(
        {
            "site_id": months["site_id"].iloc[0], "year": at // 12, "month": at % 12 + 1,
            "y": y, "trend": trend, "season": season, "remainder": remainder,
        }
    )


def decomposed(y: np.ndarray, month: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend, season and remainder of a series of 24 months or more, ``month`` being 0 to 11."""
    apart = np.arange(len(y))[None, :] - np.arange(len(y))[:, None]
    reach = np.sort(np.abs(apart), axis=1)[:, NEAR_MONTHS - 1 : NEAR_MONTHS]
    nearness = np.maximum(1 - (np.abs(apart) / reach) ** 3, 0) ** 3
    same_month = (month[None, :] == np.arange(12)[:, None]).astype(float)
    trend, weights = np.zeros(len(y)), np.ones(len(y))
    for _ in range(PASSES):
        by_month = _weighted(same_month, weights)
        means = (by_month * (y - trend)).sum(axis=1) / by_month.sum(axis=1)
        season = (means - means.mean())[month]
        trend = _lines(y - season, apart, _weighted(nearness, weights))
        remainder = y - trend - season
        size = np.abs(remainder)
        limit = FREAK * np.median(size)
        weights = np.where(size < limit, (1 - (size / (limit or 1)) ** 2) ** 2, 0.0)
    return trend, season, remainder


def _weighted(shares: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each row of ``shares`` times the weights; rows that would lose all weight keep their shares."""
    weighted = shares * weights
    return np.where(weighted.any(axis=1, keepdims=True), weighted, shares)


def _lines(values: np.ndarray, apart: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The value at each month of the line fitted to ``values`` by its row of ``weights``."""
    whole = weights.sum(axis=1)
    middle, mean = (weights * apart).sum(axis=1) / whole, weights @ values / whole
    offset = apart - middle[:, None]
    spread = (weights * offset**2).sum(axis=1)
    slope = (weights * offset * (values - mean[:, None])).sum(axis=1) / np.where(spread > 1e-12 * whole, spread, np.inf)
    return mean - slope * middle


def level_segments(repaired: DataFrame) -> DataFrame:
    """The stretches of each site's history between lasting shifts of its traffic level.

    A day's level is its total beside the mean of the site's days in that calendar month and on
    that weekday, so seasons are no shifts. The cuts have the least sum of squared differences
    from the segments' means plus a penalty per segment that grows with the noise of the days.
    Days without traffic are outages and left out.
    """
    like = Window.partitionBy("site_id", F.month("date"), F.weekday("date"))
    days = repaired.where("total > 0").select("site_id", "date", (F.col("total") / F.avg("total").over(like)).alias("x"))
    return days.groupBy("site_id").applyInPandas(_site_segments, SEGMENT_SCHEMA)


def _site_segments(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    x, dates = days["x"].to_numpy(float), days["date"].to_numpy()
    starts = segment_starts(x)
    ends = np.append(starts[1:], len(x))
    level = np.array([x[a:b].mean() for a, b in zip(starts, ends)])
    return pd.DataFrame(
        {
            "site_id": days["site_id"].iloc[0], "first_date": dates[starts], "last_date": dates[ends - 1],
            "days": ends - starts, "level": level, "change": np.append(np.nan, level[1:] / level[:-1] - 1),
        }
    )


def segment_starts(x: np.ndarray) -> np.ndarray:
    """Where the segments of least cost begin; among equal costs, the fewest segments.

    The best cuts before each day are built from those before earlier days. A start that is
    already dearer than the best, penalty aside, can never win later and is dropped.
    """
    n = len(x)
    noise = np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0
    centred = x - x.mean()
    equal = 1e-12 * (1 + (centred**2).sum())
    if noise <= equal:
        return np.array([0])
    penalty = 3 * noise * np.log(n)
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    best, segments, start = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    open_starts = np.array([0])
    for end in range(1, n + 1):
        spread = squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / (end - open_starts)
        cost = best[open_starts] + np.maximum(spread, 0)
        least = cost.min()
        ties = open_starts[cost <= least + equal]
        start[end] = ties[segments[ties].argmin()]
        best[end], segments[end] = least + penalty, segments[start[end]] + 1
        open_starts = np.append(open_starts[cost <= best[end] + equal], end)
    starts = []
    while n:
        n = start[n]
        starts.append(n)
    return np.array(starts[::-1])
