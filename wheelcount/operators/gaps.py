"""Estimates for hours without a count, which the repair of whole silent days can't see.

A site's history is a table of days by hours of the day. Few patterns explain most of such a
table: a level, a commuting shape, a leisure shape. So each day is written as a mix of ``RANK``
hourly patterns, fitted in turns to the known hours only. A day's own hours and the mixes of like
days near it both say what its mix is; a day without any count takes that of its like.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelcount.operators.hourly import READING_KEY

RANK = 2
PASSES = 12
#: Weight of like days beside a day's own hours, which weigh 1 if all are known.
NEIGHBOUR_WEIGHT = 0.1
#: Weeks over which the likeness of days of one weekday fades, and its share a year apart.
FADE_WEEKS, YEARLY_SHARE, FAR_SHARE = 2.0, 0.05, 1e-6
WEEKS_A_YEAR = 365.2425 / 7

#: A known hour is held back for the test if its place in a run of 16-hour blocks is a multiple of 23.
TEST_BLOCK_HOURS, TEST_EVERY = 16, 23

ESTIMATE_SCHEMA = "site_id long, ts timestamp_ntz, is_test boolean, actual long, estimate double"


def counted_hours(classified: DataFrame) -> DataFrame:
    """``site_id, hour, total``: the sum of distinct readings per hour, in whole hours since 1970.

    Only hours with a record that holds a total; a missing total would read as zero.
    """
    readings = (
        classified.where(F.col("reason").isNull())
        .groupBy(*READING_KEY)
        .agg(F.max(F.col("total_text").isNotNull()).alias("counted"))
    )
    hour = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour("ts")
    hours = readings.groupBy("site_id", hour.alias("hour")).agg(F.sum("total").alias("total"), F.max("counted").alias("counted"))
    return hours.where("counted").drop("counted")


def missing_hour_estimates(classified: DataFrame) -> DataFrame:
    """``site_id, ts, is_test, actual, estimate`` of every missing hour and every test hour.

    Missing are the hours without a count between a site's first and last known hour. Test hours
    are known ones that the fit never sees, so ``actual`` beside ``estimate`` shows how good the
    estimates are. ``estimate`` is null only where every known hour is a test hour. A task holds
    one site's hours: a number per hour of its calendar, however many records were landed.
    """
    return counted_hours(classified).groupBy("site_id").applyInPandas(_site_estimates, ESTIMATE_SCHEMA)


def _site_estimates(hours: pd.DataFrame) -> pd.DataFrame:
    known_at = hours["hour"].to_numpy(np.int64)
    first_day, last_day = known_at.min() // 24, known_at.max() // 24
    at = np.arange(first_day * 24, last_day * 24 + 24)
    counts, known = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=bool)
    counts[known_at - at[0]] = hours["total"].to_numpy(np.int64)
    known[known_at - at[0]] = True

    held_back = at // TEST_BLOCK_HOURS % TEST_EVERY == 0
    test = known & held_back & np.repeat(counts.reshape(-1, 24).sum(axis=1) != 0, 24)
    learn = known & ~test
    estimate = np.full(len(at), np.nan)
    if learn.any():
        # Silent days say nothing about traffic. They are told without the hours held back.
        lively = learn & np.repeat(np.where(held_back, 0, counts).reshape(-1, 24).any(axis=1), 24)
        use = lively if lively.any() else learn
        estimate = completed(counts.reshape(-1, 24), use.reshape(-1, 24)).ravel()

    listed = test | (~known & (at > known_at.min()) & (at < known_at.max()))
    return pd.DataFrame(
        {
            "site_id": hours["site_id"].iloc[0],
            "ts": at[listed].astype("datetime64[h]").astype("datetime64[us]"),
            "is_test": test[listed],
            "actual": pd.arrays.IntegerArray(counts[listed], ~test[listed]),
            "estimate": estimate[listed],
        }
    )


def completed(counts: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Expected counts, at least 0, for all cells of a table of days by 24 hours from its known cells."""
    weight = known.astype(np.float64)
    scale = np.abs(counts[known]).mean()
    if not scale:
        return np.zeros(counts.shape)
    table = np.where(known, counts / scale, 0.0)
    patterns = _first_patterns(table, weight)
    like = np.zeros((len(table), patterns.shape[1]))
    for _ in range(PASSES):
        mixes = _ridge(table, weight, patterns, like)
        like = _mixes_of_like_days(mixes, weight.mean(axis=1))
        mixes = _ridge(table, weight, patterns, like)
        # An hour of the day that was never counted takes the mean of the others.
        usual = patterns[weight.any(axis=0)].mean(axis=0)
        patterns = _ridge(table.T, weight.T, mixes, np.tile(usual, (24, 1)), 1e-3)
        patterns, turn = np.linalg.qr(patterns)
        like = like @ turn.T
    return np.maximum(_ridge(table, weight, patterns, like) @ patterns.T, 0.0) * scale


def _first_patterns(table: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The main patterns of the table with its gaps filled by each hour's mean."""
    seen = weight.sum(axis=0)
    means = np.where(seen > 0, table.sum(axis=0) / np.maximum(seen, 1), table.sum() / weight.sum())
    filled = np.where(weight > 0, table, means)
    _, vectors = np.linalg.eigh(filled.T @ filled)
    return vectors[:, ::-1][:, :RANK]


def _ridge(table: np.ndarray, weight: np.ndarray, factors: np.ndarray, prior: np.ndarray, pull: float = NEIGHBOUR_WEIGHT) -> np.ndarray:
    """Per row, the mix of ``factors`` that fits its known cells and stays near its ``prior``."""
    square = np.einsum("dh,hr,hs->drs", weight, factors, factors, optimize=True) + pull * np.eye(factors.shape[1])
    return np.linalg.solve(square, (table @ factors + pull * prior)[..., None])[..., 0]


def _mixes_of_like_days(mixes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Per day, the mean mix of the other days of its weekday, the near ones and those of its season first."""
    usual = (weight[:, None] * mixes).sum(axis=0) / weight.sum()
    like = np.empty_like(mixes)
    for weekday in range(min(7, len(mixes))):
        mix, known = mixes[weekday::7], weight[weekday::7]
        apart = np.abs(np.arange(1 - len(mix), len(mix)))
        off_season = np.abs(apart - np.round(apart / WEEKS_A_YEAR) * WEEKS_A_YEAR)
        near = np.exp(-apart / FADE_WEEKS) + YEARLY_SHARE * np.exp(-off_season / FADE_WEEKS) + FAR_SHARE
        near[apart == 0] = 0.0
        total = np.convolve(near, known, "valid") + FAR_SHARE
        for r in range(mix.shape[1]):
            like[weekday::7, r] = (np.convolve(near, known * mix[:, r], "valid") + FAR_SHARE * usual[r]) / total
    return like
