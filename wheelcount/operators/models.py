"""Per-site models of daily totals: expected values, forecasts and counter drift.

**Linear model per site, fitted by aggregation.** A site's daily total is
modelled as an intercept, a linear trend in years, weekday effects and month
effects (19 coefficients). Least squares only needs the sums ``X'X`` and
``X'y``, which are ordinary aggregates: one ``groupBy("site_id")`` with
partial aggregation computes them for every site at once, however many days a
site has. Only the small per-site systems (19 x 19) are solved in Python, one
group per site via ``applyInPandas``; predictions are then a dot product
evaluated in the JVM after joining the coefficients back.

**Drift.** A counter that is moved or recalibrated shows a lasting step in
its first-direction share or in its level. For every day, the 28 days before
and after are compared with range windows over the site's dates; days whose
step is large and the largest within two weeks are reported.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wheelcount.operators.repair import OBSERVED, nearest_weekday_match

WEEKDAY_EFFECTS = list(range(1, 7))  # Tuesday..Sunday against Monday
MONTH_EFFECTS = list(range(2, 13))  # February..December against January
FEATURES = (
    ["intercept", "trend"]
    + [f"weekday_{d}" for d in WEEKDAY_EFFECTS]
    + [f"month_{m}" for m in MONTH_EFFECTS]
)
TREND_ORIGIN = "2012-01-01"


def feature_columns(date: Column) -> list[Column]:
    """Design-matrix columns of a date, in :data:`FEATURES` order."""
    weekday = F.weekday(date)
    month = F.month(date)
    trend = F.datediff(date, F.lit(TREND_ORIGIN).cast("date")) / F.lit(365.25)
    return (
        [F.lit(1.0), trend.cast("double")]
        + [(weekday == d).cast("double") for d in WEEKDAY_EFFECTS]
        + [(month == m).cast("double") for m in MONTH_EFFECTS]
    )


def _normal_equations(days: DataFrame) -> DataFrame:
    """Per site: ``n`` and the upper triangle of ``X'X`` and ``X'y`` as plain sums."""
    x = feature_columns(F.col("date"))
    y = F.col("total").cast("double")
    k = len(FEATURES)
    sums = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            sums.append(F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}"))
        sums.append(F.sum(x[i] * y).alias(f"xy_{i}"))
    return days.groupBy("site_id").agg(*sums)


def _solve(systems: pd.DataFrame) -> pd.DataFrame:
    """Least-squares coefficients of each site's normal equations (minimum norm if singular)."""
    k = len(FEATURES)
    out = []
    for _, row in systems.iterrows():
        xtx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
        xty = np.array([row[f"xy_{i}"] for i in range(k)])
        coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
        out.append({"site_id": int(row["site_id"]), "n": int(row["n"]), "coef": coef.tolist()})
    return pd.DataFrame(out, columns=["site_id", "n", "coef"])


def fit_daily_model(days: DataFrame) -> DataFrame:
    """``site_id, n, coef``: per-site least-squares coefficients in :data:`FEATURES` order."""
    return (
        _normal_equations(days)
        .groupBy("site_id")
        .applyInPandas(_solve, schema="site_id long, n long, coef array<double>")
    )


def predict(dates: DataFrame, coefficients: DataFrame) -> DataFrame:
    """``dates`` with ``expected``: the fitted value of each site's model on each date."""
    x = feature_columns(F.col("date"))
    value = sum((F.col("coef")[i] * x[i] for i in range(len(FEATURES))), F.lit(0.0))
    return dates.join(coefficients.select("site_id", "coef"), "site_id").withColumn(
        "expected", value
    ).drop("coef")


def expected_daily_model(daily: DataFrame) -> DataFrame:
    """Every day's fitted total from a per-site model trained on the days that were not outages.

    Columns: ``site_id, date, total, expected, residual, trained``.
    """
    # Sites whose outages are not repaired keep them as observed days without traffic.
    trained = (F.col("repair_status") == OBSERVED) & (F.col("total") != 0)
    days = daily.select("site_id", "date", "total", trained.alias("trained"))
    model = fit_daily_model(days.where("trained"))
    return predict(days, model).select(
        "site_id",
        "date",
        "total",
        "expected",
        (F.col("total") - F.col("expected")).alias("residual"),
        "trained",
    )


def forecast_daily_totals(daily: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast of each site's daily totals for the ``horizon`` days after its last day.

    The model is fitted on the repaired history without days of no traffic, which
    are outages; forecasts are never negative. Columns: ``site_id, date, horizon, forecast``.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    model = fit_daily_model(daily.where("total <> 0").select("site_id", "date", "total"))
    last = daily.groupBy("site_id").agg(F.max("date").alias("last_date"))
    ahead = last.select(
        "site_id",
        "last_date",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
    ).select("site_id", F.date_add("last_date", F.col("horizon")).alias("date"), "horizon")
    return predict(ahead, model).select(
        "site_id", "date", "horizon", F.greatest(F.col("expected"), F.lit(0.0)).alias("forecast")
    )


def forecast_backtest(daily: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecasts of each site's last ``horizon`` days from earlier days only, beside what was counted.

    ``daily`` is the repaired daily table. Outage days in the window are left out. ``last_year`` is the mean
    repaired total of the nearest same-weekday days a year earlier, the guess a forecast must
    beat. Columns: ``site_id, date, actual, predicted, last_year``.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    ends = daily.groupBy("site_id").agg(F.date_sub(F.max("date"), horizon).alias("cut_off"))
    split = daily.join(ends, "site_id")
    # A repaired day takes its total from earlier years, so no day before the cut-off knows a later one.
    model = fit_daily_model(split.where("date <= cut_off and total <> 0").select("site_id", "date", "total"))
    window = split.where("date > cut_off and observed_total <> 0").select("site_id", "date", F.col("observed_total").alias("actual"))
    matches = (
        nearest_weekday_match(daily)
        .join(window.select("site_id", "date"), ["site_id", "date"], "left_semi")
        .groupBy("site_id", "date")
        .agg(F.avg("match_total").alias("last_year"))
    )
    predicted = predict(window.select("site_id", "date"), model).withColumn("predicted", F.greatest("expected", F.lit(0.0)))
    return (
        window.join(predicted.drop("expected"), ["site_id", "date"], "left")
        .join(matches, ["site_id", "date"], "left")
        .select("site_id", "date", "actual", "predicted", "last_year")
    )


def counter_drift_detection(
    daily: DataFrame,
    sites: DataFrame,
    days: int = 28,
    min_days: int = 21,
    share_step: float = 0.1,
    level_ratio: float = 2.0,
) -> DataFrame:
    """Dates where a site's first-direction share or its level steps lastingly.

    For each day the ``days`` days before it are compared with the ``days``
    days from it on (each side needing ``min_days`` days present). A share
    step of at least ``share_step`` (only for sites with both directions), or
    a level ratio of at least ``level_ratio`` either way, is reported on the
    day where the step is largest within half a window.
    Columns: ``site_id, date, kind, before, after, change``.
    """
    directional = sites.where(F.col("a_column").isNotNull() & F.col("b_column").isNotNull()).select(
        "site_id", F.lit(True).alias("directional")
    )
    both = F.col("dir_a") + F.col("dir_b")
    base = daily.join(directional, "site_id", "left").select(
        "site_id",
        "date",
        F.col("total").cast("double").alias("level"),
        F.when(F.col("directional") & (both > 0), F.col("dir_a") / both).alias("share"),
    )
    order = Window.partitionBy("site_id").orderBy(F.unix_date("date"))
    before = order.rangeBetween(-days, -1)
    after = order.rangeBetween(0, days - 1)
    near = order.rangeBetween(-(days // 2), days // 2)
    stats = base.select(
        "site_id",
        "date",
        F.avg("level").over(before).alias("level_before"),
        F.avg("level").over(after).alias("level_after"),
        F.avg("share").over(before).alias("share_before"),
        F.avg("share").over(after).alias("share_after"),
        F.count("share").over(before).alias("share_days_before"),
        F.count("share").over(after).alias("share_days_after"),
        F.count(F.lit(1)).over(before).alias("days_before"),
        F.count(F.lit(1)).over(after).alias("days_after"),
    )
    full = (F.col("days_before") >= min_days) & (F.col("days_after") >= min_days)
    share_full = (F.col("share_days_before") >= min_days) & (F.col("share_days_after") >= min_days)
    share_change = F.col("share_after") - F.col("share_before")
    level_change = F.log(F.col("level_after") + 1) - F.log(F.col("level_before") + 1)
    scored = stats.select(
        "site_id",
        "date",
        F.when(share_full, share_change).alias("share_change"),
        F.when(full, level_change).alias("level_change"),
        "share_before",
        "share_after",
        "level_before",
        "level_after",
    )
    peaks = scored.select(
        "*",
        F.max(F.abs("share_change")).over(near).alias("share_peak"),
        F.max(F.abs("level_change")).over(near).alias("level_peak"),
    )
    share_rows = peaks.where(
        (F.abs("share_change") >= share_step) & (F.abs("share_change") == F.col("share_peak"))
    ).select(
        "site_id", "date", F.lit("direction_share").alias("kind"),
        F.col("share_before").alias("before"), F.col("share_after").alias("after"),
        F.col("share_change").alias("change"),
    )
    level_rows = peaks.where(
        (F.abs("level_change") >= float(np.log(level_ratio))) & (F.abs("level_change") == F.col("level_peak"))
    ).select(
        "site_id", "date", F.lit("level").alias("kind"),
        F.col("level_before").alias("before"), F.col("level_after").alias("after"),
        F.try_divide(F.col("level_after"), F.col("level_before")).alias("change"),
    )
    return share_rows.unionByName(level_rows)
