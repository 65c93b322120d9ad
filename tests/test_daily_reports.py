"""Daily reports checked against plain-Python computations over the repaired days."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pytest

from builders import daily_feed
from conftest import assert_same_rows
from test_repair import brute_repair, made_up_history
from wheelcount.operators import models, profiles
from wheelcount.plans import jobs

FLAGS = {1: True, 2: True, 3: False}


@pytest.fixture(scope="module")
def history():
    return made_up_history(11)


@pytest.fixture(scope="module")
def folder(spark, history, tmp_path_factory):
    return daily_feed(spark, str(tmp_path_factory.mktemp("daily-reports")), history, FLAGS)


@pytest.fixture(scope="module")
def repaired(history):
    """site -> {date: repaired total}."""
    return {
        s: {d: total for d, (total, _) in brute_repair(days, FLAGS[s]).items()} for s, days in history.items()
    }


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_rolling_365_day_sum(spark, folder, repaired):
    actual = sorted(
        (r["site_id"], r["date"], r["rolling_total"], r["days_present"])
        for r in jobs.rolling_365_day_sum(spark, folder).collect()
    )
    expected = []
    for s, days in repaired.items():
        first = min(days)
        for d in days:
            window = [t for day, t in days.items() if d - dt.timedelta(days=364) <= day <= d]
            full = first <= d - dt.timedelta(days=364)
            expected.append((s, d, sum(window) if full else None, len(window)))
    assert_same_rows(actual, sorted(expected))


def test_rolling_yearly_sum_counts_rows_not_days(spark, folder, repaired):
    actual = {(r["site_id"], r["date"]): r["rolling_total"] for r in jobs.rolling_yearly_sum(spark, folder).collect()}
    for s, days in repaired.items():
        ordered = sorted(days)
        for i, d in enumerate(ordered):
            want = sum(days[x] for x in ordered[i - 364 : i + 1]) if i >= 364 else None
            assert actual[(s, d)] == want


def test_rolling_yearly_sum_on_spaced_dates(spark, tmp_path):
    # 366 made-up days, totals 1..366, with irregular gaps between dates.
    days, day = {}, dt.date(2015, 1, 1)
    for n in range(1, 367):
        days[day] = n
        day += dt.timedelta(days=1 + n % 3)
    folder = daily_feed(spark, str(tmp_path), {7: days}, {7: False})
    rolled = [r["rolling_total"] for r in jobs.rolling_yearly_sum(spark, folder).orderBy("date").collect()]
    assert rolled[:364] == [None] * 364
    assert rolled[364:] == [66795, 67160]


def test_outage_runs(spark, folder, history):
    actual = sorted(
        (r["site_id"], r["start_date"], r["end_date"], r["days"]) for r in jobs.outage_runs(spark, folder).collect()
    )
    expected = []
    for s, days in history.items():
        run = None
        for d in sorted(days):
            if days[d] == 0 and run and run[1] + dt.timedelta(days=1) == d:
                run[1] = d
            elif days[d] == 0:
                if run:
                    expected.append((s, run[0], run[1], (run[1] - run[0]).days + 1))
                run = [d, d]
            else:
                if run:
                    expected.append((s, run[0], run[1], (run[1] - run[0]).days + 1))
                run = None
        if run:
            expected.append((s, run[0], run[1], (run[1] - run[0]).days + 1))
    assert_same_rows(actual, sorted(expected))


def test_reading_gaps(spark, folder, history):
    actual = sorted(
        (r["site_id"], r["gap_start"], r["gap_end"], r["missing_hours"]) for r in jobs.reading_gaps(spark, folder).collect()
    )
    expected = []
    for s, days in history.items():
        stamps = sorted(dt.datetime(d.year, d.month, d.day, 8) for d in days)
        for a, b in zip(stamps, stamps[1:]):
            if b - a > dt.timedelta(hours=1):
                start, end = a + dt.timedelta(hours=1), b - dt.timedelta(hours=1)
                expected.append((s, start, end, int((end - start).total_seconds() // 3600) + 1))
    assert_same_rows(actual, sorted(expected))


def test_busiest_days_keep_ties(spark, folder, repaired):
    actual = sorted(
        (r["site_id"], r["date"], r["total"], r["rank"]) for r in jobs.busiest_days(spark, folder).collect()
    )
    expected = []
    for s, days in repaired.items():
        for d, t in days.items():
            rank = 1 + sum(1 for other in days.values() if other > t)
            if rank <= 10:
                expected.append((s, d, t, rank))
    assert_same_rows(actual, sorted(expected))


def test_weekly_totals(spark, folder, repaired):
    actual = sorted(
        (r["site_id"], r["iso_year"], r["iso_week"], r["week_start"], r["total"], r["days"])
        for r in jobs.weekly_totals(spark, folder).collect()
    )
    weeks: dict = {}
    for s, days in repaired.items():
        for d, t in days.items():
            y, w, wd = d.isocalendar()
            key = (s, y, w, d - dt.timedelta(days=wd - 1))
            total, n = weeks.get(key, (0, 0))
            weeks[key] = (total + t, n + 1)
    assert_same_rows(actual, sorted((*k, t, n) for k, (t, n) in weeks.items()))


def test_weekday_profile(spark, folder, repaired):
    groups: dict = {}
    for s, days in repaired.items():
        for d, t in days.items():
            groups.setdefault((s, d.weekday(), d.year), []).append(t)
    rows = jobs.weekday_profile(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r["site_id"], r["weekday"], r["year"])]
        assert r["day_name"] == dt.date(2024, 1, 1 + r["weekday"]).strftime("%A")
        assert _close(r["total_crossings_mean"], statistics.mean(values))
        assert _close(r["total_crossings_std"], statistics.stdev(values) if len(values) > 1 else None)


def test_site_daily_correlation(spark, folder, repaired):
    rows = {(r["site_a"], r["site_b"]): r for r in jobs.site_daily_correlation(spark, folder).collect()}
    sites = sorted(repaired)
    expected = {}
    for i, a in enumerate(sites):
        for b in sites[i + 1 :]:
            common = sorted(set(repaired[a]) & set(repaired[b]))
            if len(common) < 30:
                continue
            x = np.array([repaired[a][d] for d in common], dtype=float)
            y = np.array([repaired[b][d] for d in common], dtype=float)
            expected[(a, b)] = (len(common), float(np.corrcoef(x, y)[0, 1]))
    assert set(rows) == set(expected)
    for key, (days, r) in expected.items():
        assert rows[key]["days"] == days
        assert _close(rows[key]["r"], r)


def test_holidays_are_a_weekday_of_their_own(spark):
    days = spark.sql("""
        select 1L site_id, date'2021-03-01' + cast(id as int) date, cast((id % 7) as int) weekday, 2021 year, 10 + id total
        from range(14) union all select 2L, date'2021-03-01', 0, 2021, 5L""")
    regions = spark.createDataFrame([(1, 9)], "site_id long, region_id long")
    holidays = spark.sql("select 9L region_id, date'2021-03-01' date from range(2)")  # entered twice
    rows = {(r.site_id, r.weekday): r for r in profiles.holiday_adjusted_profile(days, regions, holidays).collect()}
    assert (rows[1, 7].day_name, rows[1, 7].days, rows[1, 7].total_crossings_mean) == ("Holiday", 1, 10)
    assert (rows[1, 0].day_name, rows[1, 0].days, rows[1, 0].total_crossings_mean) == ("Monday", 1, 17)
    assert rows[1, 0].total_crossings_std is None and rows[1, 1].days == 2
    assert rows[2, 0].days == 1 and (2, 7) not in rows


def test_expected_model_ignores_days_without_traffic(spark):
    days = spark.sql("""
        select 1L site_id, date'2020-01-01' + cast(id as int) date, if(id % 5 = 0, 0L, 100L) total,
               'observed' repair_status from range(400)""")
    fitted = models.expected_daily_model(days).collect()
    assert all(r.trained == (r.total != 0) for r in fitted)
    assert all(abs(r.expected - 100) < 1 for r in fitted)
    assert all(abs(r.forecast - 100) < 1 for r in models.forecast_daily_totals(days).collect())
