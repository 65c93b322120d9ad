"""Back-tested forecasts, usage groups and the deletion of replaced exports, on made-up readings."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from builders import daily_feed
from wheelcount.operators import usage
from wheelcount.plans import jobs

HOURLY = "site_id long, weekday int, hour int, total long"


def test_backtest_uses_no_day_of_the_window(spark, scratch_folder):
    start, days = dt.date(2020, 1, 1), 800
    total = lambda n: 300 + n // 10 + (200 if (start + dt.timedelta(n)).weekday() < 5 else 0)
    known = {start + dt.timedelta(n): total(n) for n in range(days)}
    last = max(known)
    changed = {day: (0 if day == last else 9 * count if day > last - dt.timedelta(28) else count) for day, count in known.items()}
    folder = daily_feed(spark, scratch_folder, {1: known, 2: changed, 3: {last: 5}})
    rows = {(r.site_id, r.date): r for r in jobs.forecast_backtest(spark, folder).collect()}
    assert len(rows) == 28 + 27 + 1  # an outage in the window is left out
    for (site_id, day), row in rows.items():
        if site_id == 3:
            assert (row.actual, row.predicted, row.last_year) == (5, None, None)
            continue
        assert row.actual == (known if site_id == 1 else changed)[day]
        assert row.predicted == pytest.approx(rows[1, day].predicted) and abs(row.predicted - known[day]) < 5
        assert abs(row.last_year - (known[day] - 36)) < 2  # the same weekday, 364 days earlier


def made_up_hours(spark, profiles):
    rows = [(i, cell // 24, cell % 24, int(n)) for i, profile in profiles.items() for cell, n in enumerate(profile) if n]
    return spark.createDataFrame(rows, HOURLY).repartition(3)


def test_usage_groups_are_settled_and_blind_to_size(spark):
    rng = random.Random(5)
    kinds = [[rng.randrange(50) for _ in range(168)] for _ in range(3)]
    profiles = {i: [n * 20 + rng.randrange(60) for n in kinds[i % 3]] for i in range(30)}
    profiles[30] = [7 * n for n in profiles[0]]
    profiles[31] = [0] * 168
    found = {r.site_id: r for r in usage.site_usage_groups(made_up_hours(spark, profiles), 3).collect()}
    assert set(found) == set(range(31)) and {r.usage_group for r in found.values()} == {0, 1, 2}
    assert len({(i % 3, found[i].usage_group) for i in range(31)}) == 3 and found[30][1:] == found[0][1:]
    for k in (1, 5):
        rows = usage.site_usage_groups(made_up_hours(spark, profiles), k).collect()
        assert {r.usage_group for r in rows} == set(range(k))
        shares = {r.site_id: np.array(profiles[r.site_id]) / sum(profiles[r.site_id]) for r in rows}
        centres = [np.mean([shares[r.site_id] for r in rows if r.usage_group == g], axis=0) for g in range(k)]
        for r in rows:
            near = [np.linalg.norm(shares[r.site_id] - centre) for centre in centres]
            assert r.distance == pytest.approx(near[r.usage_group]) and r.distance <= 1.01 * min(near) + 1e-9


def test_fewer_profiles_than_groups(spark):
    same = {1: [1] * 168, 2: [2] * 168, 3: [0] * 167 + [5]}
    rows = {r.site_id: r for r in usage.site_usage_groups(made_up_hours(spark, same), 4).collect()}
    assert rows[1].usage_group == rows[2].usage_group != rows[3].usage_group and max(r.distance for r in rows.values()) < 1e-12
    assert usage.site_usage_groups(spark.createDataFrame([], HOURLY)).collect() == []
