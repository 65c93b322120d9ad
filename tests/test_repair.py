"""Outage repair checked against a brute-force, day-by-day repair in plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import daily_feed
from conftest import assert_same_rows
from wheelcount.plans import jobs


def _doy(day: dt.date) -> int:
    return day.timetuple().tm_yday


def _donors(days: dict[dt.date, int], target: dt.date) -> list[dt.date]:
    """Per earlier year, the same-weekday days nearest in day of year (ties kept)."""
    found = []
    for year in sorted({d.year for d in days if d.year < target.year}):
        same = [d for d in days if d.year == year and d.weekday() == target.weekday()]
        if not same:
            continue
        best = min(abs(_doy(d) - _doy(target)) for d in same)
        found += [d for d in same if abs(_doy(d) - _doy(target)) == best]
    return found


def _median(values: list[int]) -> int:
    s = sorted(values)
    mid = len(s) // 2
    return s[mid] if len(s) % 2 else (s[mid - 1] + s[mid]) // 2


def brute_repair(days: dict[dt.date, int], flagged: bool) -> dict[dt.date, tuple[int, str]]:
    """Repair outages one at a time in date order, so repaired days feed later ones."""
    current = dict(days)
    status = {d: "observed" for d in days}
    if flagged:
        for target in sorted(d for d, total in days.items() if total == 0):
            donors = _donors(days, target)
            if donors:
                current[target] = _median([current[d] for d in donors])
                status[target] = "repaired"
            else:
                status[target] = "no_donor"
    return {d: (current[d], status[d]) for d in days}


def made_up_history(seed: int) -> dict[int, dict[dt.date, int]]:
    """Made-up daily totals for three sites: random gaps, scattered and chained outages."""
    rng = random.Random(seed)
    history = {}
    for site_id in (1, 2, 3):
        days = {}
        start = dt.date(2018 + site_id % 2, 1, 1)
        day = start
        while day < dt.date(2023, 3, 1):
            if rng.random() > 0.08:
                days[day] = 0 if rng.random() < 0.06 else rng.randint(1, 400)
            day += dt.timedelta(days=1)
        # The same spring weekday down year after year: each repair must use the previous one.
        anchor = dt.date(2019, 4, 10)
        for k in range(4):
            days[anchor + dt.timedelta(weeks=52 * k)] = 0
        history[site_id] = days
    return history


@pytest.mark.parametrize("seed", [3, 17])
def test_repair_matches_day_by_day_repair(spark, scratch_folder, seed):
    history = made_up_history(seed)
    repair_flags = {1: True, 2: True, 3: False}
    folder = daily_feed(spark, scratch_folder, history, repair_flags)

    actual = sorted(
        (r["site_id"], r["date"], r["total"], r["observed_total"], r["repair_status"])
        for r in jobs.repair_outages(spark, folder).collect()
    )
    expected = sorted(
        (site_id, day, total, days[day], status)
        for site_id, days in history.items()
        for day, (total, status) in brute_repair(days, repair_flags[site_id]).items()
    )
    assert_same_rows(actual, expected)
    assert any(status == "repaired" for *_, status in expected)


def test_donors_match_brute_force(spark, scratch_folder):
    history = made_up_history(5)
    folder = daily_feed(spark, scratch_folder, history, {1: True, 2: True, 3: False})

    actual = sorted(
        (r["site_id"], r["target_date"], r["donor_date"], r["donor_year"], r["distance"], r["donor_total"])
        for r in jobs.prior_year_donors(spark, folder).collect()
    )
    expected = sorted(
        (site_id, target, d, d.year, abs(_doy(d) - _doy(target)), days[d])
        for site_id, days in history.items()
        if site_id != 3
        for target in days
        if days[target] == 0
        for d in _donors(days, target)
    )
    assert_same_rows(actual, expected)

    medians = {(r["site_id"], r["date"]): (r["donors"], r["median_total"]) for r in jobs.donor_median(spark, folder).collect()}
    for site_id, days in history.items():
        if site_id == 3:
            continue
        for target in (d for d, total in days.items() if total == 0):
            donors = _donors(days, target)
            expected_median = _median([days[d] for d in donors]) if donors else None
            assert medians[(site_id, target)] == (len(donors), expected_median)
