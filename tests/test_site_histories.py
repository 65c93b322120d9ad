"""Estimated hours, yearly averages, trends, level shifts and joint outages, on made-up counts."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from builders import export, reading, site, write_landed
from wheelcount.operators import annual, gaps, outages, trends
from wheelcount.plans import jobs

PARSED = "site_id long, ts timestamp_ntz, total long, dir_a long, dir_b long, reason string, total_text string"
DAILY = "site_id long, date date, total long"
MONTHLY = "site_id long, year int, month int, total_crossings_mean double"
EPOCH = dt.datetime(1970, 1, 1)


def held_back(ts: dt.datetime) -> bool:
    return int((ts - EPOCH).total_seconds() // 3600) // 16 % 23 == 0


def parsed(spark, counts):
    """Parsed records, one per site and time; a count of None is a record without a total."""
    rows = [(s, ts, n or 0, 0, 0, None, None if n is None else str(n)) for (s, ts), n in counts.items()]
    return spark.createDataFrame(rows, PARSED)


def test_missing_hours_are_estimated_without_the_hours_held_back(spark):
    rng, start, counts = random.Random(3), dt.datetime(2021, 1, 1), {}
    for n in range(370 * 24):
        ts = start + dt.timedelta(hours=n)
        commuting = 90 if ts.weekday() < 5 and ts.hour in (7, 8, 17) else 0
        season = 1.5 + np.sin(n / 8760 * 2 * np.pi)
        counts[1, ts] = int(season * (5 + commuting + 3 * (12 - abs(12 - ts.hour))) + rng.random() * 6)
    outage = {ts for _, ts in counts if ts.date() == next(t for _, t in counts if held_back(t)).date()}
    counts.update({(1, ts): 0 for ts in outage})
    lost = {ts for _, ts in counts if dt.datetime(2021, 6, 1, 5) <= ts < dt.datetime(2021, 6, 4) or ts.day == ts.hour == 9}
    truth = dict(counts)
    for ts in lost:
        counts[1, ts] = None
    rows = {r.ts: r for r in gaps.missing_hour_estimates(parsed(spark, counts)).collect()}

    test = {ts for (_, ts), n in counts.items() if n is not None and held_back(ts) and ts not in outage}
    assert test and outage & {ts for _, ts in counts if held_back(ts)}
    assert set(rows) == test | lost and {ts for ts, r in rows.items() if r.is_test} == test
    assert all(r.actual == (counts[1, ts] if r.is_test else None) and r.estimate >= 0 for ts, r in rows.items())
    by_hour = defaultdict(list)
    for (_, ts), n in counts.items():
        if n is not None and ts not in test:
            by_hour[ts.hour].append(n)
    for hours in (test, lost):
        plain = sum(abs(truth[1, ts] - np.mean(by_hour[ts.hour])) for ts in hours)
        assert sum(abs(truth[1, ts] - rows[ts].estimate) for ts in hours) < plain / 3

    changed = {key: 7 * n + 1 if key[1] in test else n for key, n in counts.items()}
    again = {r.ts: r for r in gaps.missing_hour_estimates(parsed(spark, changed)).collect()}
    assert all(again[ts].estimate == pytest.approx(rows[ts].estimate) for ts in test)


def test_hours_of_very_short_and_silent_histories(spark):
    first = next(EPOCH + dt.timedelta(hours=16 * 23 * n) for n in range(1000, 1100) if n * 16 * 23 % 24 == 0)
    hour = lambda n: first + dt.timedelta(hours=n)
    assert held_back(hour(0)) and held_back(hour(2)) and not held_back(hour(17))
    counts = {
        (1, hour(0)): 4, (1, hour(2)): 6,  # only hours held back: nothing to learn from
        (2, hour(17)): 5, (2, hour(19)): 5, (2, hour(20)): None,
        (3, hour(17)): 0, (3, hour(19)): 0,
        (4, hour(17)): None,
    }
    rows = {(r.site_id, r.ts): tuple(r)[2:] for r in gaps.missing_hour_estimates(parsed(spark, counts)).collect()}
    assert rows.pop((2, hour(18))) == (False, None, pytest.approx(5, rel=0.2))
    assert rows == {
        (1, hour(0)): (True, 4, None), (1, hour(1)): (False, None, None), (1, hour(2)): (True, 6, None),
        (3, hour(18)): (False, None, 0.0),
    }
    assert gaps.missing_hour_estimates(parsed(spark, counts).where("false")).collect() == []


def test_landed_records_make_an_hour_known_only_with_a_good_total(spark, scratch_folder):
    one, at = site(1), lambda hour, minute=0: dt.datetime(2021, 3, 2, hour, minute)
    texts = [
        reading(one, at(1), 5), reading(one, at(1), 5), reading(one, at(1, 30), 7), reading(one, at(2), None, 3, 4),
        reading(one, at(3), "n/a"), reading(one, at(4), 0), reading(one, at(6), None),
    ]
    records = [(one[3], 1, n, text) for n, text in enumerate(texts)]
    folder = write_landed(spark, scratch_folder, [one], [export(1, one[3], dt.datetime(2021, 4, 1))], records)
    hours = gaps.counted_hours(jobs.CounterTables.from_folder(spark, folder).classified).collect()
    assert sorted((r.hour % 24, r.total) for r in hours) == [(1, 12), (4, 0)]
    assert sorted(r.ts.hour for r in jobs.missing_hour_estimates(spark, folder).collect()) == [2, 3]


def test_partly_counted_years_are_judged_by_complete_ones(spark):
    rng, whole = random.Random(8), [dt.date(2021, 1, 1) + dt.timedelta(n) for n in range(365)]
    busy = {day: rng.randrange(50, 150) for day in whole}
    totals = {(s, day): busy[day] * s for s in (1, 2) for day in whole if not (s == 2 and day.day == 31)}
    totals |= {(3, day): busy[day] * 5 for day in whole[150:190]} | {(3, whole[200]): 0}
    totals |= {(4, dt.date(2019, 5, 1)): 9}
    found = lambda t: {(r.site_id, r.year): tuple(r)[2:] for r in annual.annual_average_daily_traffic(spark.createDataFrame([(*k, n) for k, n in t.items()], DAILY)).collect()}
    rows = found(totals)

    def observed(site_id):
        pairs = defaultdict(list)
        for (s, day), n in totals.items():
            if s == site_id:
                pairs[day.month, day.weekday()].append(n)
        assert len(pairs) == 84
        return np.mean([np.mean(p) for p in pairs.values()])

    aadt = {s: observed(s) for s in (1, 2)}
    factors = {day: np.mean([totals[s, day] / aadt[s] for s in (1, 2) if (s, day) in totals]) for day in whole[150:190]}
    factored = sum(totals[3, day] for day in factors) / sum(factors.values())
    assert rows == {
        (1, 2021): (365, pytest.approx(aadt[1]), "observed"), (2, 2021): (358, pytest.approx(aadt[2]), "observed"),
        (3, 2021): (40, pytest.approx(factored), "factored"), (4, 2019): (1, None, "none"),
    }
    scaled = found({(s, day): n * 10 if s == 1 else n for (s, day), n in totals.items()})
    assert scaled[1, 2021][1] == pytest.approx(10 * aadt[1]) and scaled[3, 2021][1] == pytest.approx(factored)


def test_freak_months_bend_neither_trend_nor_season(spark):
    truth = {n: (100 + 2 * n, 30 * float(np.cos(n % 12 / 6 * np.pi))) for n in range(72)}
    rng = random.Random(7)
    y = {n: sum(parts) + rng.gauss(0, 8) for n, parts in truth.items()}
    y[20], y[45] = 400.0, 0.0
    rows = [(1, 2015 + n // 12, n % 12 + 1, v) for n, v in y.items() if n != 33] + [(2, 2015 + n // 12, n % 12 + 1, 1.0) for n in range(23)]
    rows += [(3, 2015, 1, 4.0), (3, 2016, 12, 4.0)]
    found = defaultdict(dict)
    for r in trends.trend_decomposition(spark.createDataFrame(rows, MONTHLY)).collect():
        found[r.site_id][(r.year - 2015) * 12 + r.month - 1] = r
    assert {s: len(months) for s, months in found.items()} == {1: 72, 3: 24}
    for n, r in found[1].items():
        assert r.y == pytest.approx(r.trend + r.season + r.remainder)
        assert abs(r.trend - truth[n][0]) < 15 and abs(r.season - truth[n][1]) < 15
    assert found[1][33].y == pytest.approx((y[32] + y[34]) / 2) and found[1][20].remainder > 200 and found[1][45].remainder < -120
    assert all((r.y, r.trend, r.season) == pytest.approx((4, 4, 0)) for r in found[3].values())


def test_trend_equals_lines_fitted_month_by_month():
    rng = np.random.default_rng(2)
    y, month = rng.normal(100, 9, 40).cumsum(), (np.arange(40) + 5) % 12
    trend, weights = np.zeros(40), np.ones(40)
    for _ in range(16):
        means = np.array([np.average((y - trend)[month == m], weights=weights[month == m]) for m in range(12)])
        season = (means - means.mean())[month]
        for i in range(40):
            apart = np.abs(np.arange(40) - i)
            near = np.clip(1 - (apart / sorted(apart)[18]) ** 3, 0, None) ** 3
            trend[i] = np.polyval(np.polyfit(np.arange(40), y - season, 1, w=np.sqrt(near * weights)), i)
        size = np.abs(y - trend - season)
        weights = np.clip(1 - (size / (6 * np.median(size))) ** 2, 0, None) ** 2
    assert np.allclose(trends.decomposed(y, month)[:2], [trend, season])


def cheapest_cuts(x):
    """All ways to cut ``x``, tried one by one."""
    penalty = 3 * np.mean(np.diff(x) ** 2) / 2 * np.log(len(x))
    ways = (c for k in range(len(x)) for c in itertools.combinations(range(1, len(x)), k))
    cost = lambda cuts: sum(((p - p.mean()) ** 2).sum() + penalty for p in np.split(x, cuts))
    return [0, *min(ways, key=lambda cuts: (round(cost(cuts), 9), len(cuts)))]


def test_segments_equal_an_exhaustive_search():
    rng, shifted = np.random.default_rng(4), 0
    for _ in range(40):
        x = np.repeat(rng.choice([1.0, 2.0, 5.0], 3), [4, 3, 4]) + rng.normal(0, 0.2, 11)
        assert trends.segment_starts(x).tolist() == cheapest_cuts(x)
        shifted += len(cheapest_cuts(x)) > 1
    assert shifted > 10
    assert trends.segment_starts(np.ones(1)).tolist() == trends.segment_starts(np.full(50, 0.1)).tolist() == [0]


def test_a_lasting_shift_is_found_and_seasons_are_none(spark):
    rng, start = random.Random(1), dt.date(2018, 1, 1)
    days = [start + dt.timedelta(n) for n in range(4 * 365)]
    usual = lambda day: (1000 if day.month in (6, 7, 8) else 400) * (1 if day.weekday() < 5 else 0.5) * rng.uniform(0.9, 1.1)
    moved = dt.date(2020, 1, 1)
    rows = [(1, day, int(usual(day) * (2 if day >= moved else 1))) for day in days] + [(2, day, int(usual(day))) for day in days]
    rows += [(1, days[-1] + dt.timedelta(1), 0), (3, start, 0), (4, start, 8)]
    found = defaultdict(list)
    for r in trends.level_segments(spark.createDataFrame(rows, DAILY)).orderBy("site_id", "first_date").collect():
        found[r.site_id].append(r)
    assert {s: len(r) for s, r in found.items()} == {1: 2, 2: 1, 4: 1}
    before, after = found[1]
    assert (before.first_date, before.change, after.first_date, after.last_date) == (start, None, moved, days[-1])
    assert after.change == pytest.approx(1, abs=0.05) and before.days + after.days == len(days)
    assert tuple(found[4][0])[1:] == (start, start, 1, 1.0, None)


@pytest.mark.parametrize("min_days", [1, 3])
def test_joint_outages_equal_counting_all_subsets(spark, min_days):
    rng, start = random.Random(6), dt.date(2022, 1, 1)
    out = {s: {start + dt.timedelta(n) for n in range(14) if rng.random() < 0.5} for s in (2, 3, 10, 11, 40)}
    out[50] = set(out[40])
    rows = [(s, start + dt.timedelta(n), 0 if start + dt.timedelta(n) in out[s] else 5) for s in out for n in range(14)]
    expected = {}
    for size in range(2, len(out) + 1):
        for sites in itertools.combinations(sorted(out), size):
            dates = set.intersection(*(out[s] for s in sites))
            if len(dates) >= min_days and not any(dates <= out[s] for s in out if s not in sites):
                union = len(set.union(*(out[s] for s in sites)))
                expected[",".join(map(str, sites))] = (size, len(dates), union, len(dates) / union, min(dates), max(dates))
    found = outages.joint_outages(spark.createDataFrame(rows, DAILY), min_days).collect()
    assert len(found) == len(expected) > 5 and {r.site_ids: tuple(r)[1:] for r in found} == expected


def test_an_outage_of_all_sites_is_one_group(spark):
    rows = [(s, dt.date(2022, 1, d), 0) for s in range(60) for d in range(1, 5)]
    (row,) = outages.joint_outages(spark.createDataFrame(rows, DAILY)).collect()
    assert (row.sites, row.days, row.any_days, row.together) == (60, 4, 4, 1.0)
    assert outages.joint_outages(spark.createDataFrame([], DAILY)).collect() == []
