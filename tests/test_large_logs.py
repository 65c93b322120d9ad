"""Jobs over long fetch logs and large tables: right rows without work that grows faster than the input."""

from __future__ import annotations

import datetime as dt

from builders import daily_feed, export, reading, site, write_landed
from conftest import assert_same_rows, rows_of
from wheelcount.functions.calendar import with_hour_calendar
from wheelcount.operators.daily import anchor_at_midnight, daily_totals, midnights_apart
from wheelcount.plans import jobs


def test_midnights_apart_keep_days_and_midnights(spark):
    at = dt.datetime(2026, 5, 1)
    rows = [(1, at, 3, 1, 2), (1, at, 4, 2, 2), (1, at + dt.timedelta(minutes=30), 5, 5, 0)]
    rows += [(1, at + dt.timedelta(hours=h), h, h, 0) for h in range(1, 40) if h != 24]
    hourly = jobs.hourly_ops.hourly_readings(spark.createDataFrame(rows, "site_id long, ts timestamp_ntz, total long, dir_a long, dir_b long"))
    fewer = midnights_apart(hourly)
    assert fewer.count() == 5
    assert_same_rows(rows_of(daily_totals(fewer)), rows_of(daily_totals(hourly)))
    assert_same_rows(rows_of(anchor_at_midnight(fewer)), rows_of(anchor_at_midnight(hourly)))


def test_late_hours_are_counted_without_a_join_by_hour(spark, scratch_folder):
    of = site(1)
    held = [(0, 9), (0, 4, 9), (3, 4, 9), (0, 3, 4, 5, 9)]
    exports = [export(100 + n, of[3], dt.datetime(2030, 1, 1 + n)) for n in range(4)]
    records = [(of[3], 100 + n, i, reading(of, dt.datetime(2029, 1, 1, h), 1)) for n, hours in enumerate(held) for i, h in enumerate(hours)]
    late = jobs.late_published_hours(spark, write_landed(spark, scratch_folder, [of], exports, records))
    hour = lambda h: dt.datetime(2029, 1, 1, h)
    assert_same_rows(rows_of(late), sorted([(1, hour(3), 102, 2), (1, hour(4), 101, 1), (1, hour(5), 103, 3)], key=repr))
    assert "LeftAnti" not in late._jdf.queryExecution().optimizedPlan().toString()


def test_anchored_days_parse_each_record_once(spark, scratch_folder):
    folder = daily_feed(spark, scratch_folder, {1: {dt.date(2025, 1, 1): 5, dt.date(2025, 1, 2): 6}}, hour=0)
    anchored = jobs.anchor_at_midnight(spark, folder)
    assert [(r["dayofyear"], r["total"], r["day"]) for r in anchored.orderBy("dayofyear").collect()] == [(1, 5, 1), (2, 6, 2)]
    assert anchored._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_anchored_days_of_odd_rows(spark):
    midnight, noon = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 1, 12)
    # Site 1 has a repeated midnight reading, site 2 none. A row without site or time has no midnight to match.
    rows = [(1, midnight, 3), (1, midnight, 3), (1, noon, 4), (2, noon, 5), (None, midnight, 6), (3, None, 7), (4, midnight, None)]
    hourly = with_hour_calendar(spark.createDataFrame([(*r, 0, 0) for r in rows], "site_id long, ts timestamp_ntz, total long, dir_a long, dir_b long"))
    found = anchor_at_midnight(hourly).select("site_id", "dayofyear", "total", "ts", "day_name", "dayofyear_float")
    at_midnight, absent = (midnight, "Friday", 121.0), (None, None, None)
    expected = [(1, 121, 10, *at_midnight), (1, 121, 10, *at_midnight), (2, 121, 5, *absent)]
    expected += [(None, 121, 6, *absent), (3, None, 7, *absent), (4, 121, None, *at_midnight)]
    assert_same_rows(rows_of(found), sorted(expected, key=repr))


def _two_fetches(of, first_id, old, new):
    """Three fetches of a site, of which the first is out of date, with ``hour: totals`` for the last two."""
    start = dt.datetime(2030, 1, 1)
    exports = [export(first_id + n, of[3], start + dt.timedelta(days=n)) for n in range(3)]
    records = []
    for export_id, hours in ((first_id, {h: [99] for h in range(9)}), (first_id + 1, old), (first_id + 2, new)):
        rows = [reading(of, dt.datetime(2029, 1, 1, h), total) for h, totals in hours.items() for total in totals]
        records += [(of[3], export_id, n, text) for n, text in enumerate(rows)]
    return exports, records


def test_revisions_compare_both_fetches_in_one_parse(spark, scratch_folder):
    of = site(1)
    # Hours: same, changed, only old, only new, other copies, a reading less, same in another order.
    old = {0: [5], 1: [5], 2: [5], 4: [7, 7], 5: [3, 4], 6: [1, 2]}
    new = {0: [5], 1: [6], 3: [5], 4: [7], 5: [4], 6: [2, 1]}
    exports, records = _two_fetches(of, 100, old, new)
    once = site(2)  # fetched once, so nothing to compare
    exports.append(export(200, once[3], dt.datetime(2030, 1, 1)))
    records.append((once[3], 200, 0, reading(once, dt.datetime(2029, 1, 1), 5)))
    found = jobs.export_revisions(spark, write_landed(spark, scratch_folder, [of, once], exports, records))
    hour = lambda h: dt.datetime(2029, 1, 1, h)
    assert_same_rows(rows_of(found), [(1, hour(1), 101, 102, 5, 6), (1, hour(4), 101, 102, 14, 7), (1, hour(5), 101, 102, 7, 4)])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_no_revisions_without_a_second_fetch(spark, scratch_folder):
    found = jobs.export_revisions(spark, daily_feed(spark, scratch_folder, {1: {dt.date(2025, 1, 1): 5}}))
    assert found.collect() == []


def test_revisions_of_a_site_registered_twice(spark, scratch_folder):
    first, second = site(1), site(1, dataset="ds-other")
    exports, records = _two_fetches(first, 100, {0: [5], 1: [5]}, {0: [6], 1: [5]})
    more = _two_fetches(second, 200, {0: [6], 1: [5]}, {0: [6], 1: [8]})
    folder = write_landed(spark, scratch_folder, [first, first, second], exports + more[0], records + more[1])
    # Each old fetch is compared with each new one, and a repeated row of the registry repeats readings and results.
    midnight, one = dt.datetime(2029, 1, 1), dt.datetime(2029, 1, 1, 1)
    expected = 4 * [(1, midnight, 101, 102, 10, 12)] + 2 * [(1, midnight, 101, 102, 10, 6)] + 2 * [(1, midnight, 201, 202, 6, 12)]
    expected += 2 * [(1, one, 101, 102, 10, 8)] + 2 * [(1, one, 201, 202, 5, 10)] + [(1, one, 201, 202, 5, 8)]
    assert_same_rows(rows_of(jobs.export_revisions(spark, folder)), expected)


def test_long_joint_outages(spark, scratch_folder):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=n) for n in range(300)]
    out = {1: 300, 2: 300, 3: 200, 4: 2}
    totals = {s: {d: 0 if n < k else 7 for n, d in enumerate(days)} for s, k in out.items()}
    found = jobs.joint_outages(spark, daily_feed(spark, scratch_folder, totals))
    assert_same_rows(
        rows_of(found),
        [("1,2", 2, 300, 300, 1.0, days[0], days[299]), ("1,2,3", 3, 200, 300, round(200 / 300, 6), days[0], days[199])],
    )
