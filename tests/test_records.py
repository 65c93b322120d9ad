"""Cleaning, quarantine and deduplication on hand-made records with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import export, reading, site, write_landed
from conftest import assert_same_rows
from wheelcount.functions.records import record_map
from wheelcount.plans import jobs

S1 = site(1)
S2 = site(2, repair=False)

# Made-up records of site 1's current fetch (export 11): (line_no, record text, reason or None).
CURRENT = [
    (0, '{"date":"2021-03-01T00:00:00.000","s1_total":"4","s1_north":"1","s1_south":"3"}', None),
    (1, '{"date":"2021-03-01T01:00:00","s1_total":" 7 ","s1_north":"-2","s1_south":9}', None),
    (2, '{"date":"2021-03-01 02:00:00.5","s1_total":null,"s1_north":"1"}', None),
    (3, '{"date":"2021-03-01T03:00:00.000","other":"x"}', None),
    (4, '{"date":"2021-03-01T00:00:00.000","s1_total":"4","s1_north":"1","s1_south":"3"}', None),
    (5, '{"date":"2021-03-01T00:00:00.000","s1_total":"5","s1_north":"2","s1_south":"3"}', None),
    (6, "not json at all", "not_json"),
    (7, '{"s1_total":"3"}', "no_date"),
    (8, '{"date":null,"s1_total":"3"}', "no_date"),
    (9, '{"date":"2021-02-30T00:00:00","s1_total":"3"}', "bad_date"),
    (10, '{"date":"2021-03-01T25:00:00","s1_total":"3"}', "bad_date"),
    (11, '{"date":"2021-03-01T04:00:00","s1_total":"1.5"}', "bad_total"),
    (12, '{"date":"2021-03-01T04:00:00","s1_total":"2","s1_north":"x"}', "bad_dir_a"),
    (13, '{"date":"2021-03-01T04:00:00","s1_total":"2","s1_north":"1","s1_south":"1 2"}', "bad_dir_b"),
    (14, '{"date":"2021-03-01T04:00:00","s1_total":"abc","s1_north":"x"}', "bad_total"),
    (15, "[1, 2, 3]", "not_json"),
    (16, '{"date":"2021-03-01T05:00:00","s1_total":"2"} trailing', "not_json"),
    (17, '{"date":"2021-03-01T05:00:00","s1_total":"2"}{"a":1}', "not_json"),
    (18, "{'date':'2021-03-01T05:00:00','s1_total':'2'}", "not_json"),
    (19, '{"date":"2021-03-01T05:00:00\\n","s1_total":"2"}', "bad_date"),
    (20, '{"date":"2021-03-01T05:00:00","s1_total":"2\\n"}', "bad_total"),
    (21, '{"date":"2021-03-01T05:00:00","s1_total":1e2,"s1_north":"at: 1.5, x"}', "bad_total"),
    (22, '{"total": 007, "x": 1.5}', "not_json"),
    (23, '{"date":"2021-03-01T05:00:00"}] [{"s1_total":"2"}', "not_json"),
    (24, '{"date":"2021-03-01T05:00:00","s1_total":NaN}', "not_json"),
    (25, '{"date":"2021-03-01T05:00:00","s1_total":01.5}', "not_json"),
    (26, '{"date":"2021-03-01T05:00:00","s1_total":1.50,"s1_north":"a \\" b"}', "bad_total"),
    (27, "null", "not_json"),
]

# Zero-filled clean readings expected from the good lines above: line -> (ts, total, dir_a, dir_b).
CLEAN = {
    0: (dt.datetime(2021, 3, 1, 0), 4, 1, 3),
    1: (dt.datetime(2021, 3, 1, 1), 7, -2, 9),
    2: (dt.datetime(2021, 3, 1, 2, 0, 0, 500000), 0, 1, 0),
    3: (dt.datetime(2021, 3, 1, 3), 0, 0, 0),
    4: (dt.datetime(2021, 3, 1, 0), 4, 1, 3),
    5: (dt.datetime(2021, 3, 1, 0), 5, 2, 3),
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed-records"))
    exports = [
        export(10, S1[3], dt.datetime(2021, 3, 1, 6)),  # an older complete fetch: not current
        export(11, S1[3], dt.datetime(2021, 3, 2, 6)),
        export(12, S1[3], dt.datetime(2021, 3, 3, 6), status="failed"),  # newer but failed
        export(20, S2[3], dt.datetime(2021, 3, 2, 6)),
        export(30, "ds-unclaimed", dt.datetime(2021, 3, 2, 6)),
        export(40, S1[3], dt.datetime(2021, 2, 1, 6), status="failed"),  # landed no record
    ]
    records = [(S1[3], 11, n, text) for n, text, _ in CURRENT]
    records += [(S1[3], 10, 0, '{"date":"2021-02-28T00:00:00","s1_total":"99"}')]
    records += [(S1[3], 12, 0, '{"date":"2021-03-02T00:00:00","s1_total":"98"}')]
    records += [(S2[3], 20, 0, '{"date":"2021-03-01T00:00:00","s2_total":"8","s2_north":"8"}')]
    records += [("ds-unclaimed", 30, 0, '{"date":"2021-03-01T00:00:00","x":"1"}')]
    return write_landed(spark, folder, [S1, S2], exports, records)


def test_clean_and_quarantine_partition_current_records(spark, landed):
    clean = sorted(
        (r["site_id"], r["export_id"], r["line_no"], r["ts"], r["total"], r["dir_a"], r["dir_b"])
        for r in jobs.clean_records(spark, landed).collect()
    )
    expected_clean = sorted([(1, 11, n, *v) for n, v in CLEAN.items()] + [(2, 20, 0, dt.datetime(2021, 3, 1), 8, 8, 0)])
    assert_same_rows(clean, expected_clean)

    bad = sorted(
        (r["site_id"], r["export_id"], r["line_no"], r["record"], r["reason"])
        for r in jobs.quarantine_bad_records(spark, landed).collect()
    )
    expected_bad = sorted((1, 11, n, text, reason) for n, text, reason in CURRENT if reason)
    assert_same_rows(bad, expected_bad)


def test_numbers_stay_as_written(spark):
    texts = [
        '{"a":1.50,"b":"x \\"c\\":9.0 y","c":-0,"d":1E+2,"e":7,"f":"1.5"}', '{"a":{"b":1.5},"b":2.50}', '{"a": 12.0 ,"b":null,"c":true}',
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "record string").select(record_map(F.col("record"))).collect()
    assert [r[0] for r in rows] == [
        {"a": "1.50", "b": 'x "c":9.0 y', "c": "-0", "d": "1E+2", "e": "7", "f": "1.5"},
        {"a": '{"b":1.5}', "b": "2.50"},
        {"a": "12.0", "b": None, "c": "true"},
    ]


def test_each_record_is_parsed_once(spark, landed):
    plan = jobs.clean_records(spark, landed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_dedupe_counts_copies_and_keeps_conflicts(spark, landed):
    rows = sorted(
        (r["site_id"], r["ts"], r["total"], r["dir_a"], r["dir_b"], r["copies"])
        for r in jobs.dedupe_readings(spark, landed).collect()
    )
    midnight = dt.datetime(2021, 3, 1, 0)
    assert (1, midnight, 4, 1, 3, 2) in rows
    assert (1, midnight, 5, 2, 3, 1) in rows
    assert len(rows) == 6

    conflicts = {(r["site_id"], r["ts"]): r for r in jobs.conflicting_hours(spark, landed).collect()}
    assert list(conflicts) == [(1, midnight)]
    c = conflicts[(1, midnight)]
    assert (c["readings"], c["min_total"], c["max_total"], c["sum_total"]) == (2, 4, 5, 9)


def test_daily_total_sums_conflicting_readings(spark, landed):
    day = {(r["site_id"], r["date"]): r["total"] for r in jobs.daily_totals(spark, landed).collect()}
    assert day[(1, dt.date(2021, 3, 1))] == 4 + 5 + 7 + 0 + 0
    assert day[(2, dt.date(2021, 3, 1))] == 8


def test_unclaimed_dataset_is_listed(spark, landed):
    rows = jobs.unregistered_datasets(spark, landed).collect()
    assert [(r["dataset_code"], r["exports"], r["records"]) for r in rows] == [("ds-unclaimed", 1, 1)]


def test_export_audit_covers_every_fetch(spark, landed):
    audit = {r["export_id"]: r for r in jobs.export_audit(spark, landed).collect()}
    assert set(audit) == {10, 11, 12, 20, 30, 40}
    current = audit[11]
    assert (current["records"], current["good_records"], current["bad_records"]) == (28, 6, 22)
    assert current["is_current"] and not audit[10]["is_current"] and not audit[12]["is_current"]
    assert audit[30]["site_id"] is None and audit[30]["good_records"] is None


def test_anchored_profiles_follow_midnight_readings(spark, tmp_path):
    s = site(5, repair=False)
    # Made-up readings: 1 March has one midnight reading, 2 March two different ones, 3 March none.
    readings = [
        (dt.datetime(2021, 3, 1, 0), 2),
        (dt.datetime(2021, 3, 1, 8), 10),
        (dt.datetime(2021, 3, 2, 0), 3),
        (dt.datetime(2021, 3, 2, 0), 4),
        (dt.datetime(2021, 3, 2, 8), 20),
        (dt.datetime(2021, 3, 3, 8), 40),
    ]
    records = [(s[3], 50, n, reading(s, ts, total)) for n, (ts, total) in enumerate(readings)]
    folder = write_landed(spark, str(tmp_path), [s], [export(50, s[3], dt.datetime(2021, 3, 4))], records)

    plain = jobs.monthly_profile(spark, folder).collect()
    assert [(r["total_crossings"], r["month_name"]) for r in plain] == [(12 + 27 + 40, "March")]
    anchored = jobs.anchored_monthly_profile(spark, folder).collect()
    assert [r["total_crossings"] for r in anchored] == [12 + 2 * 27]
    weekdays = {r["weekday"]: r["total_crossings_mean"] for r in jobs.anchored_weekday_profile(spark, folder).collect()}
    assert weekdays == {0: 12.0, 1: 27.0}


def test_numbers_keep_their_text(spark, landed):
    texts = {r["line_no"]: r for r in jobs.parse_feed_records(spark, landed).where("export_id = 11").collect()}
    assert texts[21]["total_text"] == "1e2"
    assert texts[21]["dir_a_text"] == "at: 1.5, x"
    assert texts[1]["dir_b_text"] == "9"


def test_audit_of_a_registered_fetch_without_records(spark, landed):
    (row,) = jobs.export_audit(spark, landed).where("export_id = 40").collect()
    assert (row["site_id"], row["records"], row["good_records"], row["bad_records"]) == (1, 0, 0, 0)
    assert row["distinct_hours"] == 0 and row["min_ts"] is None


def test_direction_balance_per_hour(spark, tmp_path):
    one_way = (*S2[:6], None, *S2[7:])
    records = [
        (S1[3], 1, n, reading(S1, dt.datetime(2021, 3, day, hour), 99, a, b))
        for n, (day, hour, a, b) in enumerate([(1, 7, 3, 1), (2, 7, 5, 1), (1, 8, 0, 0)])
    ]
    records.append((S2[3], 2, 0, reading(S2, dt.datetime(2021, 3, 1, 7), 4, 4)))
    exports = [export(1, S1[3], dt.datetime(2021, 4, 1)), export(2, S2[3], dt.datetime(2021, 4, 1))]
    folder = write_landed(spark, str(tmp_path), [S1, one_way], exports, records)
    rows = [tuple(r) for r in jobs.hourly_direction_balance(spark, folder).orderBy("hour").collect()]
    assert rows == [(1, 2021, 7, 8, 2, 0.8, 0.2), (1, 2021, 8, 0, 0, None, None)]
