"""Freshness, refresh, wide reports and name matching, with rows worked out by hand from made-up readings."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from builders import daily_feed, export, reading, site, write_landed
from conftest import rows_of
from wheelcount.operators import registry
from wheelcount.plans import jobs


def test_only_stale_sites_are_loaded_anew(spark, scratch_folder):
    sites, day = [site(n) for n in range(1, 5)], lambda month, n, hour=0: dt.datetime(2026, month, n, hour)
    feeds = {  # export: site, requested, status, readings
        1: (0, day(5, 30), "complete", {day(5, 29): 1}),
        2: (0, day(6, 20), "complete", {day(6, 19): 100}),  # newer, but the saved rows are fresh enough
        3: (1, day(5, 2), "complete", {day(5, 1): 2, day(5, 1, 1): 3}),
        4: (1, day(6, 1), "complete", {day(5, 1): 20}),  # takes the place of all old rows
        5: (1, day(6, 25), "complete", {day(5, 1): 999}),  # lands after the refresh
        6: (2, day(4, 2), "complete", {day(4, 1): 4}),  # stale, and still the newest complete one
        7: (2, day(6, 2), "failed", {day(6, 1): 5}),
        8: (3, day(6, 3), "complete", {day(6, 2): 6}),  # not saved before
    }
    exports = [export(e, sites[s][3], at, status) for e, (s, at, status, _) in feeds.items()]
    records = [
        (sites[s][3], e, n, reading(sites[s], ts, total))
        for e, (s, _, _, totals) in feeds.items() for n, (ts, total) in enumerate(totals.items())
    ]
    folder = write_landed(spark, scratch_folder, sites, exports, records)
    found = jobs.refresh_stale_sites(spark, folder, snapshot_at=day(5, 31), as_of=day(6, 21))
    assert rows_of(found.select("site_id", "ts", "total", "loaded_from")) == [
        (1, day(5, 29), 1, "snapshot"), (2, day(5, 1), 20, "reload"), (3, day(4, 1), 4, "reload"), (4, day(6, 2), 6, "reload"),
    ]


@pytest.fixture(scope="module")
def reports_folder(spark, tmp_path_factory):
    # Tuesdays 3 March 2020 and 2 and 9 March 2021, and Saturday 1 May 2021; the other site has one day.
    totals = {
        1: {dt.date(2020, 3, 3): 10, dt.date(2021, 3, 2): 20, dt.date(2021, 3, 9): 40, dt.date(2021, 5, 1): 7},
        2: {dt.date(2021, 5, 1): 5},
    }
    return daily_feed(spark, str(tmp_path_factory.mktemp("reports") / "landed"), totals)


def test_wide_reports_leave_absent_months_and_years_null(spark, reports_folder):
    filled = lambda df: {tuple(r)[:2]: {k: v for k, v in r.asDict().items() if v is not None and k[1:].isdigit()} for r in df.collect()}
    assert rows_of(jobs.year_slice(spark, reports_folder, 2021).select("site_id", "month", "total_crossings")) == [(1, 3, 60), (1, 5, 7), (2, 5, 5)]
    assert filled(jobs.weekday_by_year(spark, reports_folder)) == {(1, 1): {"y2020": 10.0, "y2021": 30.0}, (1, 5): {"y2021": 7.0}, (2, 5): {"y2021": 5.0}}
    assert filled(jobs.month_by_year(spark, reports_folder)) == {(1, 3): {"y2020": 10, "y2021": 60}, (1, 5): {"y2021": 7}, (2, 5): {"y2021": 5}}
    assert filled(jobs.year_by_month(spark, reports_folder)) == {(1, 2020): {"m03": 10}, (1, 2021): {"m03": 60, "m05": 7}, (2, 2021): {"m05": 5}}


def test_series_years_and_last_years_match(spark, reports_folder):
    assert rows_of(jobs.years_covered(spark, reports_folder)) == [(1, 2020, 1), (1, 2021, 3), (2, 2021, 1)]
    series = rows_of(jobs.trend_series(spark, reports_folder).select("site_id", "position", "total", "rolling_total"))
    assert series == [(1, 1, 10, None), (1, 2, 20, None), (1, 3, 40, None), (1, 4, 7, None), (2, 1, 5, None)]
    before = dt.date(2020, 3, 3)  # day 63 of its year
    assert rows_of(jobs.nearest_weekday_match(spark, reports_folder)) == [
        (1, dt.date(2021, 3, 2), before, 2, 20, 10), (1, dt.date(2021, 3, 9), before, 5, 40, 10),
    ]


def test_names_that_match_nothing_are_reported_at_once(spark, caplog):
    sites = spark.createDataFrame([(1, "Café  Bridge", "cafe"), (2, "Cafe", "pier")], "site_id long, site_name string, site_code string")
    with caplog.at_level(logging.WARNING):
        found = registry.resolve_site_names(spark, sites, [" café BRIDGE ", "CAFE", "peer"])
    assert [r.getMessage() for r in caplog.records if r.name == registry.__name__] == ["no site is named 'peer'"]
    assert rows_of(found) == [(" café BRIDGE ", 1), ("CAFE", 1), ("CAFE", 2), ("peer", None)]
    with pytest.raises(registry.UnknownSiteError, match="peer"):
        registry.require_known_names(spark, sites, ["pier", "peer"])
