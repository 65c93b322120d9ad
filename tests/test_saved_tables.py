"""Saved hourly tables: exact round trips, site selection, resumable ingest, order and samples."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, rows_of, tables_folder
from wheelcount.operators.registry import UnknownSiteError
from wheelcount.plans import jobs

KEY = ["site_id", "ts", "total", "dir_a", "dir_b"]


@pytest.fixture(scope="module")
def landed():
    return tables_folder("sf0.001")


def test_ingest_round_trip(spark, landed, scratch_folder):
    saved = jobs.ingest_site_feeds(spark, landed, table_folder=scratch_folder)
    assert_same_rows(rows_of(saved), rows_of(jobs.hourly_readings(spark, landed)))
    # Files are written per site, so a reader of one site opens only its folder.
    assert any(name.startswith("site_id=") for name in os.listdir(os.path.join(scratch_folder, "hourly")))


def test_snapshot_reads_chosen_sites(spark, landed, scratch_folder):
    jobs.ingest_site_feeds(spark, landed, table_folder=scratch_folder)
    sites = spark.read.parquet(f"{landed}/counter_sites.parquet").orderBy("site_id").limit(2).collect()
    codes = [r["site_code"] for r in sites]
    ids = {r["site_id"] for r in sites}
    chosen = jobs.read_site_snapshot(spark, landed, codes, table_folder=scratch_folder)
    expected = jobs.hourly_readings(spark, landed).where(f"site_id in ({','.join(map(str, ids))})").select(*KEY)
    assert_same_rows(rows_of(chosen), rows_of(expected.distinct()))


def test_unknown_site_raises_before_writing(spark, landed, scratch_folder):
    target = os.path.join(scratch_folder, "never-written")
    with pytest.raises(UnknownSiteError):
        jobs.ingest_site_feeds(spark, landed, ["no-such-site"], table_folder=target)
    assert not os.path.exists(target)


def test_resumed_ingest_equals_one_pass(spark, landed, scratch_folder):
    resumed = jobs.resume_ingest_after_stop(spark, landed, steps_per_run=3, table_folder=scratch_folder)
    assert_same_rows(rows_of(resumed), rows_of(jobs.hourly_readings(spark, landed)))


def test_order_and_cap(spark, landed):
    ordered = jobs.order_readings(spark, landed).collect()
    by_site: dict = {}
    for r in ordered:
        by_site.setdefault(r["site_id"], []).append(r)
    for rows in by_site.values():
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [tuple(r[c] for c in KEY[1:]) for r in rows]
        assert keys == sorted(keys)
    capped = jobs.cap_readings(spark, landed, n=7).collect()
    assert len(capped) == sum(min(7, len(rows)) for rows in by_site.values())
    assert all(r["position"] <= 7 for r in capped)


def test_sample_is_exact_size_and_repeatable(spark, landed):
    first = rows_of(jobs.sample_rows(spark, landed, n=25, seed=4))
    again = rows_of(jobs.sample_rows(spark, landed, n=25, seed=4))
    other = rows_of(jobs.sample_rows(spark, landed, n=25, seed=5))
    assert len(first) == 25 and first == again and first != other
    everything = set(rows_of(jobs.hourly_readings(spark, landed).select(*KEY)))
    assert set(first) <= everything
