"""The Spark jobs return exactly what the reference SQL returns on the stored tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_over, rows_of, sql_rows, tables_folder
from wheelcount.plans import jobs, reference_sql

CASES = [
    ("clean_records", reference_sql.CLEAN_RECORDS),
    ("quarantine_bad_records", reference_sql.QUARANTINED_RECORDS),
    ("parse_feed_records", reference_sql.PARSED_RECORD_TEXTS),
    ("hourly_readings", reference_sql.HOURLY_READINGS),
    ("daily_totals", reference_sql.DAILY_TOTALS),
    ("outage_days", reference_sql.OUTAGE_DAYS),
    ("prior_year_donors", reference_sql.PRIOR_YEAR_DONORS),
    ("repair_outages", reference_sql.REPAIRED_DAILY),
    ("monthly_profile", reference_sql.MONTHLY_PROFILE),
    ("weekday_profile", reference_sql.WEEKDAY_PROFILE),
    ("rolling_yearly_sum", reference_sql.ROLLING_YEARLY_SUM),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, sql):
    folder = tables_folder(scale)
    actual = rows_of(getattr(jobs, name)(spark, folder))
    expected = sql_rows(duckdb_over(folder), sql)
    assert_same_rows(actual, expected)
