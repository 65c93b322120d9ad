"""Ready-to-run jobs: each takes a session and the folder of landed feed tables.

Every job reads ``counter_sites``, ``feed_exports`` and ``feed_records`` below
the given folder and returns a lazy DataFrame; the caller decides the action
(show, write, count). Jobs that must write tables (snapshots, incremental and
streaming ingest) live in :mod:`wheelcount.plans.storage` and
:mod:`wheelcount.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wheelcount.operators import daily as daily_ops
from wheelcount.operators import exports as export_ops
from wheelcount.operators import hourly as hourly_ops
from wheelcount.operators import (
    annual, correlation, gaps, models, ordering, outages, profiles, records, registry, repair, reports, trends, usage,
)
from wheelcount.plans import storage
from wheelcount.plans.tables import CounterTables
from wheelcount.session import new_run_folder
from wheelcount.sources import snapshot
from wheelcount.sources.landed import read_table

DEFAULT_AS_OF = dt.datetime(2026, 12, 31, 23, 0, 0)
DEFAULT_SNAPSHOT_AT = dt.datetime(2026, 10, 1, 0, 0, 0)


def _tables(spark: SparkSession, folder: str) -> CounterTables:
    return CounterTables.from_folder(spark, folder)


# Landed fetches and records ------------------------------------------------


def latest_complete_export(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered site, the fetch whose history is current."""
    t = _tables(spark, folder)
    return export_ops.latest_complete_export(t.sites, t.feeds.exports)


def export_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed fetch: records, good and bad ones, distinct hours and span."""
    return records.export_audit(_tables(spark, folder).feeds)


def export_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose readings changed between a site's last two complete fetches."""
    return records.export_revisions(_tables(spark, folder).feeds)


def late_published_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours a later fetch published that an earlier complete fetch lacked inside its span."""
    return records.late_published_hours(_tables(spark, folder).feeds)


def unregistered_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Landed datasets no registered site claims."""
    f = _tables(spark, folder).feeds
    return export_ops.unregistered_datasets(f.sites, f.exports, f.records)


def layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Undeclared keys that occur and declared keys that never occur in current records."""
    return records.layout_drift(_tables(spark, folder).feeds)


def parse_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Current records with each site's own fields under common names, as raw text."""
    return records.parse_feed_records(_tables(spark, folder).feeds)


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Good current records, zero-filled, before deduplication."""
    return _tables(spark, folder).clean


def quarantine_bad_records(spark: SparkSession, folder: str, table_folder: str | None = None) -> DataFrame:
    """Current records that cannot be cleaned, with the first reason, saved to their own table.

    The quarantine is written below ``table_folder`` (by default a new folder
    below the session's shared checkpoint folder) and read back; clean
    outputs are built from the good records only and never read it.
    """
    target = table_folder or new_run_folder(spark, "quarantine-table")
    snapshot.write_quarantine(_tables(spark, folder).quarantine, target)
    return snapshot.read_quarantine(spark, target)


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean readings with their number of copies."""
    return hourly_ops.dedupe_readings(_tables(spark, folder).clean)


def hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The clean hourly table."""
    return _tables(spark, folder).hourly


# Hourly reports ------------------------------------------------------------


def conflicting_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with more than one distinct reading."""
    return hourly_ops.conflicting_hours(_tables(spark, folder).hourly)


def direction_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose total differs from the sum of the direction counts."""
    t = _tables(spark, folder)
    return hourly_ops.direction_mismatch(t.hourly, t.sites)


def monthly_direction_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of directional counts going the first direction, per site and month."""
    t = _tables(spark, folder)
    return hourly_ops.monthly_direction_share(t.hourly, t.sites)


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hourly total per site, day type and hour."""
    return hourly_ops.hour_of_day_profile(_tables(spark, folder).hourly)


def hourly_direction_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each direction per site, year and hour of day."""
    t = _tables(spark, folder)
    return hourly_ops.hourly_direction_balance(t.hourly, t.sites)


def busiest_hours(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Top hours per site by summed total."""
    return hourly_ops.busiest_hours(_tables(spark, folder).hourly, top)


def peak_hour_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's busiest hour per site."""
    return hourly_ops.peak_hour_per_day(_tables(spark, folder).hourly)


def site_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Extent and completeness of each site's clean hourly history."""
    t = _tables(spark, folder)
    return hourly_ops.site_coverage(t.hourly, t.daily, t.sites)


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of missing hours inside each site's history."""
    return hourly_ops.reading_gaps(_tables(spark, folder).hourly)


def approx_distinct_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hours per site."""
    return hourly_ops.approx_distinct_hours(_tables(spark, folder).hourly)


def order_readings(spark: SparkSession, folder: str, table_folder: str | None = None) -> DataFrame:
    """Hourly readings with a stable position per site, saved in files sorted by site and time."""
    return ordering.save_ordered(_tables(spark, folder).hourly, table_folder or new_run_folder(spark, "ordered-readings"))


def cap_readings(spark: SparkSession, folder: str, n: int = 500_000) -> DataFrame:
    """At most ``n`` readings per site, earliest first."""
    return ordering.cap_readings(_tables(spark, folder).hourly, n)


def sample_rows(spark: SparkSession, folder: str, n: int = 5, seed: int = 0) -> DataFrame:
    """An exact-size, repeatable sample of hourly readings."""
    return ordering.sample_rows(_tables(spark, folder).hourly, n, seed)


# Daily tables and repair ---------------------------------------------------


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site and day with rows, attributes from the date."""
    return _tables(spark, folder).daily


def anchor_at_midnight(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sums joined to their midnight readings for attributes."""
    return _tables(spark, folder).anchored


def outage_days(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-total days at sites flagged for repair."""
    t = _tables(spark, folder)
    return daily_ops.outage_days(t.daily, t.sites)


def outage_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive zero-total days per site."""
    return daily_ops.outage_runs(_tables(spark, folder).daily)


def years_covered(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct years per site with their day counts."""
    return daily_ops.years_covered(_tables(spark, folder).daily)


def nearest_weekday_match(spark: SparkSession, folder: str) -> DataFrame:
    """Same-weekday days of the previous year nearest in day of year."""
    return repair.nearest_weekday_match(_tables(spark, folder).daily)


def prior_year_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Donor days of every outage, before any repair."""
    t = _tables(spark, folder)
    return repair.prior_year_donors(t.daily, t.sites)


def donor_median(spark: SparkSession, folder: str) -> DataFrame:
    """One-step repair value of every outage."""
    t = _tables(spark, folder)
    return repair.donor_median(t.daily, t.sites)


def repair_outages(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table with cascading outage repair."""
    return _tables(spark, folder).repaired


def repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per repaired site, outage and repair figures."""
    t = _tables(spark, folder)
    return repair.repair_report(t.repaired, t.sites)


def repair_donor_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Each outage's donors with the values they gave."""
    t = _tables(spark, folder)
    return repair.repair_donor_trace(t.daily, t.sites, t.repaired)


# Profiles and summaries of the repaired daily table ------------------------


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation per site, weekday and year."""
    return _tables(spark, folder).weekday_profile


def holiday_adjusted_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday profile with the public holidays of each site's region set apart."""
    regions, holidays = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("site_regions", "holidays"))
    return profiles.holiday_adjusted_profile(_tables(spark, folder).repaired_daily, regions, holidays)


def monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and mean per site, month and year: the flagship monthly table."""
    return _tables(spark, folder).monthly_profile


def anchored_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday profile through the midnight-anchored daily table."""
    t = _tables(spark, folder).with_midnights_apart()
    return profiles.anchored_weekday_profile(t.anchored, t.repaired)


def anchored_monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profile through the midnight-anchored daily table."""
    t = _tables(spark, folder).with_midnights_apart()
    return profiles.anchored_monthly_profile(t.anchored, t.repaired)


def rolling_yearly_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 365-row sum of repaired daily totals."""
    return _tables(spark, folder).rolling_yearly


def rolling_365_day_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 365-calendar-day sum of repaired daily totals."""
    return profiles.rolling_365_day_sum(_tables(spark, folder).repaired_daily)


def site_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per site and year."""
    return profiles.site_year_summary(_tables(spark, folder).repaired_daily)


def seasonal_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's mean daily total relative to the site's mean."""
    return profiles.seasonal_index(_tables(spark, folder).repaired_daily)


def weekend_weekday_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend against weekday mean daily totals per site and year."""
    return profiles.weekend_weekday_ratio(_tables(spark, folder).repaired_daily)


def record_days_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest daily totals per site, year and month."""
    return profiles.record_days_by_month(_tables(spark, folder).repaired_daily)


def weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired daily totals rolled up to ISO weeks."""
    return profiles.weekly_totals(_tables(spark, folder).repaired_daily)


def network_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals across all sites per date."""
    return profiles.network_daily_totals(_tables(spark, folder).repaired_daily)


def site_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sites ranked by yearly total within each year."""
    return profiles.site_rank_by_year(_tables(spark, folder).repaired_daily)


def busiest_days(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Top repaired daily totals per site."""
    return profiles.busiest_days(_tables(spark, folder).repaired_daily, top)


def year_over_year_monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sums against the same month a year earlier."""
    return profiles.year_over_year_monthly_change(_tables(spark, folder).monthly_profile)


def year_to_date_comparison(
    spark: SparkSession, folder: str, cutoff_doy: int | None = None
) -> DataFrame:
    """Year-to-date totals up to a common day of year."""
    return profiles.year_to_date_comparison(_tables(spark, folder).repaired_daily, cutoff_doy)


def approx_daily_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of daily totals per site and year."""
    return profiles.approx_daily_quantiles(_tables(spark, folder).repaired_daily)


def anomalous_days(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Days far from their site's weekday-and-year mean."""
    t = _tables(spark, folder)
    return profiles.anomalous_days(t.repaired_daily, t.weekday_profile, k)


# Chart tables --------------------------------------------------------------


def year_slice(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """One year's monthly totals per site."""
    return reports.year_slice(_tables(spark, folder).monthly_profile, year)


def weekday_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday means per year as columns."""
    return reports.weekday_by_year(_tables(spark, folder).weekday_profile)


def month_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sums per year as columns."""
    return reports.month_by_year(_tables(spark, folder).monthly_profile)


def year_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sums per month as columns."""
    return reports.year_by_month(_tables(spark, folder).monthly_profile)


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals beside their 365-row rolling sum."""
    return reports.trend_series(_tables(spark, folder).rolling_yearly)


def site_daily_correlation(spark: SparkSession, folder: str, min_days: int = 30) -> DataFrame:
    """Pearson correlation of repaired daily totals for every pair of sites."""
    return correlation.site_daily_correlation(_tables(spark, folder).repaired, min_days)


def site_report_tables(
    spark: SparkSession,
    folder: str,
    table_folder: str | None = None,
    report_folder: str | None = None,
) -> DataFrame:
    """Whole reporting job: save the hourly table, write the five published tables.

    Without folders, both are new folders below the session's shared
    checkpoint folder. Returns the written repaired daily table.
    """
    tables_at = table_folder or new_run_folder(spark, "hourly-table")
    reports_at = report_folder or new_run_folder(spark, "site-reports")
    return storage.publish_site_reports(spark, folder, tables_at, reports_at)


# Registry ------------------------------------------------------------------


def resolve_site_names(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Map typed site names to registered sites."""
    sites = read_table(spark, folder, "counter_sites")
    return registry.resolve_site_names(spark, sites, names)


def registry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the site registry."""
    return registry.registry_check(read_table(spark, folder, "counter_sites"))


# Models --------------------------------------------------------------------


def expected_daily_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-site model of daily totals from weekday, month and trend."""
    return models.expected_daily_model(_tables(spark, folder).repaired_daily)


def forecast_daily_totals(spark: SparkSession, folder: str, horizon: int = 28) -> DataFrame:
    """Forecast of each site's daily totals after its last reading."""
    return models.forecast_daily_totals(_tables(spark, folder).repaired_daily, horizon)


def forecast_backtest(spark: SparkSession, folder: str, horizon: int = 28) -> DataFrame:
    """The forecast of each site's last days from earlier ones, beside the counts and last year's."""
    return models.forecast_backtest(_tables(spark, folder).repaired_daily, horizon)


def site_usage_groups(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Groups of sites whose traffic spreads alike over the hours of the week."""
    return usage.site_usage_groups(_tables(spark, folder).hourly, k)


def counter_drift_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Dates where a site's direction share or level shifts lastingly."""
    t = _tables(spark, folder)
    return models.counter_drift_detection(t.repaired_daily, t.sites)


def missing_hour_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Expected counts of hours without one, and of known hours held back to judge them by."""
    return gaps.missing_hour_estimates(_tables(spark, folder).classified)


def annual_average_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's annual average daily traffic, partly counted years judged by complete ones."""
    return annual.annual_average_daily_traffic(_tables(spark, folder).repaired)


def trend_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's monthly traffic split into trend, season and remainder."""
    return trends.trend_decomposition(_tables(spark, folder).monthly_profile)


def level_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of each site's history between lasting shifts of its level."""
    return trends.level_segments(_tables(spark, folder).repaired)


def joint_outages(spark: SparkSession, folder: str, min_days: int = 3) -> DataFrame:
    """Sets of sites that are out on the same dates again and again."""
    return outages.joint_outages(_tables(spark, folder).daily, min_days)


# Saved tables ----------------------------------------------------------------


def ingest_site_feeds(
    spark: SparkSession,
    folder: str,
    sites: list[str] | None = None,
    table_folder: str | None = None,
) -> DataFrame:
    """Whole ingest: clean, quarantine, deduplicate and save the hourly table per site.

    Without ``table_folder`` the table is written to a new folder below the
    session's shared checkpoint folder.
    """
    target = table_folder or new_run_folder(spark, "hourly-table")
    return storage.ingest_site_feeds(spark, folder, target, sites)


def read_site_snapshot(
    spark: SparkSession,
    folder: str,
    sites: list[str] | None = None,
    table_folder: str | None = None,
) -> DataFrame:
    """The saved hourly rows of the chosen sites, deduplicated again.

    Without ``table_folder`` a fresh save of the landed data is made first.
    """
    registry_rows = read_table(spark, folder, "counter_sites")
    chosen = registry.select_sites(spark, registry_rows, sites)
    ids = None if sites is None else [r["site_id"] for r in chosen.select("site_id").collect()]
    if table_folder is None:
        table_folder = new_run_folder(spark, "hourly-table")
        storage.ingest_site_feeds(spark, folder, table_folder)
    return snapshot.read_site_snapshot(spark, table_folder, ids)


def site_freshness(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whether each registered site's hourly data is stale at ``as_of``."""
    t = _tables(spark, folder)
    return snapshot.site_freshness(t.hourly, t.sites, as_of)


def refresh_stale_sites(
    spark: SparkSession,
    folder: str,
    snapshot_at: dt.datetime = DEFAULT_SNAPSHOT_AT,
    as_of: dt.datetime = DEFAULT_AS_OF,
    table_folder: str | None = None,
) -> DataFrame:
    """Snapshot as landed by ``snapshot_at``; reload only the sites stale at ``as_of``."""
    target = table_folder or new_run_folder(spark, "hourly-table")
    return storage.refresh_stale_sites(spark, folder, target, snapshot_at, as_of)


def purge_superseded_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every export ever in force, with its saved rows before and after replaced ones are deleted."""
    return storage.purge_superseded_exports(spark, folder)


def resume_ingest_after_stop(
    spark: SparkSession,
    folder: str,
    steps_per_run: int = 5,
    table_folder: str | None = None,
) -> DataFrame:
    """Incremental ingest in landing order, stopped after every ``steps_per_run`` exports and restarted.

    Each run starts from the committed progress only, as a restarted job
    would; the final saved table is returned.
    """
    target = table_folder or new_run_folder(spark, "incremental-table")
    while storage.IncrementalIngest(spark, folder, target).run(max_steps=steps_per_run):
        pass
    return storage.IncrementalIngest(spark, folder, target).saved_hourly()
