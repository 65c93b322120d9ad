"""The published tables of a set of counting sites, as one lazy facade.

``CounterTables`` composes the operators in the order the data flows::

    landed records -> current export per dataset -> parse and validate
        -> good records (zero fill, integer counts)      bad records -> quarantine
        -> whole-row distinct, calendar attributes     = hourly
    hourly -> daily sums, attributes from the date     = daily
    daily -> cascading outage repair                   = repaired
    repaired -> weekday / monthly profiles, rolling sums, reports

Every attribute is a lazy DataFrame built on first use; nothing runs until an
action. Any number of sites are handled at once: ``site_id`` is a column of
every table, never a loop.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wheelcount.operators import daily as daily_ops
from wheelcount.operators import hourly as hourly_ops
from wheelcount.operators import profiles, records, repair
from wheelcount.session import cut_lineage
from wheelcount.sources.landed import LandedFeeds, read_landed


class CounterTables:
    """Lazy tables derived from one set of landed feeds."""

    def __init__(
        self,
        spark: SparkSession,
        feeds: LandedFeeds,
        saved_hourly: DataFrame | None = None,
    ):
        """``saved_hourly`` (a saved hourly table) replaces the hourly table derived from ``feeds``."""
        self.spark = spark
        self.feeds = feeds
        self.saved_hourly = saved_hourly

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "CounterTables":
        """Tables derived from the landed feed tables stored below ``folder``."""
        return cls(spark, read_landed(spark, folder))

    def with_midnights_apart(self) -> "CounterTables":
        """The same daily, anchored and repaired tables, from day sums and midnight readings saved once."""
        rows = cut_lineage(daily_ops.midnights_apart(self.hourly), self.spark)
        return CounterTables(self.spark, self.feeds, saved_hourly=rows)

    @property
    def sites(self) -> DataFrame:
        return self.feeds.sites

    @cached_property
    def classified(self) -> DataFrame:
        """Every current record, parsed, with the first reason it fails (null when good)."""
        return records.classify(records.site_records(self.feeds))

    @cached_property
    def clean(self) -> DataFrame:
        return records.good_records(self.classified)

    @cached_property
    def quarantine(self) -> DataFrame:
        return records.bad_records(self.classified)

    @cached_property
    def hourly(self) -> DataFrame:
        if self.saved_hourly is not None:
            return self.saved_hourly
        return hourly_ops.hourly_readings(self.clean)

    @cached_property
    def daily(self) -> DataFrame:
        """The unrepaired daily table, materialized once: the repair and most reports read it."""
        return cut_lineage(daily_ops.daily_totals(self.hourly), self.spark)

    @cached_property
    def anchored(self) -> DataFrame:
        return daily_ops.anchor_at_midnight(self.hourly)

    @cached_property
    def repaired(self) -> DataFrame:
        """The repaired daily table, materialized once: profiles, sums and reports read it."""
        return cut_lineage(repair.repair_outages(self.daily, self.sites), self.spark)

    @cached_property
    def repaired_daily(self) -> DataFrame:
        return profiles.repaired_daily(self.repaired)

    @cached_property
    def weekday_profile(self) -> DataFrame:
        return profiles.weekday_profile(self.repaired_daily)

    @cached_property
    def monthly_profile(self) -> DataFrame:
        return profiles.monthly_profile(self.repaired_daily)

    @cached_property
    def rolling_yearly(self) -> DataFrame:
        return profiles.rolling_yearly_sum(self.repaired_daily)
