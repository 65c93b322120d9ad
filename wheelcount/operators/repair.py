"""Whole-day outage repair from earlier years' matching weekdays.

A day whose total is exactly zero at a site flagged for repair is an outage.
Its *donors* are, in every earlier year in which the site has days on the
outage's weekday, the days on that weekday nearest in day of year (ties all
kept; the distance neither wraps round the year end nor has a limit). The
repaired total is the exact median of the donors' totals, truncated toward
zero. Outages are repaired in date order and a donor that was itself an
earlier outage contributes its repaired value, so repairs cascade from year to
year.

How this runs on Spark:

* **Donor search without pairs.** Each outage becomes one probe per earlier
  year; probes and candidate days are put in one window per
  ``(site, weekday, year)`` ordered by day of year, and the nearest candidate
  on each side is read with ``last``/``first`` over running frames, an as-of
  join. No outage is ever paired with all the days of its site.
* **Cascade without a driver loop.** Donors always share the outage's site
  and weekday, so the recurrence splits into independent
  ``(site, weekday)`` groups. Only the outage days of a group are collected
  (each with its donors' observed totals), sorted by date and folded with
  ``aggregate``: each outage looks its earlier-outage donors up in the
  accumulator. The fold runs inside the JVM; a group holds at most the site's
  outage days on one weekday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelcount.operators.daily import outage_days

OBSERVED, REPAIRED, NO_DONOR = "observed", "repaired", "no_donor"


def date_of_day(year, dayofyear):
    """The date of a year's ``dayofyear`` (1-366)."""
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), dayofyear - 1)


def nearest_same_weekday(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """For every probe, the candidate days of the searched year nearest in day of year.

    ``probes``: ``site_id, weekday, year`` (the year searched), ``dayofyear``
    and ``probe_date``. ``candidates``: ``site_id, weekday, year,
    dayofyear``, one row per day. Returns ``site_id, probe_date, match_date,
    match_year, distance``, one row per nearest candidate (two on a tie);
    probes whose year has no candidate on that weekday are absent.
    """
    part = ["site_id", "weekday", "year"]
    both = candidates.select(
        *part,
        F.col("dayofyear").alias("doy"),
        F.lit(None).cast("date").alias("probe_date"),
        F.lit(0).alias("is_probe"),
    ).unionByName(
        probes.select(*part, F.col("dayofyear").alias("doy"), "probe_date", F.lit(1).alias("is_probe"))
    )
    # Candidates sort before a probe on the same day, so "previous" includes an exact match.
    order = Window.partitionBy(*part).orderBy("doy", "is_probe")
    candidate_doy = F.when(F.col("is_probe") == 0, F.col("doy"))
    located = both.withColumns(
        {
            "prev_doy": F.last(candidate_doy, ignorenulls=True).over(
                order.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_doy": F.first(candidate_doy, ignorenulls=True).over(
                order.rowsBetween(0, Window.unboundedFollowing)
            ),
        }
    ).where(F.col("is_probe") == 1)
    before = F.col("doy") - F.col("prev_doy")
    after = F.col("next_doy") - F.col("doy")
    best = F.least(before, after)
    matched = located.withColumn("distance", best).where(F.col("distance").isNotNull())
    matches = F.array_compact(
        F.array(
            F.when(before == F.col("distance"), F.col("prev_doy")),
            F.when(after == F.col("distance"), F.col("next_doy")),
        )
    )
    return matched.select(
        "site_id",
        "probe_date",
        F.col("year").alias("match_year"),
        F.explode(matches).alias("match_doy"),
        F.col("distance").cast("int").alias("distance"),
    ).select(
        "site_id",
        "probe_date",
        date_of_day(F.col("match_year"), F.col("match_doy")).alias("match_date"),
        "match_year",
        "distance",
    )


def nearest_weekday_match(daily: DataFrame) -> DataFrame:
    """For every day, the same-weekday day(s) of the previous year nearest in day of year."""
    days = daily.select("site_id", "date", "weekday", "year", "dayofyear", "total")
    probes = days.select(
        "site_id", "weekday", (F.col("year") - 1).alias("year"), "dayofyear", F.col("date").alias("probe_date")
    )
    found = nearest_same_weekday(probes, days)
    return (
        found.join(days.select("site_id", F.col("date").alias("probe_date"), "total"), ["site_id", "probe_date"])
        .join(
            days.select("site_id", F.col("date").alias("match_date"), F.col("total").alias("match_total")),
            ["site_id", "match_date"],
        )
        .select(
            "site_id",
            F.col("probe_date").alias("date"),
            "match_date",
            "distance",
            "total",
            "match_total",
        )
    )


def prior_year_donors(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Every outage day's donors, per earlier year the nearest same-weekday days, before any repair."""
    targets = outage_days(daily, sites)
    days = daily.join(targets.select("site_id").distinct(), "site_id", "left_semi").select(
        "site_id", "date", "weekday", "year", "dayofyear", "total"
    )
    years = days.select("site_id", "weekday", F.col("year").alias("donor_year")).distinct()
    probes = (
        targets.join(years, ["site_id", "weekday"])
        .where(F.col("donor_year") < F.col("year"))
        .select(
            "site_id",
            "weekday",
            F.col("donor_year").alias("year"),
            "dayofyear",
            F.col("date").alias("probe_date"),
        )
    )
    found = nearest_same_weekday(probes, days)
    return found.join(
        days.select("site_id", F.col("date").alias("match_date"), F.col("total").alias("donor_total")),
        ["site_id", "match_date"],
    ).select(
        "site_id",
        F.col("probe_date").alias("target_date"),
        F.col("match_date").alias("donor_date"),
        F.col("match_year").alias("donor_year"),
        "distance",
        "donor_total",
    )


def donor_median(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """One-step repair value per outage: truncated median of its donors' unrepaired totals."""
    targets = outage_days(daily, sites).select("site_id", "date")
    donors = prior_year_donors(daily, sites)
    per_target = donors.groupBy("site_id", F.col("target_date").alias("date")).agg(
        F.count(F.lit(1)).alias("donors"),
        F.collect_list("donor_total").alias("values"),
    )
    return targets.join(per_target, ["site_id", "date"], "left").select(
        "site_id",
        "date",
        F.coalesce("donors", F.lit(0)).cast("long").alias("donors"),
        F.expr(_median_expr("coalesce(values, array())")).alias("median_total"),
    )


def _median_expr(values: str) -> str:
    """SQL for the truncated exact median of an array of longs (null when empty)."""
    return (
        f"transform(array(array_sort({values})), s -> CASE "
        "WHEN size(s) = 0 THEN CAST(NULL AS BIGINT) "
        "WHEN size(s) % 2 = 1 THEN s[size(s) DIV 2] "
        "ELSE (s[size(s) DIV 2 - 1] + s[size(s) DIV 2]) DIV 2 END)[0]"
    )


# Folds one (site, weekday) group of outages, in date order, into their repaired totals.
_CASCADE = (
    "aggregate(outages, CAST(array() AS ARRAY<STRUCT<date: DATE, total: BIGINT, status: STRING>>), "
    "(done, o) -> concat(done, array(named_struct("
    "'date', o.date, "
    "'total', coalesce(" + _median_expr(
        "transform(o.donors, d -> CASE WHEN d.observed = 0 "
        "THEN coalesce(try_element_at(filter(done, x -> x.date = d.date), 1).total, d.observed) "
        "ELSE d.observed END)"
    ) + ", CAST(0 AS BIGINT)), "
    f"'status', CASE WHEN size(o.donors) = 0 THEN '{NO_DONOR}' ELSE '{REPAIRED}' END))))"
)


def repair_outages(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """The daily table with every outage's total replaced by its cascading repair.

    Columns: ``site_id, date, total, observed_total, dir_a, dir_b,
    repair_status`` (``observed``, ``repaired`` or ``no_donor``). Only the
    total changes; an outage with no donor keeps 0.
    """
    targets = outage_days(daily, sites).select("site_id", "date", "weekday")
    donors = prior_year_donors(daily, sites)
    # An outage donor is an earlier outage: a zero day at the same flagged site.
    donor_entry = F.when(
        F.col("donor_date").isNotNull(),
        F.struct(F.col("donor_date").alias("date"), F.col("donor_total").alias("observed")),
    )
    per_target = (
        targets.join(
            donors.withColumnRenamed("target_date", "date").select("site_id", "date", "donor_date", "donor_total"),
            ["site_id", "date"],
            "left",
        )
        .groupBy("site_id", "weekday", "date")
        .agg(F.collect_list(donor_entry).alias("donors"))
    )
    groups = per_target.groupBy("site_id", "weekday").agg(
        F.array_sort(F.collect_list(F.struct("date", "donors"))).alias("outages")
    )
    repaired = groups.select("site_id", F.inline(F.expr(_CASCADE))).select(
        "site_id",
        "date",
        F.col("total").alias("repaired_total"),
        F.col("status").alias("repair_status"),
    )
    return daily.join(repaired, ["site_id", "date"], "left").select(
        "site_id",
        "date",
        F.coalesce("repaired_total", "total").alias("total"),
        F.col("total").alias("observed_total"),
        "dir_a",
        "dir_b",
        F.coalesce("repair_status", F.lit(OBSERVED)).alias("repair_status"),
    )


def repair_report(repaired: DataFrame, sites: DataFrame) -> DataFrame:
    """Per repaired site: outage, repaired and unrepaired days and the totals before and after."""
    is_outage = F.col("observed_total") == 0
    return (
        repaired.join(sites.where(F.col("repair")).select("site_id"), "site_id", "left_semi")
        .groupBy("site_id")
        .agg(
            F.count(F.when(is_outage, F.lit(1))).alias("outage_days"),
            F.count(F.when(F.col("repair_status") == REPAIRED, F.lit(1))).alias("repaired_days"),
            F.count(F.when(F.col("repair_status") == NO_DONOR, F.lit(1))).alias("no_donor_days"),
            F.sum("observed_total").alias("total_before"),
            F.sum("total").alias("total_after"),
            F.min(F.when(is_outage, F.col("date"))).alias("first_outage"),
            F.max(F.when(is_outage, F.col("date"))).alias("last_outage"),
        )
    )


def repair_donor_trace(daily: DataFrame, sites: DataFrame, repaired: DataFrame) -> DataFrame:
    """Each outage's donors with their observed and (possibly repaired) values and the outcome."""
    donors = prior_year_donors(daily, sites)
    values = repaired.select("site_id", "date", "total")
    return (
        donors.join(
            values.select("site_id", F.col("date").alias("donor_date"), F.col("total").alias("donor_value")),
            ["site_id", "donor_date"],
        )
        .join(
            values.select("site_id", F.col("date").alias("target_date"), F.col("total").alias("repaired_total")),
            ["site_id", "target_date"],
        )
        .select(
            "site_id",
            "target_date",
            "donor_date",
            F.col("donor_total").alias("donor_observed"),
            "donor_value",
            "repaired_total",
        )
    )
