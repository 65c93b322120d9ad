"""Parse, validate and clean landed records; audit what each fetch delivered.

Each record is parsed once (:func:`wheelcount.functions.records.record_map`)
and its site's own keys are read through the layout columns joined from the
registry. A record is *good* when it is a JSON object whose ``date`` names a
real wall-clock time and whose total and direction values are absent, null or
whole numbers; every other record is set aside with the first reason it fails.
Good records get the zero fill (a missing count becomes 0, so "no reading"
and "no traffic" look the same afterwards) and integer counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelcount.functions.records import (
    count_is_valid,
    parse_count,
    parse_wall_clock,
    record_map,
    record_value,
)
from wheelcount.operators.exports import export_sites, newest_complete_per_dataset, of_exports
from wheelcount.sources.landed import LandedFeeds

MEASURES = ["total", "dir_a", "dir_b"]
LAYOUT_KEYS = {"total": "total_column", "dir_a": "a_column", "dir_b": "b_column"}

CLEAN_COLUMNS = ["site_id", "export_id", "line_no", "ts", "total", "dir_a", "dir_b"]
QUARANTINE_COLUMNS = ["site_id", "export_id", "line_no", "record", "reason"]


def site_records(feeds: LandedFeeds, current_only: bool = True, few_exports: bool = False) -> DataFrame:
    """Landed records tagged with their site and its layout.

    With ``current_only`` only the records of each registered dataset's
    export in force are kept; otherwise every export of a registered dataset.
    Set ``few_exports`` if ``feeds`` names a fixed number of exports per dataset, however many
    landed: their layouts are then broadcast, and the records' texts are not shuffled.
    """
    layouts = export_sites(feeds.sites, feeds.exports, current_only)
    if few_exports:
        layouts = F.broadcast(layouts)
    records = of_exports(feeds.records, layouts) if current_only else feeds.records
    return records.select("export_id", "line_no", "record").join(layouts, "export_id")


def with_fields(records: DataFrame) -> DataFrame:
    """Add the record's parsed key map and its date and measure values as raw text.

    The JSON text is parsed exactly once per record. The result comes out of a
    one-row ``explode``: filters on values derived from it (such as the
    validation reason) cannot be pushed below that generator, so Catalyst
    cannot copy the parse into every predicate that reads it.
    """
    df = records.select("*", F.explode(F.array(record_map(F.col("record")))).alias("fields"))
    return df.withColumns(
        {
            "date_text": F.try_element_at(F.col("fields"), F.lit("date")),
            **{
                f"{m}_text": record_value(F.col("fields"), F.col(layout))
                for m, layout in LAYOUT_KEYS.items()
            },
        }
    )


def classify(records: DataFrame) -> DataFrame:
    """Parse every record and name the first reason it cannot be cleaned (null when good).

    Adds ``ts`` and the zero-filled ``total``, ``dir_a``, ``dir_b`` (meaningful
    for good records) and ``reason``: ``not_json``, ``no_date``, ``bad_date``,
    ``bad_total``, ``bad_dir_a`` or ``bad_dir_b``.
    """
    df = with_fields(records).withColumn("ts", parse_wall_clock(F.col("date_text")))
    reason = (
        F.when(F.col("fields").isNull(), F.lit("not_json"))
        .when(F.col("date_text").isNull(), F.lit("no_date"))
        .when(F.col("ts").isNull(), F.lit("bad_date"))
    )
    for m in MEASURES:
        reason = reason.when(~count_is_valid(F.col(f"{m}_text")), F.lit(f"bad_{m}"))
    return df.withColumns(
        {
            **{m: F.coalesce(parse_count(F.col(f"{m}_text")), F.lit(0)) for m in MEASURES},
            "reason": reason,
        }
    )


def parse_feed_records(feeds: LandedFeeds) -> DataFrame:
    """Every current record with its site's own fields under common names, as raw text."""
    return with_fields(site_records(feeds)).select(
        "site_id",
        "export_id",
        "line_no",
        "date_text",
        F.col("total_text"),
        F.col("dir_a_text"),
        F.col("dir_b_text"),
    )


def good_records(classified: DataFrame) -> DataFrame:
    """The good records of a classified set, zero-filled, one row per record."""
    return classified.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def bad_records(classified: DataFrame) -> DataFrame:
    """The records of a classified set that cannot be cleaned, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def clean_records(feeds: LandedFeeds) -> DataFrame:
    """Good current records: parsed time, zero fill, integer counts; repeats kept."""
    return good_records(classify(site_records(feeds)))


def quarantine_bad_records(feeds: LandedFeeds) -> DataFrame:
    """Current records that cannot be cleaned, unchanged, with the first reason they fail."""
    return bad_records(classify(site_records(feeds)))


def layout_drift(feeds: LandedFeeds) -> DataFrame:
    """Keys outside each site's declared layout that occur, and declared keys that never occur.

    Declared keys are ``date`` and the site's non-null total, first and second
    direction keys. Only current records that are JSON objects are read.
    """
    fields = with_fields(site_records(feeds)).where(F.col("fields").isNotNull())
    seen = (
        fields.select("site_id", F.explode(F.array_distinct(F.map_keys("fields"))).alias("key"))
        .groupBy("site_id", "key")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    declared = (
        feeds.sites.select(
            "site_id",
            F.explode(
                F.array_compact(
                    F.array(F.lit("date"), F.col("total_column"), F.col("a_column"), F.col("b_column"))
                )
            ).alias("key"),
        )
        .distinct()
    )
    unexpected = seen.join(declared, ["site_id", "key"], "left_anti").select(
        "site_id", "key", F.lit("unexpected").alias("kind"), F.col("records").cast("long")
    )
    absent = declared.join(seen, ["site_id", "key"], "left_anti").select(
        "site_id", "key", F.lit("absent").alias("kind"), F.lit(0).cast("long").alias("records")
    )
    return unexpected.unionByName(absent)


def one_site_per_dataset(sites: DataFrame) -> DataFrame:
    """The registry with one site per dataset (the smallest ``site_id``), for per-fetch figures."""
    first = Window.partitionBy("dataset_code").orderBy("site_id")
    return sites.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")


def export_audit(feeds: LandedFeeds) -> DataFrame:
    """One row per landed fetch: records, good and bad ones, distinct hours and reading span.

    Every export is audited, current or not, from one scan of the records. For
    a dataset no site claims, the site and the good/bad figures are null, as
    its layout is unknown.
    """
    layouts = export_sites(one_site_per_dataset(feeds.sites), feeds.exports, current_only=False)
    classified = classify(
        feeds.records.select("export_id", "line_no", "record").join(layouts, "export_id", "left")
    )
    good = F.col("reason").isNull()
    per_export = classified.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(good, F.lit(1))).alias("good_records"),
        F.count(F.when(~good, F.lit(1))).alias("bad_records"),
        F.count_distinct(F.when(good, F.col("ts"))).alias("distinct_hours"),
        F.min(F.when(good, F.col("ts"))).alias("min_ts"),
        F.max(F.when(good, F.col("ts"))).alias("max_ts"),
    )
    current = newest_complete_per_dataset(feeds.sites, feeds.exports).select(
        "export_id", F.lit(True).alias("is_current")
    )
    registered = F.col("site_id").isNotNull()
    return (
        feeds.exports.select("export_id", "status")
        .join(layouts.select("export_id", "site_id"), "export_id", "left")
        .join(per_export, "export_id", "left")
        .join(current, "export_id", "left")
        .select(
            "export_id",
            "site_id",
            "status",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            *[
                F.when(registered, F.coalesce(c, F.lit(0))).alias(c)
                for c in ["good_records", "bad_records", "distinct_hours"]
            ],
            *[F.when(registered, F.col(c)).alias(c) for c in ["min_ts", "max_ts"]],
            F.coalesce("is_current", F.lit(False)).alias("is_current"),
        )
    )


def _complete_good_readings(feeds: LandedFeeds) -> DataFrame:
    """Good readings of every complete export of a registered dataset, with the export's request time."""
    complete = feeds.exports.where(F.col("status") == "complete").select(
        "export_id", "requested_at"
    )
    only_complete = LandedFeeds(
        feeds.sites, feeds.exports.where(F.col("status") == "complete"), feeds.records
    )
    classified = classify(site_records(only_complete, current_only=False))
    return good_records(classified).join(complete, "export_id")


def _last_two_exports(feeds: LandedFeeds) -> DataFrame:
    """Per registered site with two complete exports or more: ``site_id, old_export_id, new_export_id``."""
    complete = feeds.exports.where(F.col("status") == "complete").join(
        feeds.sites.select("dataset_code").distinct(), "dataset_code", "left_semi"
    )
    recent = Window.partitionBy("dataset_code").orderBy(
        F.col("requested_at").desc(), F.col("export_id").desc()
    )
    last_two = complete.withColumn("recency", F.row_number().over(recent)).where(F.col("recency") <= 2)
    pairs = last_two.groupBy("dataset_code").agg(
        F.max(F.when(F.col("recency") == 2, F.col("export_id"))).alias("old_export_id"),
        F.max(F.when(F.col("recency") == 1, F.col("export_id"))).alias("new_export_id"),
    ).where(F.col("old_export_id").isNotNull())
    return feeds.sites.select("site_id", "dataset_code").join(pairs, "dataset_code").drop("dataset_code")


def export_revisions(feeds: LandedFeeds) -> DataFrame:
    """Hours whose published readings differ between a site's last two complete fetches.

    Per hour the readings of a fetch are compared as a multiset of
    ``(total, dir_a, dir_b)``; only hours present in both fetches appear.
    """
    pairs = _last_two_exports(feeds)
    # One row per site, unless the registry repeats it: then each old fetch is compared with each new one.
    # Held as a local table, as the steps below read it several times.
    compared = feeds.sites.sparkSession.createDataFrame(
        pairs.join(pairs.select("site_id", F.col("new_export_id").alias("later_id")), "site_id").toArrow(),
        "site_id long, old_export_id long, new_export_id long, later_id long",
    )
    sides = compared.select("site_id", "old_export_id", "later_id").distinct().select(
        "*", F.explode(F.array("old_export_id", "later_id")).alias("export_id")
    )
    chosen = LandedFeeds(
        feeds.sites,
        feeds.exports.join(sides.select("export_id"), "export_id", "left_semi"),
        of_exports(feeds.records, sides),
    )
    readings = good_records(classify(site_records(chosen, current_only=False, few_exports=True)))
    # Both fetches are counted side by side, so each record is parsed once and copies collapse before the shuffle.
    hour = ["site_id", "old_export_id", "later_id", "ts"]
    distinct_readings = (
        readings.join(F.broadcast(sides), ["site_id", "export_id"])
        .groupBy(*hour, *MEASURES)
        .agg(
            F.count(F.when(F.col("export_id") == F.col("old_export_id"), F.lit(1))).alias("old_copies"),
            F.count(F.when(F.col("export_id") == F.col("later_id"), F.lit(1))).alias("new_copies"),
        )
    )
    # A sum stays null if the fetch lacks the hour.
    per_hour = distinct_readings.groupBy(*hour).agg(
        F.max(F.col("old_copies") != F.col("new_copies")).alias("differs"),
        *[
            F.sum(F.when(F.col(f"{side}_copies") > 0, F.col("total") * F.col(f"{side}_copies"))).alias(f"{side}_total")
            for side in ("old", "new")
        ],
    )
    return (
        per_hour.where(F.col("differs") & F.col("old_total").isNotNull() & F.col("new_total").isNotNull())
        .join(F.broadcast(compared), ["site_id", "old_export_id", "later_id"])
        .select("site_id", "ts", "old_export_id", "new_export_id", "old_total", "new_total")
    )


def late_published_hours(feeds: LandedFeeds) -> DataFrame:
    """Hours a later complete fetch published that an earlier one lacked inside its own span.

    ``first_export_id`` is the earliest-requested complete fetch holding the
    hour; ``missed_by`` counts the earlier-requested complete fetches whose
    span of good readings contains the hour but which do not hold it.
    """
    readings = _complete_good_readings(feeds).select("site_id", "export_id", "requested_at", "ts")
    # Dealt out by hour once. Both the hours and the spans come from these rows, so each record is parsed once.
    held = readings.repartition("site_id", "ts").distinct()
    fetch = F.struct("requested_at", "export_id")
    spans = held.groupBy("site_id", "export_id", "requested_at").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    fetches = spans.groupBy("site_id").agg(F.collect_list(F.struct(fetch.alias("fetch"), "start", "end")).alias("fetches"))
    per_hour = held.groupBy("site_id", "ts").agg(
        F.min_by("export_id", fetch).alias("first_export_id"),
        F.max(fetch).alias("last_holder"),
        F.count(F.lit(1)).alias("holders"),
    )
    earlier = F.filter(
        "fetches",
        lambda f: (f["start"] <= F.col("ts")) & (f["end"] >= F.col("ts")) & (f["fetch"] < F.col("last_holder")),
    )
    # All holders but the last are among the earlier fetches; the rest of these lack the hour.
    missed_by = F.size(earlier) - (F.col("holders") - 1)
    return (
        per_hour.join(F.broadcast(fetches), "site_id")
        .select("site_id", "ts", "first_export_id", missed_by.cast("long").alias("missed_by"))
        .where(F.col("missed_by") > 0)
    )
