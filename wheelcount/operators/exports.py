"""Which landed fetch is current, and which records belong to which site.

Several fetches of one dataset land, sometimes late and out of order, some
failed with a partial file. The history in force for a dataset is its
``complete`` fetch with the latest ``requested_at`` (ties: the larger
``export_id``); the landing time never decides. All of this is small metadata
(one row per fetch), aggregated once and then joined to the large record
table on ``export_id``, where adaptive execution broadcasts it once its real
size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAYOUT_COLUMNS = ["site_id", "dataset_code", "total_column", "a_column", "b_column"]


def newest_complete_per_dataset(sites: DataFrame, exports: DataFrame) -> DataFrame:
    """Per registered dataset, the complete export in force: ``dataset_code, export_id, requested_at, landed_at``."""
    registered = sites.select("dataset_code").distinct()
    complete = exports.where(F.col("status") == "complete").join(
        registered, "dataset_code", "left_semi"
    )
    order_key = F.struct("requested_at", "export_id")
    best = complete.groupBy("dataset_code").agg(
        F.max_by(F.struct("export_id", "requested_at", "landed_at"), order_key).alias("e")
    )
    return best.select("dataset_code", "e.export_id", "e.requested_at", "e.landed_at")


def loaded_exports(sites: DataFrame, exports: DataFrame) -> DataFrame:
    """Every export that a site loads when its fetches are taken as they land.

    In landing order, a complete export is loaded if it was requested later than the one in
    force, which it replaces. Columns: ``site_id, export_id, requested_at, landed_at, in_force``.
    The window runs over the fetches of one dataset, which are few.
    """
    landed = Window.partitionBy("dataset_code").orderBy("landed_at", "export_id")
    key = F.struct("requested_at", "export_id")
    complete = exports.where(F.col("status") == "complete")
    ranked = complete.select(
        "*",
        F.max(key).over(landed.rowsBetween(Window.unboundedPreceding, -1)).alias("held"),
        F.max(key).over(Window.partitionBy("dataset_code")).alias("last"),
    )
    loaded = ranked.where(F.col("held").isNull() | (key > F.col("held")))
    return sites.select("site_id", "dataset_code").join(loaded, "dataset_code").select(
        "site_id", "export_id", "requested_at", "landed_at", (key == F.col("last")).alias("in_force")
    )


def exports_to_load(sites: DataFrame, landed: DataFrame, loads: DataFrame, again: bool = False) -> DataFrame:
    """What :func:`loaded_exports` gives for newly landed fetches, beside the exports in force already.

    ``loads``: ``site_id, export_id, requested_at`` of the exports in force. With ``again``, the one
    in force is loaded once more if it is among the landed ones.
    """
    held = loads.select(
        "site_id", F.struct("requested_at", "export_id").alias("held"), F.col("export_id").alias("held_id")
    )
    key = F.struct("requested_at", "export_id")
    newer = key >= F.col("held") if again else key > F.col("held")
    return (
        loaded_exports(sites, landed)
        .join(held, "site_id", "left")
        .where(F.col("held_id").isNull() | newer)
        .select("site_id", "export_id", "requested_at", "in_force")
    )


def latest_complete_export(sites: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per registered site: its export in force and how many failed fetches came after.

    ``failed_after`` counts the dataset's failed fetches requested later than
    the export in force, or all of them when the site has no complete export.
    """
    current = newest_complete_per_dataset(sites, exports)
    failed = exports.where(F.col("status") == "failed").select(
        "dataset_code", F.col("requested_at").alias("failed_at")
    )
    per_site = sites.select("site_id", "dataset_code").join(current, "dataset_code", "left")
    failed_after = (
        per_site.join(failed, "dataset_code")
        .where(F.col("requested_at").isNull() | (F.col("failed_at") > F.col("requested_at")))
        .groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("failed_after"))
    )
    return per_site.join(failed_after, "site_id", "left").select(
        "site_id",
        "export_id",
        "requested_at",
        "landed_at",
        F.coalesce("failed_after", F.lit(0)).cast("long").alias("failed_after"),
    )


def export_sites(sites: DataFrame, exports: DataFrame, current_only: bool) -> DataFrame:
    """Exports paired with the layout of every site registered for their dataset.

    ``current_only`` keeps only each dataset's export in force. Unregistered
    datasets drop out; a dataset registered for two sites pairs with both.
    """
    if current_only:
        chosen = newest_complete_per_dataset(sites, exports).select("dataset_code", "export_id")
    else:
        chosen = exports.select("dataset_code", "export_id")
    return chosen.join(sites.select(*LAYOUT_COLUMNS), "dataset_code").select(
        "export_id", *LAYOUT_COLUMNS
    )


def unregistered_datasets(sites: DataFrame, exports: DataFrame, records: DataFrame) -> DataFrame:
    """Landed datasets that no registered site claims, with how much landed for them."""
    unclaimed = exports.join(sites.select("dataset_code"), "dataset_code", "left_anti")
    per_dataset = unclaimed.groupBy("dataset_code").agg(
        F.count(F.lit(1)).alias("exports"),
        F.max("requested_at").alias("last_requested_at"),
    )
    landed = (
        records.join(unclaimed.select("export_id"), "export_id", "left_semi")
        .groupBy("dataset_code")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return per_dataset.join(landed, "dataset_code", "left").select(
        "dataset_code",
        "exports",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "last_requested_at",
    )


def of_exports(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of the exports in ``pairs``, by a filter that reaches the scan.

    There is at most one export in force per site, so their ids are few; a join alone would read,
    and for large tables shuffle, the rows of every export that ever landed.
    """
    ids = [r["export_id"] for r in pairs.select("export_id").distinct().collect()]
    return rows.where(F.col("export_id").isin(ids))
