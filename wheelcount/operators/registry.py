"""The site registry: resolving typed names and validating layouts before ingest.

Names are matched after Unicode NFC, trimming, collapsing inner white space
and case folding. Spark has no built-in Unicode normalization, so that one step
is a small vectorized pandas UDF; everything else is joins and aggregates.
"""

from __future__ import annotations

import logging
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wheelcount.session import cut_lineage

logger = logging.getLogger(__name__)

#: A warning of unmatched names lists this many of them.
NAMES_LISTED = 20


def fold_name(text: str | None) -> str | None:
    """NFC, trim, collapse white space to one blank, then case-fold."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Vectorized :func:`fold_name`."""
    return names.map(fold_name, na_action="ignore")


def site_name_keys(sites: DataFrame) -> DataFrame:
    """``site_id, key``: the folded site name and site code of every site."""
    return (
        sites.select("site_id", F.explode(F.array("site_name", "site_code")).alias("raw"))
        .where(F.col("raw").isNotNull())
        .select("site_id", folded_name(F.col("raw")).alias("key"))
        .distinct()
    )


def match_typed_names(sites: DataFrame, typed: DataFrame) -> DataFrame:
    """One row per (``name`` of ``typed``, matching site); a name matching nothing gets a null ``site_id``.

    The registry side is one row per site, so the join broadcasts it once AQE sees its size.
    """
    keyed = typed.select("name").distinct().withColumn("key", folded_name(F.col("name")))
    return keyed.join(site_name_keys(sites), "key", "left").select("name", "site_id").distinct()


def resolve_typed_names(sites: DataFrame, typed: DataFrame) -> DataFrame:
    """:func:`match_typed_names`, with a warning of names that match nothing before it returns.

    So a misspelt name shows before any job is started for the sites found.
    """
    matches = cut_lineage(match_typed_names(sites, typed), sites.sparkSession)
    unknown = [r["name"] for r in matches.where("site_id IS NULL").orderBy("name").limit(NAMES_LISTED + 1).collect()]
    if unknown:
        more = " and more" if len(unknown) > NAMES_LISTED else ""
        logger.warning("no site is named %s%s", ", ".join(map(repr, unknown[:NAMES_LISTED])), more)
    return matches


def resolve_site_names(spark: SparkSession, sites: DataFrame, names: list[str]) -> DataFrame:
    """:func:`resolve_typed_names` for a list of names."""
    return resolve_typed_names(sites, _typed(spark, names))


def _typed(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")


class UnknownSiteError(ValueError):
    """Raised, before any job runs, for site names or codes that match no registered site."""


def require_known_names(spark: SparkSession, sites: DataFrame, names: list[str]) -> DataFrame:
    """Resolve ``names`` and raise :class:`UnknownSiteError` listing every one that matches nothing."""
    resolved = match_typed_names(sites, _typed(spark, names))
    unknown = sorted(r["name"] for r in resolved.where(F.col("site_id").isNull()).collect())
    if unknown:
        raise UnknownSiteError(f"unknown sites: {', '.join(unknown)}")
    return resolved


def select_sites(spark: SparkSession, sites: DataFrame, site_codes: list[str] | None) -> DataFrame:
    """The registry rows of the given site codes (exact match), or all sites for ``None``.

    Unknown codes raise :class:`UnknownSiteError` before anything is read or written.
    """
    if site_codes is None:
        return sites
    wanted = spark.createDataFrame([(c,) for c in dict.fromkeys(site_codes)], "site_code string")
    missing = sorted(r["site_code"] for r in wanted.join(sites, "site_code", "left_anti").collect())
    if missing:
        raise UnknownSiteError(f"unknown site codes: {', '.join(missing)}")
    return sites.join(wanted, "site_code", "left_semi")


def registry_check(sites: DataFrame) -> DataFrame:
    """Problems found in the registry: one row per (site_id, problem).

    ``blank_total_column``, ``duplicate_dataset_code``, ``duplicate_site_code``
    and ``column_clash`` (two layout keys equal, or one equal to ``date``).
    Comparisons are exact and case-sensitive.
    """
    def duplicated(column: str, problem: str) -> DataFrame:
        repeated = (
            sites.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
        )
        return sites.join(repeated, column, "left_semi").select(
            "site_id", F.lit(problem).alias("problem")
        )

    blank = sites.where(
        F.col("total_column").isNull() | F.col("total_column").rlike(r"^\s*$")
    ).select("site_id", F.lit("blank_total_column").alias("problem"))
    t, a, b = F.col("total_column"), F.col("a_column"), F.col("b_column")
    clash = sites.where(
        (t == a) | (t == b) | (a == b)
        | (t == F.lit("date")) | (a == F.lit("date")) | (b == F.lit("date"))
    ).select("site_id", F.lit("column_clash").alias("problem"))
    return (
        blank.unionByName(duplicated("dataset_code", "duplicate_dataset_code"))
        .unionByName(duplicated("site_code", "duplicate_site_code"))
        .unionByName(clash)
        .distinct()
    )
