"""Schema-checked reads of the landed feed tables.

Three tables describe what the open-data portal delivered:

* ``counter_sites``: the site registry, one row per counting site, naming the
  record keys that hold the site's total and its two direction counts;
* ``feed_exports``: one row per fetch of one dataset, with the time it was
  requested (the data cut-off), the time its file landed and its status;
* ``feed_records``: one row per landed record, the record being one JSON
  object exactly as delivered.

The reads state their schema, so a landed file whose columns drift fails at
planning time instead of producing silently wrong rows, and Parquet column
pruning and filter push-down apply to every later plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("dataset_code", T.StringType()),
        T.StructField("total_column", T.StringType()),
        T.StructField("a_column", T.StringType()),
        T.StructField("b_column", T.StringType()),
        T.StructField("repair", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]
)

EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("dataset_code", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_limit", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("dataset_code", T.StringType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("record", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "counter_sites": SITES_SCHEMA,
    "feed_exports": EXPORTS_SCHEMA,
    "feed_records": RECORDS_SCHEMA,
}


class LandedSchemaError(ValueError):
    """A landed table lacks a column or holds it with another type."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table and check it against its declared schema."""
    expected = TABLE_SCHEMAS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in found:
            raise LandedSchemaError(f"{name} lacks column {field.name}")
        if found[field.name] != field.dataType:
            raise LandedSchemaError(
                f"{name}.{field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[f.name for f in expected.fields])


@dataclass(frozen=True)
class LandedFeeds:
    """The three landed tables, as lazy DataFrames."""

    sites: DataFrame
    exports: DataFrame
    records: DataFrame

    def with_exports_landed_by(self, cutoff) -> "LandedFeeds":
        """The feeds as they stood when only exports landed by ``cutoff`` existed."""
        from pyspark.sql import functions as F

        exports = self.exports.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz"))
        records = self.records.join(exports.select("export_id"), "export_id", "left_semi")
        return LandedFeeds(self.sites, exports, records)


def read_landed(spark: SparkSession, folder: str) -> LandedFeeds:
    """Read the registry, the fetch log and the landed records below ``folder``."""
    return LandedFeeds(
        sites=read_table(spark, folder, "counter_sites"),
        exports=read_table(spark, folder, "feed_exports"),
        records=read_table(spark, folder, "feed_records"),
    )
