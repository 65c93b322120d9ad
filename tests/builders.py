"""Small landed-feed tables built by the tests themselves.

The tables have the layout of the landed feeds (registry, fetches, records);
all readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType(), False),
        T.StructField("site_code", T.StringType(), False),
        T.StructField("site_name", T.StringType(), False),
        T.StructField("dataset_code", T.StringType(), False),
        T.StructField("total_column", T.StringType(), False),
        T.StructField("a_column", T.StringType(), True),
        T.StructField("b_column", T.StringType(), True),
        T.StructField("repair", T.BooleanType(), False),
        T.StructField("description", T.StringType(), True),
    ]
)

EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType(), False),
        T.StructField("dataset_code", T.StringType(), False),
        T.StructField("requested_at", T.TimestampNTZType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("row_limit", T.IntegerType(), False),
        T.StructField("message", T.StringType(), True),
    ]
)

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("dataset_code", T.StringType(), False),
        T.StructField("export_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("record", T.StringType(), False),
    ]
)


def site(site_id: int, repair: bool = True, dataset: str | None = None) -> tuple:
    """A registry row whose feed names its fields after the site."""
    code = f"s{site_id}"
    return (
        site_id,
        code,
        f"Site {site_id}",
        dataset or f"ds-{site_id}",
        f"{code}_total",
        f"{code}_north",
        f"{code}_south",
        repair,
        None,
    )


def reading(site_row: tuple, ts: dt.datetime, total, a=None, b=None) -> str:
    """One record text in the site's own layout (``None`` counts are left out)."""
    body = {"date": ts.strftime("%Y-%m-%dT%H:%M:%S.000")}
    for key, value in ((site_row[4], total), (site_row[5], a), (site_row[6], b)):
        if value is not None:
            body[key] = str(value)
    return json.dumps(body)


def export(export_id: int, dataset: str, requested: dt.datetime, status: str = "complete") -> tuple:
    return (export_id, dataset, requested, requested + dt.timedelta(minutes=5), status, 500000, None)


def write_landed(
    spark: SparkSession,
    folder: str,
    sites: list[tuple],
    exports: list[tuple],
    records: list[tuple],
) -> str:
    """Write the three landed tables below ``folder`` and return it."""
    spark.createDataFrame(sites, SITES_SCHEMA).write.parquet(os.path.join(folder, "counter_sites.parquet"))
    spark.createDataFrame(exports, EXPORTS_SCHEMA).write.parquet(os.path.join(folder, "feed_exports.parquet"))
    spark.createDataFrame(records, RECORDS_SCHEMA).coalesce(2).write.parquet(
        os.path.join(folder, "feed_records.parquet")
    )
    return folder


def daily_feed(
    spark: SparkSession,
    folder: str,
    totals: dict[int, dict[dt.date, int]],
    repair: dict[int, bool] | None = None,
    hour: int = 8,
) -> str:
    """Landed tables where each site has one reading per day, at ``hour``, with the given total.

    ``totals`` maps site id to ``{date: total}``; each site gets one complete
    fetch holding all its days. Direction counts split the total.
    """
    sites, exports, records = [], [], []
    for n, (site_id, days) in enumerate(sorted(totals.items())):
        row = site(site_id, repair=(repair or {}).get(site_id, True))
        sites.append(row)
        export_id = 1000 + n
        exports.append(export(export_id, row[3], dt.datetime(2030, 1, 1, 0, 0)))
        for line_no, (day, total) in enumerate(sorted(days.items())):
            ts = dt.datetime(day.year, day.month, day.day, hour)
            records.append((row[3], export_id, line_no, reading(row, ts, total, total // 2, total - total // 2)))
    return write_landed(spark, folder, sites, exports, records)
