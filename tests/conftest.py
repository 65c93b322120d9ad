"""Shared fixtures: one local Spark session and helpers to compare tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from wheelcount.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_folder(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wheelcount-tests-"))
    yield session


@pytest.fixture
def scratch_folder(spark) -> str:
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="wheelcount-run-")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in ("counter_sites", "feed_exports", "feed_records"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    return value


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted tuples, floats rounded for comparison."""
    return sorted((tuple(_normal(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    """Rows of a DuckDB query as sorted tuples, floats rounded for comparison."""
    return sorted((tuple(_normal(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal multisets of rows, with a readable diff on failure."""
    if actual == expected:
        return
    missing = [r for r in expected if r not in actual][:10]
    extra = [r for r in actual if r not in expected][:10]
    raise AssertionError(
        f"{len(actual)} rows vs {len(expected)} expected\nmissing: {missing}\nunexpected: {extra}"
    )
