"""Spark session settings and shared-folder helpers.

Every job in this package is a lazy DataFrame plan, so the session settings
that matter are the ones that let Catalyst and adaptive execution re-plan at
run time: adaptive query execution (coalescing small shuffle partitions,
splitting skewed ones, turning joins into broadcasts once the real size of a
side is known) and a shuffle partition count sized to the cluster.

Jobs that write tables (snapshots, incremental ingest, streaming sinks) write
below the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by all executors, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "wheelcount",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must never fall back to a
    folder that only one machine can see.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the shared folder for one run."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def has_shared_folder(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder."""
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def cut_lineage(df, spark: SparkSession):
    """Materialize ``df`` once in the shared checkpoint folder and plan later reads from it.

    Used for tables that several branches of one plan read (the daily table
    feeds the outage search, the donor search and the final join of the
    repair), so they are computed once instead of once per branch. Without a
    shared folder the plan stays lazy, which is slower but equally correct.
    """
    if not has_shared_folder(spark):
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return df.checkpoint(eager=True)
