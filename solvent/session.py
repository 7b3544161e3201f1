"""Spark session defaults and the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and partition
# counts from measured stage sizes, and splits skewed join partitions (one product
# or country can hold a large share of all premium rows). Scan splits and the
# post-shuffle partition target are sized for large premium extracts: 256 MB of
# parquet per scan task and about 128 MB per shuffle partition after coalescing,
# which fit executor memory while keeping the task count of a 100 TB scan near
# 400,000. Set `spark.sql.shuffle.partitions` high on a cluster (several times the
# core count); adaptive execution coalesces what is not needed.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "solvent", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package's defaults.

    On a cluster, leave `master` unset so the launcher decides, and pass the
    cluster's sizing (`spark.sql.shuffle.partitions`, executor memory) in `conf`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, where jobs write tables.

    Executors can be lost at any time, so intermediate and published tables go to
    storage every node sees. The folder is the cluster's setting; it is never
    chosen here.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared root."""
    return f"{shared_root(spark)}/solvent/{job}/{uuid.uuid4().hex}"
