"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, ANSI arithmetic (overflow raises instead
# of wrapping), adaptive execution for runtime re-planning of shuffles and skew,
# and RocksDB for streaming state so that it can grow beyond executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "pantau", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with RECOMMENDED_CONF applied; ``conf`` overrides it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep table versions, streaming checkpoints and lineage cuts there, so it
    must be on storage every executor reaches. It is never made up here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared work root."""
    return f"{shared_work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
