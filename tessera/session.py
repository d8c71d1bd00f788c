"""Spark session construction and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    A cluster must set it to storage every executor can reach.  Only a
    single-machine session (``local`` master) without one gets a fresh
    temporary folder, since there every task sees the same disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    context = spark.sparkContext
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    return context.getCheckpointDir()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint location.

    Each call returns a new sub-folder name so concurrent jobs never collide.
    """
    return f"{checkpoint_base(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialize ``df`` to the shared checkpoint folder and cut its lineage.

    The folder is ``spark.checkpoint.dir`` of the session (shared storage on
    a cluster); the data survives the loss of any executor.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_base(spark))
    return df.checkpoint(eager=True)
