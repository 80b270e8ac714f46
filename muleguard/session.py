"""Spark session settings and the shared work folder.

Intermediate tables that cut lineage (feature tables before repeated model
fits, resampled training bags) are written under the cluster's checkpoint
folder, ``spark.checkpoint.dir``, which every executor can reach. The folder
is read from the session; :func:`ensure_checkpoint_dir` sets one only when
the session has none (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "muleguard", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and Arrow on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A local-mode session without one gets a fresh temporary folder; on a
    cluster the folder must be configured, since executors on other machines
    cannot reach a machine-local folder.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="run-"))
    raise RuntimeError(
        f"no checkpoint folder: set {CHECKPOINT_CONF} to a folder all executors share")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not found:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set(CHECKPOINT_CONF, fallback)
        found = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table of this run, under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/muleguard/{name}-{uuid.uuid4().hex[:12]}"
