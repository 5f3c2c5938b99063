"""Spark session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for zone-less timestamps,
# adaptive execution for runtime join choice, partition coalescing and
# skew splitting, and ANSI mode so bad casts fail loudly unless try_cast
# is used on purpose.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "orderrisk", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Jobs cut long lineages with ``DataFrame.checkpoint()`` into this folder,
    which must be on storage every executor can reach. When the session
    names none (local runs and tests), a folder under the session's
    warehouse is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(warehouse_root(spark), "orderrisk", "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables this package stores (the session's warehouse)."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the warehouse for one run of ``job``."""
    return os.path.join(warehouse_root(spark), "orderrisk", job, uuid.uuid4().hex)
