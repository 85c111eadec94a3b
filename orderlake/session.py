"""Spark session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time (order dates are UTC dates),
# ANSI mode on (bad casts are handled with try_* functions), and adaptive
# execution so shuffle partition counts, skewed joins and small build sides
# are re-planned from runtime sizes. Tables dealt out by order stay so when
# they are joined by order and line.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", app_name: str = "orderlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles() -> Iterator[None]:
    """Remove the shuffle files of each query as soon as it ends, not only when the driver's garbage collector finds them.

    A long run then needs disk for one query at a time. A frame made here can be run again, but is shuffled anew for it.
    """
    conf = SparkSession.active().conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        conf.set(FREE_SHUFFLES, before)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage tables write below this folder so that
    every executor can read what another wrote. A local session without the
    setting gets a fresh folder of its own; any other session must name a
    shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for a cluster session")
    folder = tempfile.mkdtemp(prefix="orderlake-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for one run below the shared work folder."""
    base = shared_work_dir(spark)
    name = f"{purpose}-{uuid.uuid4().hex}"
    return f"{base.rstrip('/')}/{name}" if "://" in base else os.path.join(base, name)
