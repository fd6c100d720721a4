"""Spark session defaults and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is written against: UTC timestamps, adaptive query
# execution with skew-join splitting, and ANSI mode left on. Partitions are not coalesced by
# their bytes: the cost of mining a script follows its tokens, and coalescing leaves few, uneven tasks.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lineagekit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the session's shared checkpoint folder.

    Jobs that must materialise a table (exports, stream sinks, graph frontiers)
    write below this root so that every executor can read it back.
    """
    root = require_checkpoint_dir(spark)
    return "/".join([root.rstrip("/"), *parts, uuid.uuid4().hex])


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set `fallback` when none is set."""
    root = checkpoint_root(spark)
    if not root:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The folder `DataFrame.checkpoint()` and written intermediate tables use.

    It is the session's `spark.checkpoint.dir`. A single-machine session
    (`local` master) without one gets a fresh folder of its own; on a cluster
    the setting is required, since a machine-local folder is not shared.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that checkpoint or "
                               "write intermediate tables need a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="lineagekit-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root
