"""Spark session and working-folder helpers.

Jobs that cut lineage (surrogate keys) or stage intermediate tables write
under the session's checkpoint folder, which on a cluster must be a shared
file system (HDFS, S3A, ...).  The folder is read from the session; only a
local session with none configured gets a private folder under /tmp.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def create_session(master: str = "local[*]", app_name: str = "trendhouse",
                   shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build a session tuned for the warehouse jobs.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions; the session time zone is pinned to UTC so that time stamps
    without a zone mean UTC everywhere.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3A) so that intermediate tables survive lost executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendhouse-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
