"""Publish staged snapshots run by run, with a log of what each run wrote.

A run publishes what had landed of its date when it started, and replaces what an earlier run published.
Runs of one date therefore only ever add rows, and the last one settles what is at the destination.  So all
runs that are due are worked out together from the landing times of the files, and each partition is written
once, as its last run leaves it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.operators.materialize import materialize
from trendhouse.sources.staged import PARTITION_COLUMNS, write_snapshot

LOG = "run_id long, started_at timestamp_ntz, run_date date, country_code string, rows long"


def create_log(spark: SparkSession, path: str) -> str:
    """An empty log at a new path."""
    spark.createDataFrame([], LOG).coalesce(1).write.parquet(path)
    return path


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per run and country that it published, with the rows written."""
    return spark.read.schema(LOG).parquet(path)


def publish_due_runs(staged: DataFrame, runs: DataFrame, destination: str, log: str) -> DataFrame:
    """Do all ``runs`` that are not in the log; return what they published.

    ``staged`` holds staged rows with ``file_modified``, the time their file landed; ``runs`` has ``run_id``,
    ``run_date`` (the drop date to publish) and ``started_at``.  A run without rows writes nothing.  The log is
    written last, so that a run that stops half way is repeated and ends with the same partitions.
    """
    logged = read_log(staged.sparkSession, log)
    due = runs.select("run_id", "run_date", F.col("started_at").cast("timestamp_ntz")).join(logged, "run_id", "left_anti")
    landed = staged.groupBy(*PARTITION_COLUMNS, "file_modified").agg(F.count(F.lit(1)).alias("rows"))
    published = landed.join(due, (F.col("run_date") == F.col("snapshot_date")) & (F.col("file_modified") <= F.col("started_at")))
    published = materialize(published.groupBy("run_id", "started_at", "run_date", "country_code").agg(F.sum("rows").alias("rows")), "published")

    written = published.select("run_date", "country_code").distinct()
    last = logged.union(published.select(logged.columns)).groupBy("run_date", "country_code").agg(F.max("started_at").alias("last_start"))
    last = last.join(written, ["run_date", "country_code"], "left_semi").withColumnRenamed("run_date", "snapshot_date")
    write_snapshot(staged.join(last, PARTITION_COLUMNS).where("file_modified <= last_start"), destination)
    published.select(logged.columns).write.mode("append").parquet(log)
    return published


def publish_report(log: DataFrame) -> DataFrame:
    """Per run date and country: rows at the destination, how often it was written, and last when."""
    last = F.max_by("rows", F.struct("started_at", "run_id"))
    return log.groupBy("run_date", "country_code").agg(
        last.alias("rows"), F.count(F.lit(1)).alias("publishes"), (F.count(F.lit(1)) > 1).alias("replaced"),
        F.max("started_at").alias("last_published_at"))
