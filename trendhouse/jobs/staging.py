"""Jobs over raw records and the staged snapshot dataset.

Every function takes a session and the folder that holds the delivered
tables, and returns a DataFrame.  Jobs that must write (the staged dataset,
a published snapshot) write under a new folder in the session's checkpoint
root and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.functions.text import country_of_file, parse_trending_date, snapshot_date_of_file
from trendhouse.jobs import common
from trendhouse.operators.materialize import materialize, persist_fresh
from trendhouse.plans import reports
from trendhouse.plans.publishing import create_log, publish_due_runs, publish_report, read_log
from trendhouse.plans.quality import accepted_rows
from trendhouse.plans.quality import file_quarantine as quarantine_plan
from trendhouse.plans.quality import missing_value_counts
from trendhouse.plans.staging import category_list_check as list_check_plan
from trendhouse.plans.staging import require_category_lists, stage_rows, staged_view
from trendhouse.schemas import RAW_FIELDS
from trendhouse.session import work_dir
from trendhouse.sources.categories import flatten_categories
from trendhouse.sources.history import create_history, load_history, read_history
from trendhouse.sources.staged import read_snapshot, select_snapshot, stage_and_keep, write_snapshot


def stage_to(spark: SparkSession, data_dir: str, path: str, read_back: bool = False) -> DataFrame:
    """Stage the raw archive into a partitioned snapshot dataset at ``path``.

    Fails before writing anything when a country has no category list.
    Returns the staged rows kept from the write, or with ``read_back`` the
    dataset as read from storage (so that date filters prune partitions).
    """
    kept = stage_and_keep(common.staged(spark, data_dir), path)
    if read_back:
        kept.unpersist()
        return read_snapshot(spark, path)
    return kept


def stage_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, country-tagged, category-labelled staged rows of the raw archive."""
    return staged_view(stage_to(spark, data_dir, work_dir(spark, "staged")))


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows as a dated snapshot and count rows per partition written."""
    staged = stage_to(spark, data_dir, work_dir(spark, "staged"))
    return staged.groupBy("snapshot_date", "country_code").agg(F.count(F.lit(1)).alias("rows"))


def snapshot_select(spark: SparkSession, data_dir: str, run_date: str = "2025-04-15") -> DataFrame:
    """Rows per file of one drop date, reading only that date's partitions."""
    staged = stage_to(spark, data_dir, work_dir(spark, "staged"), read_back=True)
    return (select_snapshot(staged, run_date).groupBy("source_file", "country_code")
            .agg(F.count(F.lit(1)).alias("rows")))


def publish_snapshot(staged: DataFrame, run_date: str | dt.date, destination: str) -> DataFrame:
    """Copy one drop date's partitions to ``destination`` and count rows per country.

    Same date-and-country partitions at the destination are replaced; other
    dates stay.  A date with no snapshot writes nothing.
    """
    selected = materialize(select_snapshot(staged, run_date), "selected")
    if not selected.isEmpty():
        write_snapshot(selected, destination)
    return selected.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows"))


def snapshot_publish(spark: SparkSession, data_dir: str, run_date: str = "2025-05-31") -> DataFrame:
    staged = stage_to(spark, data_dir, work_dir(spark, "staged"), read_back=True)
    return publish_snapshot(staged, run_date, work_dir(spark, "published"))


def publish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do every listed publish run into an empty destination; return what is published per date and country."""
    raw, lists = common.raw_rows(spark, data_dir), common.category_lists(spark, data_dir)
    require_category_lists(raw, lists)
    log = create_log(spark, work_dir(spark, "publish-log"))
    publish_due_runs(stage_rows(raw, lists, keep=("file_modified",)), common.table(spark, data_dir, "publish_runs"),
                     work_dir(spark, "published"), log)
    return publish_report(read_log(spark, log))


def video_history_load(spark: SparkSession, data_dir: str, split_date: str = "2025-04-15") -> DataFrame:
    """Load the drops up to ``split_date`` into a new history of videos, then the later ones; return it."""
    staged = persist_fresh(common.staged(spark, data_dir))
    accepted = accepted_rows(staged, quarantine_plan(staged))
    path = create_history(spark, work_dir(spark, "video-history"))
    early = F.col("snapshot_date") <= F.lit(split_date).cast("date")
    for drops in (accepted.where(early), accepted.where(~early)):
        load_history(drops, path)
    staged.unpersist()
    return read_history(spark, path)


def category_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_categories(common.category_lists(spark, data_dir))


def category_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_check_plan(common.raw_rows(spark, data_dir), common.category_lists(spark, data_dir))


def country_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    return (common.raw_rows(spark, data_dir).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("file_name", country_of_file("file_name").alias("country_code"), "rows"))


def multi_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of each drop date and country, in name order, with their total rows."""
    per_file = (common.raw_rows(spark, data_dir).groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("rows")))
    tagged = per_file.select("file_name", "rows", snapshot_date_of_file("file_name").alias("snapshot_date"),
                             country_of_file("file_name").alias("country_code"))
    return tagged.groupBy("snapshot_date", "country_code").agg(
        F.array_sort(F.collect_list("file_name")).alias("files"), F.sum("rows").alias("rows"),
        F.min("file_name").alias("first_file"))


def file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_plan(common.staged(spark, data_dir, check_lists=False))


def null_token_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_value_counts(common.raw_rows(spark, data_dir), RAW_FIELDS)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_report(common.raw_rows(spark, data_dir))


def parse_trending_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trending-date text with its parsed date and row count."""
    return (common.raw_rows(spark, data_dir).groupBy("trending_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("trending_date", parse_trending_date("trending_date").alias("parsed"), "rows"))


def bad_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bad_date_report(common.raw_rows(spark, data_dir))


def raw_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, and whether all copies are identical."""
    raw = common.raw_rows(spark, data_dir)
    whole = F.struct(*[c for c in raw.columns])
    return (raw.groupBy("file_name", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("_versions"))
            .where(F.col("copies") > 1)
            .select("file_name", "line_no", "copies", (F.col("_versions") == 1).alias("identical")))


def unmapped_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = common.staged(spark, data_dir, check_lists=False)
    unnamed = F.col("category_name").isNull()
    return staged.groupBy("snapshot_date", "country_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(unnamed).alias("unnamed"),
        F.array_sort(F.collect_set(F.when(unnamed, F.col("category_id")))).alias("unnamed_ids"))


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop date: countries, files, rows, landing times and countries missing that day."""
    raw = common.raw_rows(spark, data_dir)
    per_file = raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("file_modified").alias("first"),
        F.max("file_modified").alias("last"))
    per_file = per_file.select("*", snapshot_date_of_file("file_name").alias("snapshot_date"),
                               country_of_file("file_name").alias("country"))
    per_date = per_file.groupBy("snapshot_date").agg(
        F.count_distinct("country").alias("countries"), F.count(F.lit(1)).alias("files"),
        F.sum("rows").alias("rows"), F.min("first").alias("first_landed"),
        F.max("last").alias("last_landed"), F.collect_set("country").alias("_here"))
    every = (per_file.select("country").distinct()
             .agg(F.array_sort(F.collect_list("country")).alias("_all"))
             .withColumn("_k", F.lit(1)))
    return (per_date.withColumn("_k", F.lit(1)).join(F.broadcast(every), "_k")
            .select("snapshot_date", "countries", "files", "rows", "first_landed", "last_landed",
                    F.array_except("_all", "_here").alias("missing")))
