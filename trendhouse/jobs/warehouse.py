"""Jobs that build and load the star schema.

``*_build`` jobs compute what a load of the raw archive adds to the stored
warehouse, without writing it.  The ``*_load`` jobs copy the delivered
warehouse state into a new warehouse folder under the checkpoint root and
run the append-only load against it, returning the per-table report.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.functions.text import null_if_missing
from trendhouse.jobs import common
from trendhouse.operators.dedup import first_per_key as first_row
from trendhouse.operators.joins import anti_join
from trendhouse.operators.keys import max_key, number_by_key
from trendhouse.operators.materialize import materialize
from trendhouse.plans import model, reports
from trendhouse.plans.load import empty_tables, load_warehouse
from trendhouse.plans.quality import duplicate_keys, null_key_rows, orphans
from trendhouse.plans.reports import first_row_per_video_day, star_view
from trendhouse.plans.staging import require_category_lists, stage_rows
from trendhouse.plans.trace import trace_records
from trendhouse.plans.withdrawal import withdraw_drops
from trendhouse.schemas import LOAD_ORDER, SOURCE_ORDER, TABLES
from trendhouse.session import work_dir
from trendhouse.sources.staged import stage_and_keep
from trendhouse.sources.warehouse import Warehouse

LOADED_AT = model.DEFAULT_LOADED_AT


# --- builds -----------------------------------------------------------------

def dim_channel_build(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    return common.batch(spark, data_dir, loaded_at).new_channels


def dim_category_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.batch(spark, data_dir).new_categories.select(
        F.col("category_id").cast("int"), "category_name")


def dim_video_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.batch(spark, data_dir).new_videos.withColumn(
        "category_id", F.col("category_id").cast("int"))


def dim_time_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.batch(spark, data_dir).new_dates


def fact_views_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.batch(spark, data_dir).new_facts


def fact_views_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """New facts when the country is part of the fact key."""
    return common.batch(spark, data_dir, fact_key=model.FACT_KEY_WITH_COUNTRY).new_facts


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys for every new, present video id of the raw archive, above the stored maximum."""
    stored = common.stored_tables(spark, data_dir)["dim_video"]
    ids = (common.raw_rows(spark, data_dir).select(null_if_missing("video_id").alias("video_id"))
           .where(F.col("video_id").isNotNull()).distinct())
    new = anti_join(ids, stored, ["video_id"])
    return number_by_key(new, "video_id", "video_sk", max_key(stored, "video_sk"))


def required_columns_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.batch(spark, data_dir).complete.select(
        "source_file", "source_row", "video_sk", "trending_date", *model.MEASURES, "country_code")


def category_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = common.staged(spark, data_dir, check_lists=False)
    return staged.groupBy("country_code", "category_id").agg(
        F.max("category_name").alias("category_name"), F.count(F.lit(1)).alias("rows"))


def channel_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    b = common.batch(spark, data_dir)
    titles = (b.accepted.where(F.col("channel_title").isNotNull()).groupBy("channel_title")
              .agg(F.count(F.lit(1)).alias("rows")))
    stored = b.stored["dim_channel"].where(F.col("channel_title").isNotNull()).select(
        "channel_title", "channel_id")
    return titles.join(stored, "channel_title", "left").select("channel_title", "channel_id", "rows")


def category_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category id on accepted rows with a video: admitted or not, rows and videos."""
    b = common.batch(spark, data_dir)
    rows = b.accepted.where(F.col("video_id").isNotNull())
    per = rows.groupBy("category_id").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_distinct("video_id").alias("videos"))
    known = (b.stored["dim_category"].select(F.col("category_id").cast("int"))
             .unionByName(model.named_category_ids(b.accepted).select(F.col("category_id").cast("int")))
             .distinct().withColumn("_known", F.lit(True)))
    return per.join(known, "category_id", "left").select(
        "category_id", F.coalesce("_known", F.lit(False)).alias("admitted"), "rows", "videos")


def category_gate_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's first row that passes the file-by-file category gate."""
    b = common.batch(spark, data_dir, gate="arrival")
    rows = b.passing.where(F.col("video_id").isNotNull())
    return first_row(rows, ["video_id"], SOURCE_ORDER, ["source_file", "source_row"])


def video_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    b = common.batch(spark, data_dir)
    ids = b.video_keys.select("video_id").withColumn("_m", F.lit(True))
    rows = b.accepted.join(ids, "video_id", "left")
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_m").isNotNull()).alias("matched"),
    ).withColumn("unmatched", F.col("rows") - F.col("matched"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    b = common.batch(spark, data_dir)
    return (b.accepted.where(F.col("category_id").isNotNull() & F.col("category_name").isNotNull())
            .groupBy("category_id", "category_name").agg(F.count(F.lit(1)).alias("rows")))


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_row_per_video_day(common.batch(spark, data_dir).accepted)


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each accepted file survive each step of the fact load."""
    b = common.batch(spark, data_dir)
    return reports.load_funnel(b.accepted, b.video_keys)


def record_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each raw record in the load of the archive, and why."""
    b = common.batch(spark, data_dir)
    return trace_records(b.staged, b.quarantine, b.video_keys, b.stored["fact_views"])


def fact_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming facts whose key is stored, with both view counts and whether all values agree."""
    b = common.batch(spark, data_dir)
    inc = b.fact_candidates.select(*model.FACT_KEY, *[F.col(c).alias(f"in_{c}") for c in model.MEASURES],
                                   F.col("country_code").alias("in_country_code"))
    st = b.stored["fact_views"]
    joined = inc.join(st, model.FACT_KEY)
    same = reduce(lambda a, c: a & F.col(c).eqNullSafe(F.col(f"in_{c}")),
                  model.MEASURES + ["country_code"], F.lit(True))
    return joined.select(*model.FACT_KEY, F.col("views").alias("stored_views"),
                         F.col("in_views").alias("incoming_views"), same.alias("same"))


# --- checks -----------------------------------------------------------------

UNIQUE_CHECKS = [
    ("wh_channel.channel_id", "dim_channel", ["channel_id"], True),
    ("wh_category.category_id", "dim_category", ["category_id"], True),
    ("wh_video.video_sk", "dim_video", ["video_sk"], True),
    ("wh_time.trending_date", "dim_time", ["trending_date"], True),
    ("wh_views.video_sk+trending_date", "fact_views", ["video_sk", "trending_date"], True),
    ("wh_channel.channel_title", "dim_channel", ["channel_title"], False),
    ("wh_video.video_id", "dim_video", ["video_id"], False),
]


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated and null keys of the stored tables, one row per check."""
    tables = common.stored_tables(spark, data_dir)
    parts = []
    for name, table, key, primary in UNIQUE_CHECKS:
        t = tables[table]
        dup = duplicate_keys(t, key).agg(F.count(F.lit(1)).alias("duplicate_keys"))
        null_rows = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        nulls = t.agg(F.count_if(null_rows).alias("null_keys")) if primary else None
        row = dup.select(F.lit(name).alias("check_name"), "duplicate_keys", F.lit(1).alias("_k"))
        if nulls is not None:
            row = row.join(nulls.withColumn("_k", F.lit(1)), "_k")
        else:
            row = row.withColumn("null_keys", F.lit(0).cast("bigint"))
        parts.append(row.drop("_k"))
    return reduce(DataFrame.unionByName, parts)


FK_CHECKS = [
    ("dim_video.channel_id", "dim_video", "channel_id", "dim_channel", "channel_id"),
    ("dim_video.category_id", "dim_video", "category_id", "dim_category", "category_id"),
    ("fact_views.video_sk", "fact_views", "video_sk", "dim_video", "video_sk"),
    ("fact_views.trending_date", "fact_views", "trending_date", "dim_time", "trending_date"),
]


def loaded_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Tables of the loaded warehouse; all of them if none is named."""
    b = common.batch(spark, data_dir)
    return {t: b.loaded(t) for t in names or LOAD_ORDER}


#: What the checks of keys read.
CHECKED = {
    "dim_channel": ["channel_id", "channel_title"],
    "dim_category": ["category_id"],
    "dim_video": ["video_sk", "video_id", "channel_id", "category_id"],
    "dim_time": ["trending_date"],
    "fact_views": ["video_sk", "trending_date"],
}


def loaded_keys(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Keys and links of the loaded warehouse, stored once, as each of many checks would load the archive again."""
    b = common.batch(spark, data_dir)
    keys = {t: materialize(b.loaded(t).select(*columns), "loaded-keys") for t, columns in CHECKED.items()}
    b.release()
    return keys


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child rows of the loaded warehouse, per foreign key."""
    t = loaded_keys(spark, data_dir)
    parts = [orphans(t[child], fk, t[parent], pk).agg(F.count(F.lit(1)).alias("orphans"))
             .select(F.lit(name).alias("fk_name"), "orphans")
             for name, child, fk, parent, pk in FK_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, uniqueness, foreign-key and unreachable-row violations of the loaded warehouse."""
    t = loaded_keys(spark, data_dir)
    checks = []
    for table in LOAD_ORDER:
        key = list(TABLES[table].primary_key)
        copies = t[table].groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
        broken = copies.where((F.col("copies") > 1) | null_key_rows(copies, key))
        checks.append(broken.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("violations"))
                      .select(F.lit(f"pk:{table}").alias("check_name"), "violations"))
    for table, col in [("dim_channel", "channel_title"), ("dim_video", "video_id")]:
        shared = duplicate_keys(t[table], [col]).select(col, F.col("copies"))
        checks.append(shared.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("violations"))
                      .select(F.lit(f"unique:{table}.{col}").alias("check_name"), "violations"))
    for name, child, fk, parent, pk in FK_CHECKS:
        checks.append(orphans(t[child], fk, t[parent], pk).agg(F.count(F.lit(1)).alias("violations"))
                      .select(F.lit(f"fk:{name}").alias("check_name"), "violations"))
    for table, col in [("dim_channel", "channel_title"), ("dim_video", "video_id")]:
        checks.append(t[table].agg(F.count_if(F.col(col).isNull()).alias("violations"))
                      .select(F.lit(f"null:{table}.{col}").alias("check_name"), "violations"))
    return reduce(DataFrame.unionByName, checks).select(
        "check_name", F.col("violations").cast("bigint"))


# --- loads ------------------------------------------------------------------

def seeded_warehouse(spark: SparkSession, data_dir: str | None) -> Warehouse:
    """A new warehouse folder holding the delivered state (empty when ``data_dir`` is None)."""
    wh = Warehouse(spark, work_dir(spark, "warehouse"))
    tables = common.stored_tables(spark, data_dir) if data_dir else empty_tables(spark)
    return wh.seed(tables)


def staged_dataset(spark: SparkSession, data_dir: str, raw: DataFrame | None = None) -> DataFrame:
    """Stage raw rows into a new snapshot folder; the staged rows stay persisted for the load."""
    raw = common.raw_rows(spark, data_dir) if raw is None else raw
    lists = common.category_lists(spark, data_dir)
    require_category_lists(raw, lists)
    return stage_and_keep(stage_rows(raw, lists), work_dir(spark, "staged"))


def dimension_load(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    wh = seeded_warehouse(spark, data_dir)
    return load_warehouse(staged_dataset(spark, data_dir), wh, loaded_at,
                          tables=["dim_channel", "dim_category", "dim_video", "dim_time"]).report


def fact_load(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    wh = seeded_warehouse(spark, data_dir)
    report = load_warehouse(staged_dataset(spark, data_dir), wh, loaded_at).report
    return report.where(F.col("table_name") == "fact_views")


def warehouse_load(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Stage the raw archive and load it into the delivered warehouse state."""
    wh = seeded_warehouse(spark, data_dir)
    return load_warehouse(staged_dataset(spark, data_dir), wh, loaded_at).report


def warehouse_load_arrival(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    wh = seeded_warehouse(spark, data_dir)
    return load_warehouse(staged_dataset(spark, data_dir), wh, loaded_at, gate="arrival").report


def incremental_reload(spark: SparkSession, data_dir: str, split_date: str = "2025-04-15",
                       loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Load drops up to ``split_date``, then rescan all drops; report the second run."""
    wh = seeded_warehouse(spark, data_dir)
    staged = staged_dataset(spark, data_dir)
    early = staged.where(F.col("snapshot_date") <= F.lit(split_date).cast("date"))
    load_warehouse(early, wh, loaded_at)
    return load_warehouse(staged, wh, loaded_at).report


def load_restart(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Stop a load after the dimensions, run it again, and report the final row counts."""
    wh = seeded_warehouse(spark, data_dir)
    staged = staged_dataset(spark, data_dir)
    load_warehouse(staged, wh, loaded_at, tables=["dim_channel", "dim_category", "dim_video", "dim_time"])
    report = load_warehouse(staged, wh, loaded_at).report
    return report.select("table_name", "rows_after")


def warehouse_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered tables as the warehouse and read them back with declared schemas."""
    wh = seeded_warehouse(spark, data_dir)
    rows = [(t, wh.count(t), list(TABLES[t].primary_key)) for t in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows bigint, key_columns array<string>")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert fact candidates into the stored fact table where their key is absent; return the table."""
    b = common.batch(spark, data_dir)
    wh = Warehouse(spark, work_dir(spark, "facts"))
    wh.seed({"fact_views": b.stored["fact_views"]})
    for _ in range(2):
        stored = wh.read("fact_views")
        wh.append("fact_views", model.new_facts(b.fact_candidates, stored))
    return wh.read("fact_views")


def drop_withdrawal(spark: SparkSession, data_dir: str, country: str = "JP", from_date: str = "2025-04-01",
                    to_date: str = "2025-04-30", loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Load the archive, then withdraw a country's drops; return the facts that this changes."""
    wh, staged_path = seeded_warehouse(spark, data_dir), work_dir(spark, "staged")
    staged = stage_and_keep(common.staged(spark, data_dir), staged_path)
    load_warehouse(staged, wh, loaded_at)
    staged.unpersist()
    return withdraw_drops(spark, staged_path, wh, country, from_date, to_date)


def trending_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = loaded_tables(spark, data_dir)
    return star_view(t["fact_views"], t["dim_video"], t["dim_channel"], t["dim_category"], t["dim_time"])


def fresh_warehouse_star(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Build the whole warehouse from the raw archive into an empty warehouse; return the star view."""
    wh = seeded_warehouse(spark, None)
    load_warehouse(staged_dataset(spark, data_dir), wh, loaded_at)
    t = wh.tables()
    return star_view(t["fact_views"], t["dim_video"], t["dim_channel"], t["dim_category"],
                     t["dim_time"]).drop("video_sk")

