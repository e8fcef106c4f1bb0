"""Warehouse loads: in-memory batches and the append-only load job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.functions.text import parse_trending_date
from trendhouse.operators.materialize import materialize, persist_fresh
from trendhouse.operators.keys import max_key
from trendhouse.plans import model
from trendhouse.plans.quality import accepted_rows, file_quarantine, null_key_rows, orphans
from trendhouse.plans.reports import load_funnel
from trendhouse.schemas import LOAD_ORDER, REPORT, TABLES
from trendhouse.sources.warehouse import Warehouse

DIMENSIONS = ["dim_channel", "dim_category", "dim_video", "dim_time"]


class LoadBatch:
    """What one load of staged rows adds to a stored warehouse, computed without writing.

    ``stored`` maps table names to the stored rows.  Each ``new_*`` property
    is the set of rows the load appends; ``loaded(table)`` is stored plus new.
    The staged rows are persisted (memory, spilling to disk) since every
    table reads them; the lineage behind them is one scan and a staging
    projection, so a lost executor's share is recomputed cheaply.  Call
    ``release()`` when done with the batch.
    """

    def __init__(self, staged: DataFrame, stored: dict[str, DataFrame],
                 loaded_at: dt.datetime = model.DEFAULT_LOADED_AT, gate: str = "batch",
                 fact_key: list[str] | None = None, copy_staged: bool = True):
        self.staged = persist_fresh(staged) if copy_staged else staged
        self.stored = {t: model.conform(t, stored[t]) for t in LOAD_ORDER}
        self.loaded_at = loaded_at
        self.gate = gate
        self.fact_key = fact_key or model.FACT_KEY

    def release(self) -> None:
        self.staged.unpersist()
        if "quarantine" in self.__dict__:
            self.quarantine.unpersist()

    @cached_property
    def quarantine(self) -> DataFrame:
        return persist_fresh(file_quarantine(self.staged))

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_rows(self.staged, self.quarantine)

    @cached_property
    def new_channels(self) -> DataFrame:
        return model.new_channels(self.accepted, self.stored["dim_channel"], self.loaded_at)

    @cached_property
    def new_categories(self) -> DataFrame:
        return model.new_categories(self.accepted, self.stored["dim_category"])

    @cached_property
    def passing(self) -> DataFrame:
        if self.gate == "arrival":
            return model.gate_arrival(self.accepted, self.stored["dim_category"])
        return model.gate_batch(self.accepted, self.loaded("dim_category"))

    @cached_property
    def new_videos(self) -> DataFrame:
        return model.new_videos(self.passing, self.stored["dim_video"], self.loaded("dim_channel"), self.new_video_keys)

    @cached_property
    def new_video_keys(self) -> DataFrame:
        return model.new_video_keys(self.passing, self.stored["dim_video"])

    @cached_property
    def video_keys(self) -> DataFrame:
        """Ids and keys of all videos, stored and new; their attributes needn't be built for it."""
        return model.video_lookup(self.stored["dim_video"]).unionByName(self.new_video_keys)

    @cached_property
    def new_dates(self) -> DataFrame:
        return model.new_dates(self.accepted, self.stored["dim_time"])

    @cached_property
    def complete(self) -> DataFrame:
        return model.complete_rows(self.accepted, self.video_keys)

    @cached_property
    def fact_candidates(self) -> DataFrame:
        return model.fact_candidates(self.complete, self.fact_key)

    @cached_property
    def new_facts(self) -> DataFrame:
        return model.conform("fact_views", model.new_facts(
            self.fact_candidates, self.stored["fact_views"], self.fact_key))

    def new(self, table: str) -> DataFrame:
        attribute = {"dim_channel": "new_channels", "dim_category": "new_categories",
                     "dim_video": "new_videos", "dim_time": "new_dates", "fact_views": "new_facts"}
        return model.conform(table, getattr(self, attribute[table]))

    def loaded(self, table: str) -> DataFrame:
        return self.stored[table].unionByName(self.new(table))


def report_frame(spark: SparkSession, rows: list[tuple[str, int, int]]) -> DataFrame:
    return spark.createDataFrame([(t, b, a, b + a) for t, b, a in rows], REPORT)


@dataclass
class LoadResult:
    """Rows per table before and after, and what the load noted down of its files."""

    report: DataFrame
    rejected: DataFrame
    files: DataFrame


def load_dimensions(staged: DataFrame, wh: Warehouse, loaded_at: dt.datetime = model.DEFAULT_LOADED_AT,
                    gate: str = "batch", accepted: DataFrame | None = None,
                    quarantine: DataFrame | None = None) -> tuple[list[tuple[str, int, int]], DataFrame, DataFrame]:
    """Append new channels, categories, videos and dates; parents first, each re-read after writing."""
    if accepted is None:
        quarantine = materialize(file_quarantine(staged), "rejected-files")
        accepted = accepted_rows(staged, quarantine)
    counts = []
    before_categories = wh.read("dim_category")

    before = wh.count("dim_channel")
    added = wh.append("dim_channel", model.new_channels(accepted, wh.read("dim_channel"), loaded_at))
    counts.append(("dim_channel", before, added))

    before = wh.count("dim_category")
    added = wh.append("dim_category", model.new_categories(accepted, wh.read("dim_category")))
    counts.append(("dim_category", before, added))

    if gate == "arrival":
        passing = model.gate_arrival(accepted, before_categories)
    else:
        passing = model.gate_batch(accepted, wh.read("dim_category"))
    before = wh.count("dim_video")
    added = wh.append("dim_video", model.new_videos(passing, wh.read("dim_video"), wh.read("dim_channel")))
    counts.append(("dim_video", before, added))

    before = wh.count("dim_time")
    added = wh.append("dim_time", model.new_dates(accepted, wh.read("dim_time")))
    counts.append(("dim_time", before, added))
    return counts, accepted, quarantine


def load_facts(accepted: DataFrame, wh: Warehouse,
               fact_key: list[str] | None = None) -> tuple[tuple[str, int, int], DataFrame]:
    """Append new daily facts after checking their dimension links.

    Files with a complete row whose date is missing from the date dimension
    add no facts and are returned.  The anti join against stored facts only
    reads the months of the batch's dates.
    """
    fact_key = fact_key or model.FACT_KEY
    complete = model.complete_rows(accepted, wh.read("dim_video"))
    dates = wh.read("dim_time").select("trending_date")
    fk_rejected = materialize(complete.join(dates, "trending_date", "left_anti")
                              .groupBy("source_file").agg(F.count(F.lit(1)).alias("orphan_rows")),
                              "fk-rejected")
    complete = complete.join(fk_rejected.select("source_file"), "source_file", "left_anti")
    candidates = persist_fresh(model.fact_candidates(complete, fact_key))
    stored = wh.facts(*candidates.agg(F.min("trending_date"), F.max("trending_date")).first())
    new = model.new_facts(candidates, stored, fact_key)
    before = wh.count("fact_views")
    added = wh.append("fact_views", new)
    candidates.unpersist()
    return ("fact_views", before, added), fk_rejected


class BrokenKeys(RuntimeError):
    """A stored table has rows that share or lack a key, or that refer to rows that don't exist."""


def check_keys(wh: Warehouse, last_video: int = 0, first: dt.date | None = None, last: dt.date | None = None,
               fact_key: list[str] | None = None) -> None:
    """Raise :class:`BrokenKeys` unless keys are unique and all links of loaded rows resolve.

    Loaded are videos with keys above ``last_video`` and facts of a known source; rows that a warehouse was
    seeded with may have had broken links before.  Of the facts, only the months from ``first`` to ``last``
    are read.
    """
    tables = {t: wh.read(t) for t in DIMENSIONS} | {"fact_views": wh.facts(first, last)}
    loaded = tables | {"dim_video": tables["dim_video"].where(F.col("video_sk") > last_video),
                       "fact_views": tables["fact_views"].where("source_file IS NOT NULL")}
    problems = []
    for name, rows in tables.items():
        key = fact_key if fact_key and name == "fact_views" else list(TABLES[name].primary_key)
        shared = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
        problems.append((f"{name}: missing or repeated key", shared.where((F.col("copies") > 1) | null_key_rows(rows, key))))
        for column, (parent, parent_key) in TABLES[name].foreign_keys.items():
            problems.append((f"{name}.{column}: not in {parent}", orphans(loaded[name], column, tables[parent], parent_key)))
    found = reduce(DataFrame.union, [rows.select(F.lit(text)).limit(1) for text, rows in problems]).collect()
    if found:
        raise BrokenKeys("; ".join(sorted(row[0] for row in found)))


def load_warehouse(staged: DataFrame, wh: Warehouse, loaded_at: dt.datetime = model.DEFAULT_LOADED_AT,
                   gate: str = "batch", fact_key: list[str] | None = None,
                   tables: list[str] | None = None) -> LoadResult:
    """Load staged rows into the warehouse: dimensions, then facts.

    Files with unconvertible values are quarantined and add nothing.  Every
    write is an insert of absent keys only; a rerun adds nothing, and a rerun
    after an interruption completes the load.  The warehouse notes down the
    rejected files with the reason and how the rows of the others fared.  At
    the end, keys and links are checked in all that the load may have changed.
    """
    tables = tables or LOAD_ORDER
    wh.create()
    last_video = max_key(wh.read("dim_video"), "video_sk")
    counts, accepted, quarantine = load_dimensions(staged, wh, loaded_at, gate)
    fk_rejected = None
    rejected = quarantine.select("source_file", "bad_rows", "reason")
    if "fact_views" in tables:
        fact_counts, fk_rejected = load_facts(accepted, wh, fact_key)
        counts.append(fact_counts)
        rejected = rejected.union(fk_rejected.select("source_file", "orphan_rows", F.lit("dates missing from the date dimension")))
    when = F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at")
    wh.log("rejected_files", rejected.select(when, "*"))
    wh.log("loaded_files", load_funnel(accepted, wh.read("dim_video")).select(when, "*"))
    day = parse_trending_date("trending_date")
    check_keys(wh, last_video, *accepted.agg(F.min(day), F.max(day)).first(), fact_key)
    spark = staged.sparkSession
    report = report_frame(spark, [c for c in counts if c[0] in tables])
    return LoadResult(report, wh.read_log("rejected_files").where(F.col("loaded_at") == F.lit(loaded_at).cast("timestamp_ntz")),
                      wh.read_log("loaded_files").where(F.col("loaded_at") == F.lit(loaded_at).cast("timestamp_ntz")))


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {t: spark.createDataFrame([], TABLES[t].schema) for t in LOAD_ORDER}
