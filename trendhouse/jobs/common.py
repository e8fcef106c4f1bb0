"""Shared inputs of the jobs: the delivered tables of one data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trendhouse.plans.load import LoadBatch
from trendhouse.plans.model import DEFAULT_LOADED_AT, conform
from trendhouse.plans.staging import require_category_lists, stage_rows
from trendhouse.schemas import LOAD_ORDER, STORED_NAMES
from trendhouse.sources.raw import read_raw_rows


def fresh_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of a delivered table, read anew even if an earlier job of the session keeps rows of it.

    Spark finds persisted rows by the path behind them, so that a replaced file would go unnoticed.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    spark.catalog.refreshByPath(path)
    return path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(fresh_path(spark, data_dir, name))


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_rows(spark, fresh_path(spark, data_dir, "trending_rows"))


def category_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "category_lists")


def staged(spark: SparkSession, data_dir: str, check_lists: bool = True) -> DataFrame:
    """Staged rows (with ``bad_fields``) of the raw archive, computed in the plan."""
    raw, lists = raw_rows(spark, data_dir), category_lists(spark, data_dir)
    if check_lists:
        require_category_lists(raw, lists)
    return stage_rows(raw, lists)


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The earlier warehouse state, under the warehouse's table names."""
    return {t: conform(t, table(spark, data_dir, STORED_NAMES[t])) for t in LOAD_ORDER}


def batch(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = DEFAULT_LOADED_AT,
          gate: str = "batch", fact_key: list[str] | None = None) -> LoadBatch:
    """The in-memory load of the raw archive onto the stored warehouse."""
    return LoadBatch(staged(spark, data_dir), stored_tables(spark, data_dir), loaded_at, gate, fact_key)
