"""Take back drops that turned out to be faulty after they were loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.functions.text import country_of_file, snapshot_date_of_file
from trendhouse.operators.materialize import materialize
from trendhouse.plans import model
from trendhouse.plans.quality import accepted_rows, file_quarantine
from trendhouse.sources.staged import empty_partitions, read_snapshot
from trendhouse.sources.warehouse import Warehouse

Date = str | dt.date


def repaired_facts(taken: DataFrame, remaining: DataFrame, videos: DataFrame) -> DataFrame:
    """For each fact in ``taken``, the first of the remaining staged rows for its video and day, if any.

    Adds the new measures, country and source as ``new``, which is null when no row remains.
    """
    accepted = accepted_rows(remaining, file_quarantine(remaining))
    complete = model.complete_rows(accepted, videos).join(taken.select(*model.FACT_KEY), model.FACT_KEY, "left_semi")
    first = model.fact_candidates(complete)
    values = [c for c in first.columns if c not in model.FACT_KEY]
    return taken.join(first.select(*model.FACT_KEY, F.struct(*values).alias("new")), model.FACT_KEY, "left")


def withdraw_drops(spark: SparkSession, staged_path: str, wh: Warehouse, country: str,
                   first_date: Date, last_date: Date) -> DataFrame:
    """Withdraw the drops of a country from ``first_date`` to ``last_date``, both included.

    Facts taken from them are replaced by the next record for the same video and day, or removed if there
    is none.  Only the months of these facts are written again.  Dimensions stay as they are.  Then the rows
    leave the staged dataset, so that no later load brings them back.  In this order a run that stops half
    way can be repeated, and a run after a complete one finds nothing to do.

    Returns one row per fact changed: ``action`` (``replaced`` or ``removed``), ``old_views``, ``new_views``
    and ``new_country``.
    """
    def withdrawn(date: Column, code: Column) -> Column:
        return (code == country) & date.between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))

    in_drop = withdrawn(F.col("snapshot_date"), F.col("country_code"))
    staged = read_snapshot(spark, staged_path)
    facts = wh.facts()
    taken = facts.where(withdrawn(snapshot_date_of_file("source_file"), country_of_file("source_file")))
    changes = materialize(repaired_facts(taken, staged.where(~in_drop), wh.read("dim_video")), "withdrawn-facts")

    months = [row.month for row in changes.select("month").distinct().collect()]
    if months:
        others = facts.where(F.col("month").isin(months)).join(changes.select(*model.FACT_KEY), model.FACT_KEY, "left_anti")
        wh.replace_months(others.unionByName(changes.where("new IS NOT NULL").select(*model.FACT_KEY, "month", "new.*")), months)
    empty_partitions(staged.where(in_drop))
    return changes.select(*model.FACT_KEY, F.when(F.col("new").isNull(), "removed").otherwise("replaced").alias("action"),
                          F.col("views").alias("old_views"), F.col("new.views").alias("new_views"),
                          F.col("new.country_code").alias("new_country"))
