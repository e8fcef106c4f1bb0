"""Data quality: file quarantine, key and foreign-key checks, conversion counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendhouse.functions.text import is_missing
from trendhouse.operators.joins import bounded_broadcast
from trendhouse.schemas import BAD_FIELDS


def file_quarantine(staged: DataFrame) -> DataFrame:
    """Files rejected as a whole: some row has present text that does not convert.

    One row per rejected file with the number of bad rows (repeats counted)
    and a reason naming each failing field with its row count.
    """
    bad = staged.where(F.size(BAD_FIELDS) > 0).select("source_file", BAD_FIELDS)
    per_field = (bad.select("source_file", F.explode(BAD_FIELDS).alias("field"))
                 .groupBy("source_file", "field").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("source_file").agg(F.sort_array(F.collect_list(F.concat(
                     F.lit("unconvertible "), F.col("field"), F.lit(" in "),
                     F.col("n").cast("string"), F.lit(" rows")))).alias("parts")))
    counts = bad.groupBy("source_file").agg(F.count(F.lit(1)).alias("bad_rows"))
    return counts.join(per_field, "source_file").select(
        "source_file", "bad_rows", F.array_join("parts", "; ").alias("reason"))


def accepted_rows(staged: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Staged rows of files that are not quarantined.

    The quarantine list holds one row per rejected file.  It is sent to all tasks
    if it is short enough, so that the staged rows, which are wide, are not shuffled.
    """
    return staged.join(bounded_broadcast(quarantine.select("source_file")), "source_file", "left_anti")


def duplicate_keys(table: DataFrame, key: list[str]) -> DataFrame:
    """Key values (all parts non-null) held by more than one row, with their row counts."""
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return (table.where(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def null_key_rows(table: DataFrame, key: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows with a non-null foreign key missing from the parent."""
    return (child.where(F.col(fk).isNotNull())
            .join(parent.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti"))


def missing_value_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: nulls as stored and values missing after the token rule."""
    aggs = []
    for c in columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__before"),
                 F.count_if(is_missing(c)).alias(f"{c}__after")]
    wide = rows.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__before").alias("nulls_before"),
                 F.col(f"{c}__after").alias("nulls_after")) for c in columns]))
    return wide.select(stacked.alias("s")).select("s.*")

