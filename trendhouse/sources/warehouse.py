"""The warehouse store: five Parquet tables under one root folder.

Loads are append-only.  New rows are written with ``mode('append')``, so a
load never rewrites stored files and stored rows never change.  One writer at
a time is assumed; parents are written before children and re-read after
writing, so rerunning an interrupted load completes it.

Facts are stored by month, each with the record it was taken from.  So a load
reads only the months of its own dates, and a repair finds the facts of a
faulty drop and writes only their months again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from trendhouse.operators.materialize import materialize
from trendhouse.schemas import FACT_VIEWS, LOAD_LOGS, LOAD_ORDER, TABLES

FACTS = "fact_views"
#: The record that a fact was taken from; null where that is not known.
ORIGIN = [T.StructField("source_file", T.StringType()), T.StructField("source_row", T.LongType())]
#: Facts as stored: partitioned by the first day of their month.
STORED_FACTS = T.StructType([*FACT_VIEWS.fields, *ORIGIN, T.StructField("month", T.DateType())])


def stored_schema(table: str) -> T.StructType:
    return STORED_FACTS if table == FACTS else TABLES[table].schema


def as_stored(table: str, rows: DataFrame) -> DataFrame:
    """Rows in the columns and types of the stored table; what they lack is null."""
    if table == FACTS:
        rows = rows.withColumn("month", F.trunc("trending_date", "month"))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in stored_schema(table).fields])


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.schema(stored_schema(table)).parquet(self.path(table))
            return True
        except AnalysisException:
            return False

    def create(self) -> "Warehouse":
        """Create every missing table empty; existing tables are left as they are."""
        for table in LOAD_ORDER:
            if not self.exists(table):
                self._write_empty(table)
        return self

    def reset(self) -> "Warehouse":
        """Discard all stored rows and start every table empty (explicit request only)."""
        for table in LOAD_ORDER:
            self._write_empty(table)
        return self

    def _write_empty(self, table: str) -> None:
        self._write(table, self.spark.createDataFrame([], stored_schema(table)).coalesce(1), "overwrite")

    def _write(self, table: str, rows: DataFrame, mode: str) -> None:
        """Write rows that have the stored columns."""
        if table == FACTS:
            rows.hint("rebalance", "month").write.mode(mode).partitionBy("month").parquet(self.path(table))
        else:
            rows.write.mode(mode).parquet(self.path(table))

    def seed(self, tables: dict[str, DataFrame]) -> "Warehouse":
        """Write given rows as the stored tables, replacing what was there."""
        for table in LOAD_ORDER:
            rows = tables.get(table)
            if rows is None:
                self._write_empty(table)
            else:
                self._write(table, as_stored(table, rows), "overwrite")
        return self

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema (files are listed now)."""
        return self.spark.read.schema(stored_schema(table)).parquet(self.path(table)).select(*TABLES[table].columns)

    def facts(self, first=None, last=None) -> DataFrame:
        """Stored facts with their ``source_file``, ``source_row`` and ``month``.

        With dates given, only facts from ``first`` to ``last`` are returned and only their months read.
        """
        facts = self.spark.read.schema(STORED_FACTS).parquet(self.path(FACTS))
        for date, after in ((first, True), (last, False)):
            if date is not None:
                day, month = F.lit(date).cast("date"), F.trunc(F.lit(date).cast("date"), "month")
                facts = facts.where((F.col("month") >= month) & (F.col("trending_date") >= day) if after else
                                    (F.col("month") <= month) & (F.col("trending_date") <= day))
        return facts

    def replace_months(self, facts: DataFrame, months: list) -> None:
        """Write all facts of some months again; other months stay as they are.

        ``facts`` may be read from the stored table, so they are stored elsewhere first.  If the job stops
        half way, running it again completes it.
        """
        facts = materialize(as_stored(FACTS, facts), "repaired-facts")
        (facts.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self.path(FACTS)))
        filled = {row.month for row in facts.select("month").distinct().collect()}
        # A month without rows is not among the partitions written above.
        for month in set(months) - filled:
            facts.limit(0).drop("month").coalesce(1).write.mode("overwrite").parquet(f"{self.path(FACTS)}/month={month}")

    def count(self, table: str) -> int:
        return self.read(table).count()

    def append(self, table: str, rows: DataFrame) -> int:
        """Append rows (already free of stored keys); return how many were written.

        The rows are computed once (persisted), counted, and written only when
        there are any, so an empty load writes nothing.
        """
        conformed = as_stored(table, rows).persist(StorageLevel.MEMORY_AND_DISK)
        added = conformed.count()
        if added:
            self._write(table, conformed, "append")
        conformed.unpersist()
        return added

    def log(self, name: str, rows: DataFrame) -> None:
        """Note down what a load found in each file; the notes of a load that is repeated are kept once."""
        rows = rows.select(self.read_log(name).columns)
        rows.join(self.read_log(name), ["loaded_at", "source_file"], "left_anti").write.mode("append").parquet(self.path(name))

    def read_log(self, name: str) -> DataFrame:
        """Notes of all loads, ``rejected_files`` or ``loaded_files``."""
        try:
            return self.spark.read.schema(LOAD_LOGS[name]).parquet(self.path(name))
        except AnalysisException:  # no load yet
            return self.spark.createDataFrame([], LOAD_LOGS[name])

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in LOAD_ORDER}
