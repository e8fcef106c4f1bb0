"""Surrogate keys: dense integers above the stored maximum, numbered by natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.operators.materialize import materialize


def max_key(stored: DataFrame, key: str) -> int:
    """Largest stored key, 0 for an empty table."""
    value = stored.agg(F.max(key)).first()[0]
    return int(value or 0)


def number_by_key(rows: DataFrame, order_col: str, key_col: str, start: int,
                  partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = ``start`` + 1-based rank of ``order_col`` (unique values).

    The rows are range-partitioned on ``order_col`` and sorted within each
    partition; each row's partition id and position are written together with
    the row, so the sampled range bounds are fixed once.  A partition's first
    key is the sum of the sizes of the partitions before it (one small row per
    partition, broadcast), so no step puts all rows in one task.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.repartitionByRange(max(n, 1), F.col(order_col).asc_nulls_last())
              .sortWithinPartitions(order_col)
              .select("*", F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid")))
    placed = materialize(ranged, "keyed")
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return placed.join(F.broadcast(offsets), "_pid").select(
        *rows.columns, (F.lit(start) + F.col("_off") + pos + 1).cast("bigint").alias(key_col))
