"""Raw trending records: one row per CSV record, every field still text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.functions.text import country_of_file, snapshot_date_of_file
from trendhouse.schemas import RAW_ROWS


def read_raw_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of raw records (``file_name``, ``line_no``, fields)."""
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in RAW_ROWS.fields])


def with_file_tags(rows: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Add the drop date and the country written in each record's file name."""
    return rows.withColumns({
        "snapshot_date": snapshot_date_of_file(file_col),
        "country_code": country_of_file(file_col),
    })


def empty_raw_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RAW_ROWS)

