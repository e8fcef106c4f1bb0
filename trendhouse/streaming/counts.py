"""Running counts of trending records and distinct videos per trending day and country.

Records may arrive at any time after their day, and a wrong date may lie months ahead, so no date can
close an earlier one.  Each micro-batch therefore stores the distinct keys that it brings, in a folder
``batch=<id>`` of its own, which a replay overwrites.  The counts of all keys so far are exact whatever
the order of arrival, and a record delivered twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from trendhouse.functions.text import country_of_file, parse_trending_date
from trendhouse.streaming.facts import raw_stream

KEYS = "trending_date date, country_code string, record string, video_id string"


def _keys(rows: DataFrame) -> DataFrame:
    """One row for each record and each video of a day and country; the other key is null."""
    dated = rows.select(
        parse_trending_date("trending_date").alias("trending_date"), country_of_file("file_name").alias("country_code"),
        F.concat_ws("/", "file_name", "line_no").alias("record"), "video_id").where("trending_date IS NOT NULL")
    records = dated.withColumn("video_id", F.lit(None).cast("string"))
    videos = dated.where("video_id IS NOT NULL").withColumn("record", F.lit(None).cast("string"))
    return records.unionByName(videos).distinct()


def start_daily_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_batch: int = 200, available_now: bool = True) -> StreamingQuery:
    """Start storing the keys of raw records that land in ``source``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _keys(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = (raw_stream(spark, source, files_per_batch).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current counts: one row per trending day and country."""
    try:
        keys = spark.read.schema(KEYS).parquet(sink)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        keys = spark.createDataFrame([], KEYS)
    distinct = keys.select("trending_date", "country_code", "record", "video_id").distinct()
    return distinct.groupBy("trending_date", "country_code").agg(
        F.count("record").alias("records"), F.count("video_id").alias("videos"))
