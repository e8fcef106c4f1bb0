"""The history of videos: which title, channel and category each had, and when.

What is stored is one row for each change: a video's new state and the drop date that brought it.  Periods
follow from the next change, so a new drop closes the open version of a video without any stored row being
written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendhouse.operators.joins import anti_join
from trendhouse.operators.materialize import materialize

STATE = ["title", "channel_title", "category_id"]
CHANGE = "video_id string, valid_from date, title string, channel_title string, category_id int"


def _in_order():
    return Window.partitionBy("video_id").orderBy("valid_from")


def create_history(spark: SparkSession, path: str) -> str:
    """An empty history at a new path."""
    spark.createDataFrame([], CHANGE).coalesce(1).write.parquet(path)
    return path


def stored_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGE).parquet(path)


def daily_states(accepted: DataFrame) -> DataFrame:
    """A video's state on each drop date: its last row of that date, never mixed from two rows."""
    last = F.max_by(F.struct(*STATE), F.struct("country_code", "source_file", "source_row"))
    return (accepted.where("video_id IS NOT NULL").groupBy("video_id", F.col("snapshot_date").alias("valid_from"))
            .agg(last.alias("state")).select("video_id", "valid_from", "state"))


def load_history(accepted: DataFrame, path: str) -> int:
    """Append the changes that these drops bring; return how many there are.

    Drop dates must come in ascending order, in one load or in many.  Each state is compared with the one
    before it, stored or new, so that loading the same drops again, also after a stop half way, adds nothing
    that is stored already.
    """
    states = daily_states(accepted)
    stored = stored_changes(accepted.sparkSession, path).select("video_id", "valid_from", F.struct(*STATE).alias("state"))
    # Of the stored history, only the videos of these drops matter.
    known = stored.join(states.select("video_id").distinct(), "video_id", "left_semi")
    new = anti_join(states, known, ["video_id", "valid_from"])
    both = new.withColumn("new", F.lit(True)).union(known.withColumn("new", F.lit(False)))
    before = F.lag("state").over(_in_order())
    changes = both.withColumn("changed", before.isNull() | ~F.col("state").eqNullSafe(before)).where("new AND changed")
    changes = materialize(changes.select("video_id", "valid_from", "state.*"), "history-changes")
    added = changes.count()
    if added:
        changes.write.mode("append").parquet(path)
    return added


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Numbered versions of each video with their periods; ``valid_to`` is null while a version holds."""
    return stored_changes(spark, path).select(
        "video_id", F.row_number().over(_in_order()).alias("version"), *STATE, "valid_from",
        F.date_sub(F.lead("valid_from").over(_in_order()), 1).alias("valid_to"))
