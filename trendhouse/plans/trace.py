"""What became of each record on its way from a drop to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.functions.text import parse_trending_date
from trendhouse.operators.dedup import first_per_key
from trendhouse.plans.model import FACT_KEY, video_lookup
from trendhouse.schemas import SOURCE_ORDER

RECORD = ["source_file", "source_row"]


def trace_records(staged: DataFrame, quarantine: DataFrame, videos: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """One row per staged record with the first reason that kept it from becoming a fact.

    ``outcome`` is ``rejected_file``, ``unknown_video``, ``no_date``, ``no_views``, ``stored`` (an earlier load
    has that video and day), ``superseded`` (another record of this load came first; ``winner_file`` and
    ``winner_row`` name it) or ``loaded``.  ``videos`` is the dimension as loaded and ``stored_facts`` the
    fact table before the load.  A record delivered more than once counts once.
    """
    rows = staged.select(*SOURCE_ORDER, "video_id", parse_trending_date("trending_date").alias("trending_date"),
                         F.col("views").isNotNull().alias("has_views")).dropDuplicates(RECORD)
    rows = (rows.join(quarantine.select("source_file", F.lit(True).alias("rejected")), "source_file", "left")
            .join(video_lookup(videos), "video_id", "left")
            .join(stored_facts.select(*FACT_KEY, F.lit(True).alias("stored")), FACT_KEY, "left"))
    reason = (F.when(F.col("rejected"), "rejected_file").when(F.col("video_sk").isNull(), "unknown_video")
              .when(F.col("trending_date").isNull(), "no_date").when(~F.col("has_views"), "no_views")
              .when(F.col("stored"), "stored"))
    rows = rows.withColumn("reason", reason)
    # Only the first record of each video and day is kept before rows meet in one place.
    winners = first_per_key(rows.where("reason IS NULL"), FACT_KEY, SOURCE_ORDER, RECORD).select(
        *FACT_KEY, F.struct(*RECORD).alias("winner"))
    traced = rows.join(winners, FACT_KEY, "left")
    outcome = F.coalesce("reason", F.when(F.col("winner") == F.struct(*RECORD), "loaded").otherwise("superseded"))
    superseded = outcome == "superseded"
    return traced.select(*RECORD, "video_id", outcome.alias("outcome"),
                         F.when(superseded, F.col("winner.source_file")).alias("winner_file"),
                         F.when(superseded, F.col("winner.source_row")).alias("winner_row"))
