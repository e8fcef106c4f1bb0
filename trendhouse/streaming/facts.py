"""Continuous fact load: daily views appended as raw records arrive.

Raw records arrive as whole files.  Each micro-batch stages its files,
drops files that fail conversion, keeps complete rows of known videos,
takes the first row per fact key in arrival order (landing time, file,
line) and appends the keys that neither the stored fact table nor an
earlier micro-batch holds.  Output goes to ``batch=<id>`` folders: a replay
overwrites its own folder and only looks at earlier batches, so a restart
from the checkpoint neither loses nor doubles a fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from trendhouse.operators.dedup import first_per_key
from trendhouse.operators.joins import anti_join
from trendhouse.operators.materialize import materialize, persist_fresh
from trendhouse.plans import model
from trendhouse.plans.quality import accepted_rows, file_quarantine
from trendhouse.plans.staging import stage_rows
from trendhouse.schemas import BAD_FIELDS, FACT_VIEWS, RAW_ROWS

# The source passes over files that are older than the newest one by more than this.
MAX_FILE_AGE = "3650d"
ARRIVAL_ORDER = ["file_modified", "source_file", "source_row"]
SINK_SCHEMA = T.StructType(FACT_VIEWS.fields + [T.StructField("batch", T.LongType())])


def raw_stream(spark: SparkSession, folder: str, files_per_batch: int = 200) -> DataFrame:
    """Raw records from Parquet files landing in ``folder``, oldest files first, however late."""
    return (spark.readStream.schema(RAW_ROWS).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", MAX_FILE_AGE).parquet(folder))


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    try:
        return spark.read.schema(SINK_SCHEMA).parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], SINK_SCHEMA)


def unseen(first: DataFrame, seen: DataFrame) -> DataFrame:
    """Facts whose key is not among ``seen``.

    Known keys grow with the warehouse.  Sending them to all tasks in every micro-batch would pass them
    through the driver each time, so they are shuffled.
    """
    return anti_join(first, seen.hint("merge"), model.FACT_KEY)


def start_fact_load(spark: SparkSession, source: str, lists: DataFrame, videos: DataFrame,
                    stored_facts: DataFrame, sink: str, checkpoint: str,
                    files_per_batch: int = 200, available_now: bool = True) -> StreamingQuery:
    """Start appending new facts from raw files landing in ``source`` into ``sink``.

    ``videos`` (video_id, video_sk) is the fixed video dimension and
    ``stored_facts`` the fact table whose keys are never written again.
    """
    lists = materialize(lists, "category-lists")
    # Shuffled like the known keys, see ``unseen``.
    lookup = materialize(model.video_lookup(videos), "video-lookup").hint("merge")
    stored_keys = materialize(stored_facts.select(*model.FACT_KEY), "stored-keys")

    def load_batch(raw: DataFrame, batch_id: int) -> None:
        # Kept while the batch lasts, as both the check of the files and the load read it.
        staged = persist_fresh(stage_rows(raw, lists, keep=("file_modified",)).select(
            *ARRIVAL_ORDER, "country_code", "video_id", "trending_date", *model.MEASURES, BAD_FIELDS))
        accepted = accepted_rows(staged, file_quarantine(staged))
        complete = model.complete_rows(accepted, lookup)
        first = materialize(first_per_key(complete, model.FACT_KEY, ARRIVAL_ORDER,
                                          model.MEASURES + ["country_code"]), "stream-candidates")
        staged.unpersist()
        earlier = read_sink(spark, sink).where(F.col("batch") < batch_id).select(*model.FACT_KEY)
        low, high = first.agg(F.min("trending_date"), F.max("trending_date")).first()
        seen = stored_keys.unionByName(earlier)
        if low is not None:
            seen = seen.where(F.col("trending_date").between(low, high))
        model.conform("fact_views", unseen(first, seen)).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = (raw_stream(spark, source, files_per_batch).writeStream.foreachBatch(load_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def streamed_facts(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, sink).drop("batch")
