"""Continuous staging of CSV drops as they land in a watched folder.

The ``binaryFile`` stream source lists new ``*.csv`` files, remembers every
file it has handed out in its checkpoint, and gives each file to exactly one
micro-batch.  Each micro-batch runs the same header binding and staging
 as the batch extract and writes its staged rows into its own folder
``batch=<id>`` of the staged dataset (partitioned below that by drop date and
country).  A micro-batch replayed after a failure overwrites its own folder,
so every file's rows are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from trendhouse.operators.materialize import discard, materialize
from trendhouse.plans.staging import require_category_lists, stage_rows
from trendhouse.schemas import STAGED_STORED
from trendhouse.sources.landing import as_raw_rows, inspect_files, lines_of, read_records
from trendhouse.sources.staged import write_snapshot
from trendhouse.streaming.facts import MAX_FILE_AGE

# Columns of the binaryFile source.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


def start_extract(spark: SparkSession, landing: str, lists: DataFrame, staged_path: str,
                  checkpoint: str, files_per_batch: int = 50,
                  available_now: bool = False) -> StreamingQuery:
    """Start staging files landing in ``landing`` into ``staged_path``."""
    lists = materialize(lists, "category-lists")
    stream = (spark.readStream.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", "*.csv")
              .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE)
              .load(landing))

    def stage_batch(files: DataFrame, batch_id: int) -> None:
        # Names of the files of this batch; what is in them is read in tasks.
        paths = [row.path for row in files.select("path").collect()]
        # Kept, as each use would read the files to their ends again.
        inspected = materialize(inspect_files(lines_of(spark).text(paths)), "landed-files")
        raw = as_raw_rows(read_records(spark, inspected))
        require_category_lists(raw, lists, inspected.select(F.col("source_file").alias("file_name")))
        write_snapshot(stage_rows(raw, lists), f"{staged_path}/batch={batch_id}", mode="overwrite")
        discard(inspected)

    writer = (stream.writeStream.foreachBatch(stage_batch)
              .option("checkpointLocation", f"{checkpoint}/source"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_streamed_snapshot(spark: SparkSession, staged_path: str) -> DataFrame:
    """The staged rows written so far by the extract stream."""
    schema = T.StructType(STAGED_STORED.fields + [T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(staged_path).drop("batch")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], STAGED_STORED)

