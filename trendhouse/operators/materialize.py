"""Cut lineage by writing a DataFrame as a Parquet table under the checkpoint root."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from trendhouse.session import work_dir

#: Lets Spark delete the shuffle files of a query when it ends; the written copy takes their place.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written by this process, by the table that reads each of them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once to a new folder in the shared checkpoint root and read it back.

    Unlike an eager RDD checkpoint, the plan runs once, the copy is compressed
    and columnar, and later reads prune columns and push filters down.  The
    copy survives lost executors because it lives in the shared folder.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    earlier = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_CLEANUP) if earlier is None else spark.conf.set(_CLEANUP, earlier)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the copies behind tables that ``materialize`` returned, once nothing reads them any more."""
    for table in tables:
        jvm = table.sparkSession._jvm
        path = jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def persist_fresh(df: DataFrame) -> DataFrame:
    """Persist ``df`` (memory, then disk), reading its input anew.

    Spark finds persisted rows by their plan, and that of a file names just its path.  Rows that an
    earlier run of the session kept are dropped first, so that a file replaced meanwhile is read again.
    """
    df.unpersist()
    return df.persist(StorageLevel.MEMORY_AND_DISK)
