"""The staged snapshot dataset: Parquet partitioned by drop date and country."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from trendhouse.operators.joins import bounded_broadcast
from trendhouse.operators.materialize import materialize, persist_fresh
from trendhouse.schemas import BAD_FIELDS, STAGED, STAGED_STORED

PARTITION_COLUMNS = ["snapshot_date", "country_code"]


def salted(rows: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """Hash-partition ``rows`` on ``keys`` into ``tasks`` tasks, splitting hot key groups.

    Rows per key group are counted first (one small row per group, broadcast).
    A group larger than an even share of ``tasks`` gets that many salt
    buckets, taken from a hash of the row's source file and line, so a group
    holding a third of all rows is written by many tasks, not one.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = sizes.agg(F.sum("_rows")).first()[0]
    if not total:
        return rows
    buckets = sizes.select(*[F.col(k).alias(f"_b_{k}") for k in keys],
                           F.greatest(F.lit(1), F.ceil(F.col("_rows") * tasks / F.lit(total)))
                           .cast("int").alias("_buckets"))
    match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys])
    tagged = rows.join(bounded_broadcast(buckets), match).drop(*[f"_b_{k}" for k in keys])
    salt = F.pmod(F.xxhash64("source_file", "source_row"), F.col("_buckets"))
    return tagged.withColumn("_salt", salt).repartition(tasks, *keys, "_salt").drop("_buckets", "_salt")


def write_snapshot(staged: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write staged rows partitioned by drop date and country.

    Overwrite is dynamic: only the partitions present in ``staged`` are
    replaced, other dates and countries stay.  Hot date-and-country groups are
    salted over several tasks (see ``salted``), and every task writes in
    parallel.
    """
    spark = staged.sparkSession
    rows = staged.select(*[F.col(f.name).cast(f.dataType) for f in STAGED_STORED.fields
                           if f.name in staged.columns])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owned = not staged.is_cached
    if owned:
        rows = persist_fresh(rows)
    (salted(rows, PARTITION_COLUMNS, tasks).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))
    if owned:
        rows.unpersist()


def add_to_snapshot(staged: DataFrame, path: str) -> None:
    """Write staged rows next to what other files of the same drop date and country brought.

    A file that was staged before is replaced.
    """
    spark = staged.sparkSession
    try:
        stored = read_snapshot(spark, path)
    except AnalysisException:  # the first drop
        return write_snapshot(staged, path)
    others = (stored.join(staged.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_semi")
              .join(staged.select("source_file").distinct(), "source_file", "left_anti"))
    # Stored elsewhere first, as their partitions are written again.
    write_snapshot(staged.unionByName(materialize(others.select(staged.columns), "same-day")), path)


def stage_and_keep(staged: DataFrame, path: str) -> DataFrame:
    """Write staged rows as a snapshot and keep them persisted for the jobs that follow.

    Later steps of the same run use the persisted rows instead of listing and
    reading every partition file back; separate runs read the dataset.
    """
    kept = persist_fresh(staged)
    write_snapshot(kept, path)
    return kept


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the staged dataset with its fixed schema; partitions give date and country."""
    return spark.read.schema(STAGED_STORED).parquet(path)


def select_snapshot(staged: DataFrame, run_date) -> DataFrame:
    """Rows of one drop date; on a partitioned dataset only its folders are read."""
    return staged.where(F.col("snapshot_date") == F.lit(run_date).cast("date"))


def empty_partitions(staged: DataFrame) -> None:
    """Take all rows out of the partitions that ``staged`` reads whole; their folders stay.

    ``staged`` is the dataset under filters on drop date and country only.
    """
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    nothing = staged.limit(0).drop(*PARTITION_COLUMNS).coalesce(1)
    # One folder for each drop date and country.
    for row in staged.select(folder.alias("folder")).distinct().collect():
        nothing.write.mode("overwrite").parquet(row.folder)


def _footer_schemas(batches):
    """Read the schema in each Parquet file's footer (runs inside tasks)."""
    import pandas as pd
    import pyarrow.parquet as pq

    from trendhouse.sources.files import arrow_filesystem
    for pdf in batches:
        schemas = []
        for path in pdf["path"]:
            fs, rel = arrow_filesystem(path)
            schema = pq.read_schema(rel, filesystem=fs)
            schemas.append(";".join(f"{f.name}:{f.type}" for f in schema))
        yield pd.DataFrame({"path": pdf["path"], "schema": schemas})


def read_drifted(spark: SparkSession, path: str) -> DataFrame:
    """Read staged Parquet files whose numeric columns drifted between files.

    Footers are read in parallel to find each file's own schema; the files of
    each distinct schema are read together and cast by column name to the
    staged types, and the groups are unioned.  A double with a zero fraction
    becomes that integer; a fraction or an out-of-range value gives null.
    Folder names such as ``snapshot_date=...`` still supply partition columns.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", True).load(path).select("path"))
    schemas = files.mapInPandas(_footer_schemas, "path string, schema string")
    groups = schemas.groupBy("schema").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    parts = []
    for group in groups:
        df = spark.read.option("basePath", path).parquet(*group.paths)
        bad = (F.col(BAD_FIELDS) if BAD_FIELDS in df.columns
               else F.lit(None).cast(T.ArrayType(T.StringType())))
        parts.append(df.select(*[_conform(df.schema, f) for f in STAGED.fields], bad.alias(BAD_FIELDS)))
    if not parts:
        return spark.createDataFrame([], STAGED_STORED)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _conform(schema: T.StructType, field: T.StructField):
    if field.name not in schema.fieldNames():
        return F.lit(None).cast(field.dataType).alias(field.name)
    source = schema[field.name].dataType
    c = F.col(field.name)
    if isinstance(field.dataType, (T.IntegerType, T.LongType)) and isinstance(
            source, (T.DoubleType, T.FloatType, T.DecimalType)):
        whole = F.when(c == F.floor(c), F.floor(c))
        return whole.try_cast(field.dataType).alias(field.name)
    return c.try_cast(field.dataType).alias(field.name)
