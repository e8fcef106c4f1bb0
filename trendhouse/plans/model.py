"""Rows that a load adds to each warehouse table, computed from accepted staged rows.

Every builder takes the stored table(s) it depends on as DataFrames, so the
same code computes a load in memory (stored + new rows) and drives the
append-only load job, which re-reads each parent after writing it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.functions.text import iso_to_utc, parse_trending_date, weekday_name
from trendhouse.operators.dedup import first_per_key
from trendhouse.operators.joins import anti_join, bounded_broadcast
from trendhouse.operators.keys import max_key, number_by_key
from trendhouse.schemas import SOURCE_ORDER, TABLES

FACT_KEY = ["video_sk", "trending_date"]
FACT_KEY_WITH_COUNTRY = ["video_sk", "trending_date", "country_code"]
MEASURES = ["views", "likes", "dislikes", "comment_count"]
VIDEO_ATTRIBUTES = ["title", "publish_time", "tags", "thumbnail_link", "description",
                    "comments_disabled", "ratings_disabled", "video_error_or_removed",
                    "channel_title", "category_id"]
FILE_ORDER = ["snapshot_date", "country_code", "source_file"]

DEFAULT_LOADED_AT = dt.datetime(2025, 6, 3, 0, 0, 0)


def conform(table: str, rows: DataFrame) -> DataFrame:
    """Rows cast by column name to the warehouse table's declared types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in TABLES[table].schema.fields])


def with_trending_date(rows: DataFrame, name: str = "date") -> DataFrame:
    return rows.withColumn(name, parse_trending_date("trending_date"))


# --- channels -------------------------------------------------------------

def new_channels(accepted: DataFrame, stored: DataFrame,
                 loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Distinct non-null channel titles not stored yet, keyed above the stored maximum.

    Titles compare exactly; keys follow the titles' code-point order.
    """
    titles = accepted.where(F.col("channel_title").isNotNull()).select("channel_title").distinct()
    new = anti_join(titles, stored, ["channel_title"])
    keyed = number_by_key(new, "channel_title", "channel_id", max_key(stored, "channel_id"))
    return keyed.select("channel_id", "channel_title",
                        F.lit(loaded_at).cast("timestamp_ntz").alias("channel_update_timestamp"))


# --- categories -----------------------------------------------------------

def new_categories(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Category ids seen with a name and not stored; the first name in source order wins."""
    named = accepted.where(F.col("category_id").isNotNull() & F.col("category_name").isNotNull())
    first = first_per_key(named, ["category_id"], SOURCE_ORDER, ["category_name"])
    first = first.withColumn("category_id", F.col("category_id").cast("bigint"))
    return anti_join(first, stored, ["category_id"]).select("category_id", "category_name")


def named_category_ids(accepted: DataFrame) -> DataFrame:
    return (accepted.where(F.col("category_id").isNotNull() & F.col("category_name").isNotNull())
            .select(F.col("category_id").cast("bigint").alias("category_id")).distinct())


def gate_batch(accepted: DataFrame, known_categories: DataFrame) -> DataFrame:
    """Rows whose category is stored or named anywhere in the batch (``known_categories``).

    Categories are few, so that they are sent to all tasks; shuffling the rows by
    category would put a third of them into one task.
    """
    known = known_categories.select(F.col("category_id").cast("int").alias("category_id")).distinct()
    return accepted.join(bounded_broadcast(known), "category_id", "left_semi")


def gate_arrival(accepted: DataFrame, stored_categories: DataFrame) -> DataFrame:
    """Rows whose category was stored before the load, or named in the same or an earlier file.

    Files are ordered by drop date, country and name.  Instead of ranking
    files, each category carries the smallest file (as an ordered struct) in
    which it has a name, and a row passes when its own file is not smaller.
    """
    file_pos = F.struct(*FILE_ORDER)
    first_named = (accepted.where(F.col("category_id").isNotNull() & F.col("category_name").isNotNull())
                   .groupBy("category_id").agg(F.min(file_pos).alias("_first_file")))
    stored = (stored_categories.select(F.col("category_id").cast("int").alias("category_id"))
              .distinct().withColumn("_stored", F.lit(True)))
    rows = (accepted.join(first_named, "category_id", "left")
            .join(stored, "category_id", "left"))
    passes = F.coalesce(F.col("_stored"), F.lit(False)) | (
        F.col("_first_file").isNotNull() & (file_pos >= F.col("_first_file")))
    return rows.where(passes).drop("_first_file", "_stored")


# --- videos ---------------------------------------------------------------

def new_video_rows(passing: DataFrame, stored: DataFrame) -> DataFrame:
    """First passing row per new, non-null video id (attributes never mixed)."""
    rows = passing.where(F.col("video_id").isNotNull())
    first = first_per_key(rows, ["video_id"], SOURCE_ORDER, VIDEO_ATTRIBUTES)
    return anti_join(first, stored, ["video_id"])


def new_video_keys(passing: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys of new videos, above the stored maximum and in the order of their ids."""
    ids = anti_join(passing.select("video_id").distinct(), stored, ["video_id"])
    return number_by_key(ids, "video_id", "video_sk", max_key(stored, "video_sk"))


def new_videos(passing: DataFrame, stored: DataFrame, channels: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """New videos with their keys (see ``new_video_keys``), linked to channels."""
    keys = new_video_keys(passing, stored) if keys is None else keys
    keyed = new_video_rows(passing, stored).join(keys, "video_id")
    lookup = channels.where(F.col("channel_title").isNotNull()).select("channel_title", "channel_id")
    linked = keyed.join(lookup, "channel_title", "left")
    return conform("dim_video", linked.withColumn("publish_time", iso_to_utc("publish_time")))


def video_lookup(videos: DataFrame) -> DataFrame:
    return videos.where(F.col("video_id").isNotNull()).select("video_id", "video_sk")


# --- dates ----------------------------------------------------------------

def calendar(dates: DataFrame) -> DataFrame:
    d = F.col("trending_date")
    return dates.select(d, weekday_name(d).alias("day_of_week"), F.month(d).cast("string").alias("month"),
                        F.quarter(d).cast("string").alias("quarter"), F.year(d).alias("year"))


def new_dates(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid trending dates on any accepted row that the date dimension lacks."""
    dates = (accepted.select(parse_trending_date("trending_date").alias("trending_date"))
             .where(F.col("trending_date").isNotNull()).distinct())
    return calendar(anti_join(dates, stored, ["trending_date"]))


# --- facts ----------------------------------------------------------------

def complete_rows(accepted: DataFrame, videos: DataFrame) -> DataFrame:
    """Accepted rows of known videos with a valid date and a view count."""
    rows = (accepted.withColumn("trending_date", parse_trending_date("trending_date"))
            .where(F.col("trending_date").isNotNull() & F.col("views").isNotNull()
                   & F.col("video_id").isNotNull()))
    return rows.join(video_lookup(videos), "video_id")


def fact_candidates(complete: DataFrame, key: list[str] = FACT_KEY,
                    order: list[str] = SOURCE_ORDER) -> DataFrame:
    """One row per fact key: the first complete row; measures copied, never summed."""
    cols = [c for c in MEASURES + ["country_code", "source_file", "source_row"] if c not in key]
    first = first_per_key(complete, key, order, cols)
    return first.select(*FACT_KEY, *MEASURES, "country_code", "source_file", "source_row")


def new_facts(candidates: DataFrame, stored: DataFrame, key: list[str] = FACT_KEY) -> DataFrame:
    return anti_join(candidates, stored, key)
