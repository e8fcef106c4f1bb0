"""Schemas of the raw, staged and warehouse tables, and the warehouse's keys."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The sixteen fields of a trending CSV record, in the canonical header order.
RAW_FIELDS = [
    "video_id", "trending_date", "title", "channel_title", "category_id",
    "publish_time", "tags", "views", "likes", "dislikes", "comment_count",
    "thumbnail_link", "comments_disabled", "ratings_disabled",
    "video_error_or_removed", "description",
]

# Raw records as received: file identity plus every field as text.
RAW_ROWS = T.StructType(
    [T.StructField("file_name", T.StringType(), False),
     T.StructField("line_no", T.LongType(), False),
     T.StructField("file_modified", T.TimestampNTZType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in RAW_FIELDS]
)

INTEGER_FIELDS = {"category_id": T.IntegerType(), "views": T.LongType(),
                  "likes": T.LongType(), "dislikes": T.LongType(),
                  "comment_count": T.LongType()}
FLAG_FIELDS = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]

# Staged rows: typed, tagged with their file, drop date and country, and labelled
# with the category name from the country's list.
STAGED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("trending_date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("publish_time", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("dislikes", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("thumbnail_link", T.StringType()),
    T.StructField("comments_disabled", T.BooleanType()),
    T.StructField("ratings_disabled", T.BooleanType()),
    T.StructField("video_error_or_removed", T.BooleanType()),
    T.StructField("description", T.StringType()),
])
STAGED_COLUMNS = [f.name for f in STAGED.fields]

# Staged rows as stored: the staged columns plus the names of fields whose
# present text failed to convert, which decides whether a file is quarantined.
BAD_FIELDS = "bad_fields"
STAGED_STORED = T.StructType(
    STAGED.fields + [T.StructField(BAD_FIELDS, T.ArrayType(T.StringType()))])

# Source order of staged rows; the first row in this order wins every tie.
SOURCE_ORDER = ["snapshot_date", "country_code", "source_file", "source_row"]

CATEGORY_LIST = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("snippet", T.StructType([
            T.StructField("channelId", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("assignable", T.BooleanType()),
        ])),
    ]))),
])

DIM_CHANNEL = T.StructType([
    T.StructField("channel_id", T.LongType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("channel_update_timestamp", T.TimestampNTZType()),
])
DIM_CATEGORY = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
])
DIM_VIDEO = T.StructType([
    T.StructField("video_sk", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("publish_time", T.TimestampNTZType()),
    T.StructField("tags", T.StringType()),
    T.StructField("thumbnail_link", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("comments_disabled", T.BooleanType()),
    T.StructField("ratings_disabled", T.BooleanType()),
    T.StructField("video_error_or_removed", T.BooleanType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
])
DIM_TIME = T.StructType([
    T.StructField("trending_date", T.DateType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("year", T.IntegerType()),
])
FACT_VIEWS = T.StructType([
    T.StructField("video_sk", T.LongType()),
    T.StructField("trending_date", T.DateType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("dislikes", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("country_code", T.StringType()),
])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: schema, primary key, unique natural key and foreign keys."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    natural_key: tuple[str, ...] | None = None
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def conflict_key(self) -> tuple[str, ...]:
        """Key on which an insert is skipped when already stored."""
        return self.natural_key or self.primary_key


TABLES: dict[str, TableSpec] = {
    "dim_channel": TableSpec("dim_channel", DIM_CHANNEL, ("channel_id",), ("channel_title",)),
    "dim_category": TableSpec("dim_category", DIM_CATEGORY, ("category_id",)),
    "dim_video": TableSpec(
        "dim_video", DIM_VIDEO, ("video_sk",), ("video_id",),
        {"channel_id": ("dim_channel", "channel_id"),
         "category_id": ("dim_category", "category_id")}),
    "dim_time": TableSpec("dim_time", DIM_TIME, ("trending_date",)),
    "fact_views": TableSpec(
        "fact_views", FACT_VIEWS, ("video_sk", "trending_date"), None,
        {"video_sk": ("dim_video", "video_sk"),
         "trending_date": ("dim_time", "trending_date")}),
}

# Parents before children: the order in which a load writes.
LOAD_ORDER = ["dim_channel", "dim_category", "dim_video", "dim_time", "fact_views"]

# Names under which an earlier warehouse state is delivered.
STORED_NAMES = {"dim_channel": "wh_channel", "dim_category": "wh_category",
                "dim_video": "wh_video", "dim_time": "wh_time", "fact_views": "wh_views"}

REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_added", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])

# What a load notes down for each file: why it was rejected, or how its rows fared.
LOAD_LOGS = {
    "rejected_files": "loaded_at timestamp_ntz, source_file string, bad_rows long, reason string",
    "loaded_files": "loaded_at timestamp_ntz, source_file string, rows_read long, valid_dates long, joined long, "
                    "complete long, fact_keys long, videos long",
}
