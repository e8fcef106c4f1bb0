"""What a load does beside adding rows: notes on files, checks of keys, and drops that share a day."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from helpers import rows_of_spark
from trendhouse.plans.load import BrokenKeys, check_keys, empty_tables
from trendhouse.schemas import RAW_FIELDS
from trendhouse.session import work_dir
from trendhouse.sources.warehouse import Warehouse

LISTS = ("file_name string, kind string, etag string, items array<struct<kind string, etag string, id string, "
         "snippet struct<channelId string, title string, assignable boolean>>>")


@pytest.fixture
def lists(spark):
    return spark.createDataFrame([("US_category_id.json", "k", "e", [("k", "e", "1", ("c", "Film", True))])], LISTS)


def drop(folder, name, *rows):
    """A CSV file with the given fields, made up for the test; all others are empty."""
    lines = [",".join(RAW_FIELDS), *(",".join(str(row.get(field, "")) for field in RAW_FIELDS) for row in rows)]
    (Path(folder) / name).write_text("\n".join(lines) + "\n")


def record(video, views, date="25.01.04"):
    return {"video_id": video, "trending_date": date, "category_id": 1, "channel_title": "channel", "views": views}


def test_broken_keys_are_found(spark):
    day = dt.date(2025, 4, 1)
    calendar = [(day, "Tue", "4", "2", 2025)]
    wh = Warehouse(spark, work_dir(spark, "warehouse")).seed(empty_tables(spark))
    tables = empty_tables(spark)
    tables["dim_time"] = spark.createDataFrame(calendar, tables["dim_time"].schema)
    wh.seed(tables)
    check_keys(wh)
    facts = spark.createDataFrame([(7, day, 1, "f", 1), (7, day, 2, "f", 2)], "video_sk long, trending_date date, views long, source_file string, source_row long")
    wh.append("fact_views", facts)
    with pytest.raises(BrokenKeys, match="fact_views.video_sk: not in dim_video; fact_views: missing or repeated key"):
        check_keys(wh)
    check_keys(wh, 0, dt.date(2025, 5, 1), dt.date(2025, 5, 2))


def test_reset_empties_a_warehouse(spark):
    tables = empty_tables(spark)
    tables["dim_category"] = spark.createDataFrame([(1, "Film")], tables["dim_category"].schema)
    wh = Warehouse(spark, work_dir(spark, "warehouse")).seed(tables)
    assert wh.create().count("dim_category") == 1
    assert wh.reset().count("dim_category") == 0 and rows_of_spark(wh.read("fact_views")) == []
