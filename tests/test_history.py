"""Histories kept over many loads, on rows made up for the test."""

import datetime as dt
import json
import tempfile
from pathlib import Path

from helpers import rows_of_spark
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from trendhouse.plans.publishing import create_log, publish_due_runs, publish_report, read_log
from trendhouse.schemas import STAGED_STORED
from trendhouse.session import work_dir
from trendhouse.sources.categories import read_category_documents, reconcile_categories
from trendhouse.sources.history import create_history, load_history, read_history
from trendhouse.sources.staged import read_snapshot


def day(number):
    return dt.date(2025, 4, number)


STATES = "snapshot_date date, country_code string, source_file string, source_row long, video_id string, title string, channel_title string, category_id int"


def drops(spark):
    """A title that changes and changes back, null values, two rows of one day, a day without the video."""
    rows = [(1, "JP", "v", "a", "c", 1), (1, "US", "v", "b", "c", 1), (2, "JP", "v", "b", "c", 1), (3, "JP", "v", "a", "c", 1),
            (5, "JP", "v", "b", "c", 1), (6, "JP", "v", "b", None, 1), (7, "JP", "v", "b", None, 1), (8, "JP", "v", "b", None, None),
            (2, "JP", "w", None, None, None), (4, "JP", "w", None, None, None), (4, "JP", "w", "A", None, None), (5, "JP", None, "x", "c", 1)]
    return spark.createDataFrame([(day(date), code, f"{code}{date}", n, *rest) for n, (date, code, *rest) in enumerate(rows)], STATES)


def test_history_by_date_equals_that_of_one_load(spark):
    rows = drops(spark)
    once, by_date = (create_history(spark, work_dir(spark, "history")) for _ in range(2))
    load_history(rows, once)
    for number in range(1, 9):
        load_history(rows.where(f"snapshot_date = '2025-04-0{number}'"), by_date)
    found = [tuple(row) for row in read_history(spark, once).orderBy("video_id", "version").collect()]
    assert found == [
        ("v", 1, "b", "c", 1, day(1), day(2)), ("v", 2, "a", "c", 1, day(3), day(4)), ("v", 3, "b", "c", 1, day(5), day(5)),
        ("v", 4, "b", None, 1, day(6), day(7)), ("v", 5, "b", None, None, day(8), None),
        ("w", 1, None, None, None, day(2), day(3)), ("w", 2, "A", None, None, day(4), None)]
    assert rows_of_spark(read_history(spark, by_date)) == rows_of_spark(read_history(spark, once))
    assert load_history(rows, by_date) == 0 and load_history(rows.where("snapshot_date = '2025-04-03'"), by_date) == 0


def landed(spark, rows):
    values = [{"source_file": f"{code}{date}{part}", "source_row": 1, "snapshot_date": day(date), "country_code": code,
               "bad_fields": [], "file_modified": dt.datetime(2025, 4, date, hour)} for date, code, part, hour in rows]
    schema = StructType([*STAGED_STORED.fields, StructField("file_modified", TimestampNTZType())])
    return spark.createDataFrame([[value.get(name) for name in schema.names] for value in values], schema)


def test_runs_publish_what_had_landed_and_later_ones_add_to_the_log(spark):
    staged = landed(spark, [(1, "JP", "a", 8), (1, "JP", "b", 12), (1, "US", "a", 12), (2, "JP", "a", 8)])
    runs = spark.createDataFrame(
        [(1, day(1), dt.datetime(2025, 4, 1, 7)), (2, day(1), dt.datetime(2025, 4, 1, 9)), (3, day(1), dt.datetime(2025, 4, 1, 12)),
         (4, day(2), dt.datetime(2025, 4, 2, 9)), (5, day(3), dt.datetime(2025, 4, 3, 9)), (6, day(2), dt.datetime(2025, 4, 9, 9))],
        "run_id long, run_date date, started_at timestamp_ntz")
    destination, log = work_dir(spark, "published"), create_log(spark, work_dir(spark, "log"))

    def files(date):
        return {row.source_file for row in read_snapshot(spark, destination).where(f"snapshot_date = '{date}'").collect()}

    publish_due_runs(staged, runs.where("run_id <= 2"), destination, log)
    assert files(day(1)) == {"JP1a"}
    publish_due_runs(staged, runs, destination, log)
    assert files(day(1)) == {"JP1a", "JP1b", "US1a"} and files(day(2)) == {"JP2a"}
    report = sorted(map(tuple, publish_report(read_log(spark, log)).collect()))
    assert report == [
        (day(1), "JP", 2, 2, True, dt.datetime(2025, 4, 1, 12)), (day(1), "US", 1, 1, False, dt.datetime(2025, 4, 1, 12)),
        (day(2), "JP", 1, 2, True, dt.datetime(2025, 4, 9, 9))]
    assert publish_due_runs(staged, runs, destination, log).isEmpty()
    assert sorted(map(tuple, publish_report(read_log(spark, log)).collect())) == report


def test_category_lists_are_read_from_json_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-lists-"))

    def entry(key, title):
        return {"kind": "k", "etag": "e", "id": key, "snippet": title and {"channelId": "c", "title": title, "assignable": True}}

    lists = {"JP": [entry("1", "Film"), entry("x", "no id"), entry("3", None)], "US": [entry("1", "film"), entry("2", "Cars"), entry("2", "Autos")]}
    for country, items in lists.items():
        (folder / f"{country}_category_id.json").write_text(json.dumps({"kind": "k", "etag": "e", "items": items}, indent=1))
    (folder / "notes.json").write_text("{}")
    stored = spark.createDataFrame([(1, "Film"), (2, "Autos"), (9, "Old")], "category_id long, category_name string")
    found = sorted(map(tuple, reconcile_categories(read_category_documents(spark, str(folder)), stored).collect()))
    assert found == [(1, "Film", ["JP", "US"], ["Film", "film"], True), (2, "Autos", ["US"], ["Autos"], False),
                     (3, None, ["JP"], [], False), (9, "Old", [], [], False)]
