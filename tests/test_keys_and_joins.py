"""Generic operators on hand-built rows."""

import datetime as dt
from types import SimpleNamespace

import pytest

from trendhouse.jobs import warehouse
from trendhouse.operators.dedup import first_per_key
from trendhouse.operators.joins import anti_join
from trendhouse.operators.keys import number_by_key


def test_first_per_key_keeps_one_whole_row(spark):
    rows = spark.createDataFrame(
        [("k", 2, "b", 20), ("k", 1, "a", None), ("k", 3, "c", 30), ("j", 1, "z", 5), (None, 0, "n", 0)],
        "key string, pos int, title string, views int")
    got = {r.key: (r.pos, r.title, r.views) for r in first_per_key(rows, ["key"], ["pos"]).collect()}
    assert got == {"k": (1, "a", None), "j": (1, "z", 5), None: (0, "n", 0)}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_surrogate_keys_are_dense_and_ordered(spark, partitions):
    names = ["b", "a", "Ab", " ab", "é", "z", "ab", "日本", "B"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    keyed = number_by_key(df, "name", "sk", 100, partitions=partitions).collect()
    got = sorted((r.sk, r.name) for r in keyed)
    want = list(zip(range(101, 101 + len(names)), sorted(names)))
    assert got == want


def test_surrogate_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "name string")
    assert number_by_key(df, "name", "sk", 5).count() == 0


def test_anti_join_drops_null_and_stored_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    stored = spark.createDataFrame([(2,), (None,)], "k int")
    assert sorted(r.k for r in anti_join(rows, stored, ["k"]).collect()) == [1]


def test_audit_reads_stored_keys(spark, monkeypatch):
    """Each row whose key is null or shared counts, and no check loads the archive again."""
    rows = {
        "dim_channel": ([("a", "one"), ("a", "one"), (None, None), ("b", "two")], "channel_id string, channel_title string"),
        "dim_category": ([(1,), (2,)], "category_id int"),
        "dim_video": ([(1, "v", "a", 1), (2, "v", "x", 3), (3, None, None, None)],
                      "video_sk long, video_id string, channel_id string, category_id int"),
        "dim_time": ([(dt.date(2025, 1, 1),)], "trending_date date"),
        "fact_views": ([(1, dt.date(2025, 1, 1))] * 3 + [(9, None)] * 2, "video_sk long, trending_date date"),
    }
    tables = {name: spark.createDataFrame(*table) for name, table in rows.items()}
    batch = SimpleNamespace(loaded=tables.get, release=lambda: None)
    monkeypatch.setattr(warehouse.common, "batch", lambda *_: batch)
    report = warehouse.warehouse_integrity_audit(spark, "unused")
    assert report.inputFiles() and all("loaded-keys" in file for file in report.inputFiles())
    assert {r.check_name: r.violations for r in report.collect()} == {
        "pk:dim_channel": 3, "pk:dim_category": 0, "pk:dim_video": 0, "pk:dim_time": 0, "pk:fact_views": 5,
        "unique:dim_channel.channel_title": 2, "unique:dim_video.video_id": 2,
        "fk:dim_video.channel_id": 1, "fk:dim_video.category_id": 1, "fk:fact_views.video_sk": 2, "fk:fact_views.trending_date": 0,
        "null:dim_channel.channel_title": 1, "null:dim_video.video_id": 1}
