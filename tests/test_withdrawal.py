"""Withdrawn drops: the facts they gave are repaired, and neither a rerun nor a later load undoes that."""

import datetime as dt

import pytest
from helpers import assert_same, duck, rows_of_spark
from pyspark.sql import functions as F

from trendhouse.jobs import common, duckdb_sql, warehouse
from trendhouse.plans.load import load_warehouse
from trendhouse.plans.withdrawal import withdraw_drops
from trendhouse.schemas import STAGED_STORED, TABLES
from trendhouse.session import work_dir
from trendhouse.sources.staged import read_snapshot, write_snapshot

APRIL = ("JP", "2025-04-01", "2025-04-30")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changes_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(warehouse.drop_withdrawal(spark, data_dir), duck(data_dir), duckdb_sql.DROP_WITHDRAWAL)


@pytest.fixture(scope="module")
def withdrawn(spark, sf01):
    """A loaded warehouse before and after the withdrawal."""
    wh, path = warehouse.seeded_warehouse(spark, sf01), work_dir(spark, "staged")
    write_snapshot(common.staged(spark, sf01), path)
    load_warehouse(read_snapshot(spark, path), wh)
    before, rows = rows_of_spark(wh.read("fact_views")), read_snapshot(spark, path).count()
    changes = withdraw_drops(spark, path, wh, *APRIL)
    return wh, path, before, rows, changes


def test_only_facts_of_the_drops_change(spark, sf01, withdrawn):
    wh, path, before, rows, changes = withdrawn
    changed = {(row.video_sk, row.trending_date): row for row in changes.collect()}
    assert {row.action for row in changed.values()} == {"replaced", "removed"}
    after = rows_of_spark(wh.read("fact_views"))
    assert [row for row in before if row[:2] not in changed] == [row for row in after if row[:2] not in changed]
    now = {row[:2]: (row[2], row[6]) for row in after}
    for key, row in changed.items():
        assert now.get(key) == ((row.new_views, row.new_country) if row.action == "replaced" else None)
    left = read_snapshot(spark, path)
    gone = (F.col("country_code") == "JP") & F.col("snapshot_date").between(*map(dt.date.fromisoformat, APRIL[1:]))
    assert left.where(gone).isEmpty()
    assert left.count() == rows - common.staged(spark, sf01).where(gone).count()


def test_a_rerun_and_a_later_load_change_nothing(spark, withdrawn):
    wh, path, *_ = withdrawn
    after = rows_of_spark(wh.read("fact_views"))
    assert withdraw_drops(spark, path, wh, *APRIL).isEmpty()
    report = {row.table_name: row.rows_added for row in load_warehouse(read_snapshot(spark, path), wh).report.collect()}
    assert set(report.values()) == {0}
    assert rows_of_spark(wh.read("fact_views")) == after


def test_a_month_may_lose_all_its_facts(spark):
    """One video with a single record, made up for the test."""
    wh, path = warehouse.seeded_warehouse(spark, None), work_dir(spark, "staged")
    staged = one_staged_row(spark, "JPvideos_2025_04_02_a.csv", "25.01.04", 7)
    write_snapshot(staged, path)
    load_warehouse(read_snapshot(spark, path), wh)
    assert wh.count("fact_views") == 1
    changes = [tuple(row) for row in withdraw_drops(spark, path, wh, *APRIL).collect()]
    assert changes == [(1, dt.date(2025, 4, 1), "removed", 7, None, None)]
    assert wh.read("fact_views").isEmpty() and wh.read("fact_views").columns == TABLES["fact_views"].columns


def one_staged_row(spark, file_name, trending_date, views):
    values = {"source_file": file_name, "source_row": 1, "snapshot_date": dt.date(2025, 4, 2), "country_code": file_name[:2],
              "video_id": "video", "trending_date": trending_date, "category_id": 1, "category_name": "Film", "views": views,
              "channel_title": "channel", "bad_fields": []}
    return spark.createDataFrame([[values.get(f.name) for f in STAGED_STORED.fields]], STAGED_STORED)
