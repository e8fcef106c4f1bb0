"""Load laws: reruns add nothing, stored rows never change, restarts complete the load."""

import pytest
from pyspark.sql import functions as F

from trendhouse.jobs import common
from trendhouse.operators.dedup import first_per_key
from trendhouse.schemas import SOURCE_ORDER
from trendhouse.jobs.warehouse import seeded_warehouse, staged_dataset
from trendhouse.plans.load import load_warehouse
from trendhouse.schemas import LOAD_ORDER

DIMS = ["dim_channel", "dim_category", "dim_video", "dim_time"]


def counts(report):
    return {r.table_name: (r.rows_before, r.rows_added, r.rows_after) for r in report.collect()}


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    wh = seeded_warehouse(spark, sf001)
    staged = staged_dataset(spark, sf001)
    first = counts(load_warehouse(staged, wh).report)
    return wh, staged, first


def test_load_adds_what_the_batch_computes(spark, sf001, loaded):
    _, _, first = loaded
    batch = common.batch(spark, sf001)
    for table in LOAD_ORDER:
        assert first[table][1] == batch.new(table).count(), table


def test_second_load_adds_nothing(loaded):
    wh, staged, first = loaded
    again = counts(load_warehouse(staged, wh).report)
    for table in LOAD_ORDER:
        assert again[table][1] == 0
        assert again[table][0] == first[table][2]


def test_keys_unique_and_links_resolve(spark, loaded):
    wh, _, _ = loaded
    t = wh.tables()
    for table, key in [("dim_channel", ["channel_id"]), ("dim_video", ["video_sk"]),
                       ("dim_time", ["trending_date"]), ("fact_views", ["video_sk", "trending_date"])]:
        assert t[table].groupBy(*key).count().where("count > 1").count() == 0
    assert t["dim_video"].where("video_id is not null").groupBy("video_id").count().where("count > 1").count() == 0
    orphans = t["fact_views"].join(t["dim_video"], "video_sk", "left_anti").count()
    assert orphans == 0
    assert t["fact_views"].join(t["dim_time"], "trending_date", "left_anti").count() == 0


def test_restart_after_dimensions_completes(spark, sf001, loaded):
    _, _, first = loaded
    wh = seeded_warehouse(spark, sf001)
    staged = staged_dataset(spark, sf001)
    load_warehouse(staged, wh, tables=DIMS)
    final = counts(load_warehouse(staged, wh).report)
    for table in LOAD_ORDER:
        assert final[table][2] == first[table][2]


def test_arrival_gate_admits_no_more_videos(spark, sf01):
    batch = common.batch(spark, sf01)
    arrival = common.batch(spark, sf01, gate="arrival")
    assert arrival.new_videos.count() <= batch.new_videos.count()
    extra = arrival.new_videos.select("video_id").join(batch.new_videos.select("video_id"), "video_id",
                                                       "left_anti")
    assert extra.count() == 0


def test_country_in_key_projects_to_default_keys(spark, sf001):
    """First country per video and day among per-country candidates gives the default candidates."""
    by_country = common.batch(spark, sf001, fact_key=["video_sk", "trending_date", "country_code"])
    default = common.batch(spark, sf001)
    cols = ["video_sk", "trending_date", "views", "country_code"]
    projected = first_per_key(by_country.fact_candidates.join(
        by_country.complete.groupBy("video_sk", "trending_date", "country_code").agg(
            F.min(F.struct(*SOURCE_ORDER)).alias("_first")), ["video_sk", "trending_date", "country_code"]),
        ["video_sk", "trending_date"], ["_first"], ["views", "country_code"])
    got = sorted(tuple(r) for r in projected.select(*cols).collect())
    want = sorted(tuple(r) for r in default.fact_candidates.select(*cols).collect())
    assert got == want


def test_stored_rows_never_change(spark, loaded, sf001):
    wh, _, _ = loaded
    stored = common.stored_tables(spark, sf001)["dim_video"]
    assert stored.exceptAll(wh.read("dim_video")).count() == 0
    assert wh.read("dim_video").where(F.col("video_sk").isNull()).count() == 0


def test_snapshot_reads_back_unchanged(spark, sf001):
    import tempfile
    from trendhouse.plans.staging import staged_view
    from trendhouse.sources.staged import read_snapshot, stage_and_keep
    path = tempfile.mkdtemp(prefix="snapshot-roundtrip-") + "/staged"
    kept = staged_view(stage_and_keep(common.staged(spark, sf001), path))
    back = staged_view(read_snapshot(spark, path))
    assert kept.exceptAll(back).count() == 0 and back.exceptAll(kept).count() == 0
