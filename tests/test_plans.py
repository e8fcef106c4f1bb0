"""Physical plans: pruning, partial aggregation, and no Python in the core jobs."""

import tempfile

from trendhouse.jobs import common
from trendhouse.sources.staged import read_snapshot, select_snapshot, write_snapshot


def plan_of(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_snapshot_select_reads_one_date_and_few_columns(spark, sf001, capsys):
    path = tempfile.mkdtemp(prefix="snapshot-test-") + "/staged"
    write_snapshot(common.staged(spark, sf001), path)
    selected = select_snapshot(read_snapshot(spark, path), "2025-04-15").groupBy("source_file").count()
    plan = plan_of(selected, capsys)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert "ReadSchema: struct<source_file:string>" in plan


def test_first_row_per_fact_key_aggregates_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(common.batch(spark, sf001).fact_candidates, capsys, "simple")
    assert "partial_min_by" in plan


def test_core_builds_run_no_python(spark, sf001, capsys):
    batch = common.batch(spark, sf001)
    for table in ["dim_channel", "dim_category", "dim_video", "dim_time", "fact_views"]:
        plan = plan_of(batch.new(table), capsys, "simple")
        for marker in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
            assert marker not in plan, (table, marker)


def test_staging_scan_prunes_columns_for_quarantine(spark, sf001, capsys):
    spark.catalog.clearCache()
    staged = common.staged(spark, sf001)
    plan = plan_of(staged.select("source_file", "bad_fields"), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "file_name" in line]
    assert scans
    for line in scans:
        assert "description" not in line and "tags" not in line and "title" not in line
