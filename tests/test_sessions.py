"""Several runs in one session."""

import shutil
import tempfile

import pyarrow.parquet as pq

from trendhouse.jobs import staging, warehouse


def reports(spark, folder):
    jobs = [warehouse.category_enrich, staging.unmapped_category_report, staging.file_quarantine]
    return [sorted(map(str, job(spark, folder).collect())) for job in jobs]


def test_a_replaced_input_is_read_again(spark, sf001):
    replaced, untouched = (tempfile.mkdtemp(prefix="run-session-") for _ in range(2))
    for folder in (replaced, untouched):
        shutil.copytree(sf001, folder, dirs_exist_ok=True, copy_function=shutil.copyfile)
    before = warehouse.fact_views_build(spark, replaced).count()
    earlier = reports(spark, replaced)
    rows = pq.read_table(f"{sf001}/trending_rows.parquet").slice(0, 20)
    for folder in (replaced, untouched):
        pq.write_table(rows, f"{folder}/trending_rows.parquet")
    assert earlier != reports(spark, replaced) == reports(spark, untouched)
    after = warehouse.fact_views_build(spark, replaced).count()
    assert 0 < after <= 20 < before
