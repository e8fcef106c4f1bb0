"""Streams over small files written by the test (records made up for the test)."""

import datetime as dt
import os
import tempfile
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from trendhouse.schemas import RAW_FIELDS
from trendhouse.streaming.counts import daily_counts, start_daily_counts
from trendhouse.streaming.facts import unseen

NOW = time.time()


def land(folder, name, rows, age_days):
    """A file of (video id, trending date) records that landed so many days ago."""
    landed = dt.datetime(2025, 6, 1)
    table = pd.DataFrame([{"file_name": name, "line_no": line + 1, "file_modified": landed,
                           **dict.fromkeys(RAW_FIELDS), "video_id": video, "trending_date": day}
                          for line, (video, day) in enumerate(rows)])
    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("file_modified", pa.timestamp("us")),
                        *((field, pa.string()) for field in RAW_FIELDS)])
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.Table.from_pandas(table[schema.names], schema, preserve_index=False), path)
    os.utime(path, (NOW - age_days * 86400,) * 2)


def test_counts_with_future_dates_and_late_files(spark):
    source, sink, state = (tempfile.mkdtemp(prefix="run-stream-") for _ in range(3))
    land(source, "USvideos_2025_05_01_a.csv", [("a", "25.01.05"), ("b", "25.04.12")], age_days=9)
    land(source, "USvideos_2025_05_02_a.csv", [("a", "25.01.05"), ("c", "25.02.05")], age_days=8)
    land(source, "USvideos_2025_05_03_a.csv", [("c", "25.01.05"), (None, "25.01.05"), ("d", "bad")], age_days=1)

    def counts():
        start_daily_counts(spark, source, sink, state, files_per_batch=1).awaitTermination()
        return {r.trending_date.isoformat(): (r.records, r.videos) for r in daily_counts(spark, sink).collect()}

    assert counts() == {"2025-05-01": (4, 2), "2025-12-04": (1, 1), "2025-05-02": (1, 1)}
    land(source, "USvideos_2025_04_01_a.csv", [("e", "25.01.05")], age_days=40)
    assert counts()["2025-05-01"] == (5, 3)


def test_known_facts_do_not_pass_through_the_driver(spark):
    facts = "video_sk long, trending_date date"
    first = spark.createDataFrame([(1, dt.date(2025, 5, 1)), (2, dt.date(2025, 5, 1))], facts)
    seen = spark.createDataFrame([(1, dt.date(2025, 5, 1))], facts)
    new = unseen(first, seen)
    assert [row.video_sk for row in new.collect()] == [2]
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
