"""Reports on rows made up for the test, and forecasts on known days."""

import datetime as dt
import math

from trendhouse.jobs import reports as jobs
from trendhouse.plans import reports
from trendhouse.plans.forecast import forecast_views


def test_forecasts_beat_the_last_known_views(spark, sf01):
    rows = jobs.views_forecast(spark, sf01).collect()
    known = [row for row in rows if row.views is not None]
    asked = [row for row in rows if row.views is None]
    assert len(known) >= 500 and asked and len({row[:2] for row in rows}) == len(rows)
    assert {row.trending_date for row in asked} == {dt.date(2025, 6, 1)}
    assert min(row.predicted_views for row in rows) >= 0

    def error(column):
        return sum(abs(math.log1p(row[column]) - math.log1p(row.views)) for row in known) / len(known)

    assert error("predicted_views") < 0.9 * error("last_views")


def test_forecast_without_a_past(spark):
    """The only facts to learn from lie after the start of the test days; one lies on the day to forecast."""
    day = [dt.date(2025, 5, number) for number in (30, 31)] + [dt.date(2025, 6, 1)]
    facts = spark.createDataFrame([(1, day[0], 10), (1, day[1], 0), (1, day[2], 99), (2, day[0], 5)], "video_sk long, trending_date date, views long")
    found = sorted(map(tuple, forecast_views(facts, "2025-05-01", "2025-06-01").collect()))
    assert [(*row[:4], round(row[4], 6)) for row in found] == [(1, day[1], 0, 10, 10.0), (1, day[2], None, 0, 0.0)]
    assert forecast_views(facts.limit(0), "2025-05-01", "2025-06-01").isEmpty()


def test_tags_with_odd_quotes_and_empty_parts(spark):
    texts = {'"a"|"b"': ["a", "b"], "[none]": None, None: None, "": [], '"': [], '""|x|': ["x"], 'a|"a"|A| a': ["a", "A", " a"],
             '"[none]"|"y': ["[none]", "y"], '""q""|"r"\n': ['"q"', 'r"\n']}
    rows = spark.createDataFrame([(text,) for text in texts], "tags string").select("tags", reports.tags_of(reports.F.col("tags")).alias("found"))
    assert {row.tags: row.found for row in rows.collect()} == texts


ACCEPTED = ("snapshot_date date, country_code string, source_file string, source_row long, video_id string, trending_date string, "
            "title string, views long")


def accepted(spark, rows):
    return spark.createDataFrame([(dt.date(2025, 4, 9), code, "f", n, video, date, f"title {n}", views)
                                  for n, (code, video, date, views) in enumerate(rows)], ACCEPTED)


def test_previous_rank_may_lie_below_the_chart(spark):
    rows = [("JP", f"v{n}", "25.01.04", 100 - n) for n in range(15)] + [("JP", "v14", "25.02.04", 5), ("JP", "v0", "25.03.04", 5)]
    found = {(row.trending_date.day, row.video_id): (row["rank"], row.previous_rank) for row in reports.daily_country_chart(accepted(spark, rows)).collect()}
    assert len(found) == 12 and found[1, "v9"] == (10, None)
    assert found[2, "v14"] == (1, 15) and found[3, "v0"] == (1, None)


def test_countries_that_share_nothing_are_compared(spark):
    rows = [("JP", "a", "25.01.04", 1), ("US", "a", "25.02.04", 1), ("US", "b", "25.02.04", 1), ("DE", "c", "25.01.04", 1), ("FR", "d", "no date", 1)]
    found = sorted(map(tuple, reports.country_overlap(accepted(spark, rows)).collect()))
    assert found == [("DE", "JP", 0, 0, 0, 0, 0.0), ("DE", "US", 0, 0, 0, 0, 0.0), ("JP", "US", 1, 1, 0, 0, 0.5)]
