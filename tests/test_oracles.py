"""Jobs compared with independent DuckDB SQL on the delivered tables."""

import pytest

from helpers import assert_same, duck
from trendhouse.jobs import duckdb_sql as sql
from trendhouse.jobs import reports, staging, warehouse

CASES = [
    ("country_from_filename", staging.country_from_filename, sql.COUNTRY_FROM_FILENAME, None),
    ("parse_trending_date", staging.parse_trending_date_report, sql.PARSE_TRENDING_DATE, None),
    ("bad_date_report", staging.bad_date_report, sql.BAD_DATE_REPORT, None),
    ("null_token_normalize", staging.null_token_normalize, sql.NULL_TOKEN_NORMALIZE, None),
    ("raw_duplicate_records", staging.raw_duplicate_records, sql.RAW_DUPLICATE_RECORDS, None),
    ("category_json_flatten", staging.category_json_flatten, sql.CATEGORY_JSON_FLATTEN, None),
    ("multi_source_union", staging.multi_source_union, sql.MULTI_SOURCE_UNION, None),
    ("snapshot_inventory", staging.snapshot_inventory, sql.SNAPSHOT_INVENTORY, None),
    ("surrogate_keys", warehouse.surrogate_keys, sql.SURROGATE_KEYS, None),
    ("unique_key_check", warehouse.unique_key_check, sql.UNIQUE_KEY_CHECK, None),
    ("file_quarantine", staging.file_quarantine, sql.FILE_QUARANTINE, ["source_file", "bad_rows"]),
    ("dim_channel_build", warehouse.dim_channel_build, sql.DIM_CHANNEL_BUILD, None),
    ("dim_category_build", warehouse.dim_category_build, sql.DIM_CATEGORY_BUILD, None),
    ("dim_video_build", warehouse.dim_video_build, sql.DIM_VIDEO_BUILD, None),
    ("dim_time_build", warehouse.dim_time_build, sql.DIM_TIME_BUILD, None),
    ("fact_views_build", warehouse.fact_views_build, sql.FACT_VIEWS_BUILD, None),
    ("trending_star_view", warehouse.trending_star_view, sql.TRENDING_STAR_VIEW, None),
    ("daily_views_by_category", reports.daily_views_by_category, sql.DAILY_VIEWS_BY_CATEGORY, None),
    ("trending_streaks", reports.trending_streaks, sql.TRENDING_STREAKS, None),
    ("category_list_check", staging.category_list_check, sql.CATEGORY_LIST_CHECK, None),
    ("category_enrich", warehouse.category_enrich, sql.CATEGORY_ENRICH, None),
    ("unmapped_category_report", staging.unmapped_category_report, sql.UNMAPPED_CATEGORY_REPORT, None),
    ("distinct_rows", warehouse.distinct_rows, sql.DISTINCT_ROWS, None),
    ("channel_key_lookup", warehouse.channel_key_lookup, sql.CHANNEL_KEY_LOOKUP, None),
    ("category_gate", warehouse.category_gate, sql.CATEGORY_GATE, None),
    ("category_gate_arrival", warehouse.category_gate_arrival, sql.CATEGORY_GATE_ARRIVAL, None),
    ("first_per_key", warehouse.first_per_key, sql.FIRST_PER_KEY, None),
    ("video_key_lookup", warehouse.video_key_lookup, sql.VIDEO_KEY_LOOKUP, None),
    ("required_columns_filter", warehouse.required_columns_filter, sql.REQUIRED_COLUMNS_FILTER, None),
    ("load_funnel", warehouse.load_funnel, sql.LOAD_FUNNEL, None),
    ("fact_conflict_report", warehouse.fact_conflict_report, sql.FACT_CONFLICT_REPORT, None),
    ("late_rows_report", reports.late_rows_report, sql.LATE_ROWS_REPORT, None),
    ("cross_country_videos", reports.cross_country_videos, sql.CROSS_COUNTRY_VIDEOS, None),
    ("category_share_by_country", reports.category_share_by_country, sql.CATEGORY_SHARE_BY_COUNTRY, None),
    ("video_trend_summary", reports.video_trend_summary, sql.VIDEO_TREND_SUMMARY, None),
    ("views_day_over_day", reports.views_day_over_day, sql.VIEWS_DAY_OVER_DAY, None),
    ("channel_trending_leaderboard", reports.channel_trending_leaderboard, sql.CHANNEL_TRENDING_LEADERBOARD, None),
    ("time_to_trend", reports.time_to_trend, sql.TIME_TO_TREND, None),
    ("engagement_by_category", reports.engagement_by_category, sql.ENGAGEMENT_BY_CATEGORY, None),
    ("foreign_key_check", warehouse.foreign_key_check, sql.FOREIGN_KEY_CHECK, None),
    ("video_attribute_drift", reports.video_attribute_drift, sql.VIDEO_ATTRIBUTE_DRIFT, None),
    ("conform_schema", staging.conform_schema, sql.CONFORM_SCHEMA, None),
    ("fact_views_by_country", warehouse.fact_views_by_country, sql.FACT_VIEWS_BY_COUNTRY, None),
    ("insert_if_absent", warehouse.insert_if_absent, sql.INSERT_IF_ABSENT, None),
    ("country_overlap", reports.country_overlap, sql.COUNTRY_OVERLAP, None),
    ("tag_trends", reports.tag_trends, sql.TAG_TRENDS, None),
    ("daily_country_chart", reports.daily_country_chart, sql.DAILY_COUNTRY_CHART, None),
    ("channel_growth", reports.channel_growth, sql.CHANNEL_GROWTH, None),
    ("record_trace", warehouse.record_trace, sql.RECORD_TRACE, None),
    ("video_history_load", staging.video_history_load, sql.VIDEO_HISTORY_LOAD, None),
    ("publish_history", staging.publish_history, sql.PUBLISH_HISTORY, None),
]


@pytest.mark.parametrize("name,job,query,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, query, columns):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), query, columns)


def test_stage_archive_matches_sql(spark, sf001):
    assert_same(staging.stage_archive(spark, sf001), duck(sf001), sql.STAGE_ARCHIVE)
