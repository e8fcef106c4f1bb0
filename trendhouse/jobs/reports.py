"""Analytical reports over the loaded warehouse and the accepted staged rows.

The loaded warehouse is the delivered state plus what a load of the raw
archive adds, computed in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendhouse.jobs import common
from trendhouse.jobs.warehouse import loaded_tables
from trendhouse.plans import reports
from trendhouse.plans.forecast import forecast_views


def daily_views_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = loaded_tables(spark, data_dir, "fact_views", "dim_video", "dim_category")
    return reports.daily_views_by_category(t["fact_views"], t["dim_video"], t["dim_category"])


def video_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = common.batch(spark, data_dir)
    return reports.video_trend_summary(b.loaded("fact_views"), b.video_keys)


def views_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.views_day_over_day(loaded_tables(spark, data_dir, "fact_views")["fact_views"])


def channel_trending_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = loaded_tables(spark, data_dir, "fact_views", "dim_video", "dim_channel")
    return reports.channel_leaderboard(t["fact_views"], t["dim_video"], t["dim_channel"])


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = loaded_tables(spark, data_dir, "fact_views", "dim_video")
    return reports.time_to_trend(t["fact_views"], t["dim_video"])


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trending_streaks(loaded_tables(spark, data_dir, "fact_views")["fact_views"])


def engagement_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = loaded_tables(spark, data_dir, "fact_views", "dim_video")
    return reports.engagement_by_category(t["fact_views"], t["dim_video"])


def approx_views_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.views_quantiles(loaded_tables(spark, data_dir, "fact_views")["fact_views"])


def cross_country_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_country_videos(common.batch(spark, data_dir).accepted)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rows_report(common.batch(spark, data_dir).accepted)


def category_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_share_by_country(common.batch(spark, data_dir).accepted)


def approx_distinct_videos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_videos_daily(common.batch(spark, data_dir).accepted)


def video_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    b = common.batch(spark, data_dir)
    return reports.video_attribute_drift(b.accepted, b.stored["dim_video"])


def channel_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = common.stored_tables(spark, data_dir)["dim_channel"]
    return reports.channel_title_variants(common.raw_rows(spark, data_dir), stored)


def country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_overlap(common.batch(spark, data_dir).accepted)


def daily_country_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_country_chart(common.batch(spark, data_dir).accepted)


def tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    b = common.batch(spark, data_dir)
    return reports.tag_trends(b.loaded("fact_views"), b.loaded("dim_video"))


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    b = common.batch(spark, data_dir)
    return reports.channel_growth(b.loaded("fact_views"), b.loaded("dim_video"), b.loaded("dim_channel"))


def views_forecast(spark: SparkSession, data_dir: str, test_from: str = "2025-05-01",
                   forecast_date: str = "2025-06-01") -> DataFrame:
    """Forecasts of next-day views, for days that are known and for the day after the last drops."""
    return forecast_views(common.batch(spark, data_dir).loaded("fact_views"), test_from, forecast_date)


def category_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested categories, learned from named rows, for rows with an unlisted or missing category."""
    from trendhouse.plans.category_model import suggest_categories
    return suggest_categories(common.batch(spark, data_dir).accepted)
