"""Forecast a trending video's views on its next trending day.

Views of a video scatter around a curve that rises ever more slowly.  So the model learns how far the
logarithm of the views moves from one trending day to the next, from how long the video has trended, how it
moved last time and how far it stands from its mean so far: an outlier tends to be followed by a return.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Date = str | dt.date
FEATURES = ["newness", "last_move", "above_mean"]


def with_past(facts: DataFrame) -> DataFrame:
    """Facts that have an earlier one of the same video, with what is known from the earlier ones."""
    order = Window.partitionBy("video_sk").orderBy("trending_date")
    past = order.rowsBetween(Window.unboundedPreceding, -1)
    level = F.log1p("views")
    rows = facts.select(
        "video_sk", "trending_date", "views", F.lag("views").over(order).alias("last_views"),
        F.count("views").over(past).alias("days"), F.avg(level).over(past).alias("mean"),
        F.lag(level, 2).over(order).alias("before_last")).where("last_views IS NOT NULL")
    last = F.log1p("last_views")
    return rows.select("video_sk", "trending_date", "views", "last_views", (1 / F.col("days")).alias("newness"),
                       F.coalesce(last - F.col("before_last"), F.lit(0.0)).alias("last_move"), (last - F.col("mean")).alias("above_mean"))


def forecast_views(facts: DataFrame, test_from: Date, forecast_date: Date) -> DataFrame:
    """Forecasts for the known days from ``test_from`` on, and for ``forecast_date``.

    One row per fact before ``forecast_date`` whose video has an earlier fact, and one, with null ``views``, per
    video that trended on the day before it.  The model learns from facts before ``test_from`` only; if there
    are none to learn from, the last known views are the forecast.
    """
    start, end = (F.lit(date).cast("date") for date in (test_from, forecast_date))
    known = facts.select("video_sk", "trending_date", "views").where(F.col("trending_date") < end)
    still_on = known.where(F.col("trending_date") == F.date_sub(end, 1))
    asked = still_on.select("video_sk", end.alias("trending_date"), F.lit(None).cast("long").alias("views"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_past(known.unionByName(asked)))
    past = rows.where((F.col("trending_date") < start) & F.col("views").isNotNull()).withColumn(
        "move", F.log1p("views") - F.log1p("last_views"))
    later = rows.where(F.col("trending_date") >= start)
    if past.isEmpty():
        scored = later.withColumn("next_move", F.lit(0.0))
    else:
        scored = LinearRegression(labelCol="move", predictionCol="next_move", regParam=1e-4).fit(past).transform(later)
    forecast = F.greatest(F.expm1(F.log1p("last_views") + F.col("next_move")), F.lit(0.0))
    return scored.select("video_sk", "trending_date", "views", "last_views", forecast.alias("predicted_views"))
