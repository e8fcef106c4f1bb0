"""Reports over staged rows and over the loaded warehouse.

Each function takes DataFrames and returns a DataFrame; grouping uses
partial aggregation, windows are partitioned by video or month, and the
only per-group collections are bounded by small domains (countries,
category ids, files of one country and day, spellings of one channel).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.functions.text import is_missing, iso_to_utc, parse_trending_date
from trendhouse.operators.dedup import first_per_key
from trendhouse.schemas import SOURCE_ORDER


# --- the star view ---------------------------------------------------------

def star_view(facts: DataFrame, videos: DataFrame, channels: DataFrame,
              categories: DataFrame, dates: DataFrame) -> DataFrame:
    """Every fact with its video, channel, category and calendar attributes."""
    v = videos.select("video_sk", "video_id", "title", "channel_id",
                      F.col("category_id").cast("int").alias("category_id"))
    ch = channels.where(F.col("channel_id").isNotNull()).select("channel_id", "channel_title")
    cat = categories.select(F.col("category_id").cast("int").alias("category_id"), "category_name")
    d = dates.select("trending_date", "day_of_week")
    joined = (facts.join(v, "video_sk", "left")
              .join(ch, "channel_id", "left")
              .join(cat, "category_id", "left")
              .join(d, "trending_date", "left"))
    return joined.select("video_sk", "video_id", "title", "channel_title", "category_id",
                         "category_name", "trending_date", "day_of_week", "views", "likes",
                         "dislikes", "comment_count", "country_code")


def facts_with_video(facts: DataFrame, videos: DataFrame) -> DataFrame:
    v = videos.select("video_sk", "video_id", "channel_id", "publish_time",
                      F.col("category_id").cast("int").alias("category_id"))
    return facts.join(v, "video_sk", "left")


def daily_views_by_category(facts: DataFrame, videos: DataFrame, categories: DataFrame) -> DataFrame:
    per = (facts_with_video(facts, videos).groupBy("trending_date", "category_id")
           .agg(F.count(F.lit(1)).alias("videos"), F.sum("views").alias("views")))
    cat = categories.select(F.col("category_id").cast("int").alias("category_id"), "category_name")
    return per.join(cat, "category_id", "left").select(
        "trending_date", "category_id", "category_name", "videos", "views")


def video_trend_summary(facts: DataFrame, videos: DataFrame) -> DataFrame:
    """First and last day, days trended, and the peak views with its earliest day."""
    per = facts.groupBy("video_sk").agg(
        F.min("trending_date").alias("first_date"), F.max("trending_date").alias("last_date"),
        F.count(F.lit(1)).alias("trending_days"),
        F.max(F.struct("views", F.negative(F.unix_date("trending_date")).alias("neg"))).alias("_peak"))
    v = videos.select("video_sk", "video_id")
    return per.join(v, "video_sk", "left").select(
        "video_sk", "video_id", "first_date", "last_date", "trending_days",
        F.col("_peak.views").alias("peak_views"),
        F.date_from_unix_date(F.negative("_peak.neg")).alias("peak_date"))


def views_day_over_day(facts: DataFrame) -> DataFrame:
    w = Window.partitionBy("video_sk").orderBy("trending_date")
    prev_date = F.lag("trending_date").over(w)
    prev_views = F.lag("views").over(w)
    return facts.select(
        "video_sk", "trending_date", prev_date.alias("prev_date"),
        F.date_diff("trending_date", prev_date).alias("gap_days"),
        (F.col("views") - prev_views).alias("views_change"))


def channel_leaderboard(facts: DataFrame, videos: DataFrame, channels: DataFrame,
                        top: int = 10) -> DataFrame:
    """Top channels per calendar month by distinct trending videos."""
    fv = facts_with_video(facts, videos).where(F.col("channel_id").isNotNull())
    ch = channels.where(F.col("channel_title").isNotNull()).select("channel_id", "channel_title")
    rows = fv.join(ch, "channel_id").select(
        F.year("trending_date").alias("year"), F.month("trending_date").alias("month"),
        "channel_title", "video_sk")
    per = rows.groupBy("year", "month", "channel_title").agg(
        F.count_distinct("video_sk").alias("videos"))
    w = Window.partitionBy("year", "month").orderBy(F.desc("videos"), F.asc("channel_title"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("year", "month", "rank", "channel_title", "videos")


def time_to_trend(facts: DataFrame, videos: DataFrame) -> DataFrame:
    first = facts.groupBy("video_sk").agg(F.min("trending_date").alias("first_date"))
    v = videos.select("video_sk", F.to_date("publish_time").alias("publish_date"))
    return first.join(v, "video_sk", "left").select(
        "video_sk", "publish_date", "first_date",
        F.date_diff("first_date", "publish_date").alias("days_to_trend"))


def trending_streaks(facts: DataFrame) -> DataFrame:
    """Maximal runs of consecutive fact days per video (gaps and islands)."""
    w = Window.partitionBy("video_sk").orderBy("trending_date")
    days = facts.select("video_sk", "trending_date").distinct()
    island = F.date_sub("trending_date", F.row_number().over(w).cast("int"))
    runs = days.withColumn("_island", island).groupBy("video_sk", "_island").agg(
        F.min("trending_date").alias("streak_start"), F.max("trending_date").alias("streak_end"))
    return runs.select("video_sk", "streak_start", "streak_end",
                       (F.date_diff("streak_end", "streak_start") + 1).alias("days"))


def engagement_by_category(facts: DataFrame, videos: DataFrame) -> DataFrame:
    fv = facts_with_video(facts, videos)

    def ratio(measure: str) -> F.Column:
        num = F.sum(F.when(F.col(measure).isNotNull(), F.col(measure)))
        den = F.sum(F.when(F.col(measure).isNotNull(), F.col("views")))
        return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))

    return fv.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), ratio("likes").alias("like_ratio"),
        ratio("dislikes").alias("dislike_ratio"), ratio("comment_count").alias("comment_ratio"))


def views_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of daily views per country (rank error about 1/accuracy)."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return facts.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "country_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def tags_of(tags: F.Column) -> F.Column:
    """Distinct tags of a text such as ``"a"|"b"``; none for a null text and for ``[none]``."""
    parts = F.transform(F.split(tags, r"\|", -1), lambda part: F.regexp_replace(part, r'^"|"\z', ""))
    return F.when(tags != "[none]", F.array_distinct(F.filter(parts, lambda part: part != "")))


def video_months(facts: DataFrame) -> DataFrame:
    """Views of each video in each month, one small row for its days, and whether it is the video's first month."""
    per = facts.groupBy("video_sk", F.trunc("trending_date", "month").alias("_month")).agg(F.sum("views").alias("views"))
    first = F.min("_month").over(Window.partitionBy("video_sk"))
    return per.select("video_sk", F.year("_month").alias("year"), F.month("_month").alias("month"), "views",
                      (F.col("_month") == first).alias("is_first"))


def tag_trends(facts: DataFrame, videos: DataFrame) -> DataFrame:
    """Videos and views per tag and month; a tag repeated on one video counts once."""
    tagged = videos.select("video_sk", F.explode(tags_of(F.col("tags"))).alias("tag"))
    return video_months(facts).join(tagged, "video_sk").groupBy("tag", "year", "month").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").alias("views"))


def channel_growth(facts: DataFrame, videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Videos that trended for the first time, and views of all trending videos, per channel and month."""
    owned = videos.where("channel_id IS NOT NULL").select("video_sk", "channel_id")
    per = video_months(facts).join(owned, "video_sk").groupBy("channel_id", "year", "month").agg(
        F.count_if("is_first").alias("new_videos"), F.sum("views").alias("views"))
    return per.join(channels.select("channel_id", "channel_title"), "channel_id", "left").select(
        "channel_id", "year", "month", "channel_title", "new_videos", "views")


# --- reports over staged rows -----------------------------------------------

def dated(rows: DataFrame) -> DataFrame:
    """Rows with a valid trending date, parsed into ``date``."""
    return rows.withColumn("date", parse_trending_date("trending_date")).where(F.col("date").isNotNull())


def cross_country_videos(accepted: DataFrame) -> DataFrame:
    rows = dated(accepted.where(F.col("video_id").isNotNull()))
    first = F.min_by("country_code", F.struct("date", *SOURCE_ORDER))
    per = rows.groupBy("video_id").agg(
        F.count_distinct("country_code").alias("countries"),
        F.array_sort(F.collect_set("country_code")).alias("country_list"),
        first.alias("first_country"))
    return per.where(F.col("countries") >= 2)


def country_overlap(accepted: DataFrame) -> DataFrame:
    """Videos that two countries share, and where these trended first, for every pair of countries.

    A video has one start per country, so the pairs it adds to are bounded by the number of countries.
    """
    starts = (dated(accepted.where(F.col("video_id").isNotNull())).groupBy("video_id", "country_code")
              .agg(F.min("date").alias("start")))
    totals = starts.groupBy("country_code").agg(F.count(F.lit(1)).alias("videos"))
    places = F.sort_array(F.collect_list(F.struct("country_code", "start")))

    def pairs_of(places: str) -> F.Column:
        """Each country with each of those after it."""
        return F.flatten(F.transform(places, lambda a, i: F.transform(
            F.slice(places, i + 2, F.size(places)), lambda b: F.struct(a.alias("a"), b.alias("b")))))

    shared = (starts.groupBy("video_id").agg(places.alias("places")).select(F.explode(pairs_of("places")).alias("pair"))
              .groupBy(F.col("pair.a.country_code").alias("country_a"), F.col("pair.b.country_code").alias("country_b"))
              .agg(F.count(F.lit(1)).alias("shared"), F.count_if(F.col("pair.a.start") < F.col("pair.b.start")).alias("a_first"),
                   F.count_if(F.col("pair.a.start") > F.col("pair.b.start")).alias("b_first")))
    every = totals.agg(F.sort_array(F.collect_list(F.struct("country_code", "videos"))).alias("countries"))
    every = every.select(F.explode(pairs_of("countries")).alias("pair")).select(
        F.col("pair.a.country_code").alias("country_a"), F.col("pair.b.country_code").alias("country_b"),
        (F.col("pair.a.videos") + F.col("pair.b.videos")).alias("both"))
    return every.join(shared, ["country_a", "country_b"], "left").na.fill(0, ["shared", "a_first", "b_first"]).select(
        "country_a", "country_b", "shared", "a_first", "b_first", (F.col("shared") - F.col("a_first") - F.col("b_first")).alias("same_day"),
        (F.col("shared") / (F.col("both") - F.col("shared"))).alias("similarity"))


def daily_country_chart(accepted: DataFrame, top: int = 10) -> DataFrame:
    """The most viewed videos per day and country, with the rank that each had there the day before.

    All videos are ranked before the chart is cut, so the previous rank may lie below it.
    """
    rows = dated(accepted.where("video_id IS NOT NULL AND views IS NOT NULL"))
    first = first_per_key(rows, ["video_id", "date", "country_code"], ["snapshot_date", "source_file", "source_row"], ["title", "views"])
    place = Window.partitionBy("date", "country_code").orderBy(F.desc("views"), "video_id")
    ranked = first.withColumn("rank", F.row_number().over(place))
    before = F.lag(F.struct("date", "rank")).over(Window.partitionBy("country_code", "video_id").orderBy("date"))
    chart = ranked.withColumn("_before", before).where(F.col("rank") <= top)
    return chart.select(F.col("date").alias("trending_date"), "country_code", "rank", "video_id", "title", "views",
                        F.when(F.col("_before.date") == F.date_sub("date", 1), F.col("_before.rank")).alias("previous_rank"))


def load_funnel(accepted: DataFrame, videos: DataFrame) -> DataFrame:
    """Per accepted file: rows read, with a valid date, joined to a video and complete; fact keys and videos."""
    known = videos.where("video_id IS NOT NULL").select("video_id", F.lit(True).alias("_joined"))
    rows = accepted.withColumn("_date", parse_trending_date("trending_date")).join(known, "video_id", "left")
    complete = F.col("_joined") & F.col("_date").isNotNull() & F.col("views").isNotNull()
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count("_date").alias("valid_dates"), F.count("_joined").alias("joined"),
        F.count_if(complete).alias("complete"), F.count_distinct(F.when(complete, F.struct("video_id", "_date"))).alias("fact_keys"),
        F.count_distinct("video_id").alias("videos"))


def late_rows_report(accepted: DataFrame) -> DataFrame:
    rows = dated(accepted).withColumn("_lag", F.date_diff("snapshot_date", "date"))
    late = F.col("_lag") > 1
    return rows.groupBy("snapshot_date", "country_code").agg(
        F.count(F.lit(1)).alias("dated"), F.count_if(late).alias("late"),
        F.max(F.when(late, F.col("_lag"))).cast("int").alias("max_lag_days"))


def category_share_by_country(accepted: DataFrame) -> DataFrame:
    per = accepted.groupBy("country_code", "category_name").agg(F.count(F.lit(1)).alias("rows"))
    totals = accepted.groupBy("country_code").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(totals, "country_code").select(
        "country_code", "category_name", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def approx_distinct_videos_daily(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct videos per day and country (rsd 1%)."""
    return dated(accepted).groupBy(F.col("date").alias("trending_date"), "country_code").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("approx_videos"),
        F.count(F.lit(1)).alias("rows"))


def video_attribute_drift(accepted: DataFrame, stored_videos: DataFrame) -> DataFrame:
    rows = accepted.where(F.col("video_id").isNotNull())
    per = rows.groupBy("video_id").agg(
        F.count_distinct("title").alias("titles"),
        F.min_by("title", F.when(F.col("title").isNotNull(), F.struct(*SOURCE_ORDER))).alias("first_title"))
    stored = (stored_videos.where(F.col("video_id").isNotNull())
              .select("video_id", F.col("title").alias("stored_title")))
    joined = per.join(stored, "video_id", "left")
    drift = (F.col("titles") > 1) | (F.col("stored_title").isNotNull() & (
        F.col("first_title").isNull() | (F.col("stored_title") != F.col("first_title"))))
    return joined.where(drift).select("video_id", "titles", "first_title", "stored_title")


def channel_title_variants(raw: DataFrame, stored_channels: DataFrame) -> DataFrame:
    """Titles equal after trimming white space and lower-casing, kept apart by exact matching."""
    raw_titles = (raw.where(F.col("channel_title").isNotNull()).groupBy("channel_title")
                  .agg(F.count(F.lit(1)).alias("rows")))
    stored = (stored_channels.where(F.col("channel_title").isNotNull())
              .select("channel_title").distinct().withColumn("rows", F.lit(0).cast("bigint")))
    titles = raw_titles.unionByName(stored).groupBy("channel_title").agg(F.sum("rows").alias("rows"))
    folded = F.lower(F.regexp_replace("channel_title", r"(?U)^\s+|\s+$", ""))
    per = titles.withColumn("folded", folded).groupBy("folded").agg(
        F.array_sort(F.collect_list("channel_title")).alias("variants"), F.sum("rows").alias("rows"))
    return per.where(F.size("variants") >= 2).select("folded", "variants", "rows")


def first_row_per_video_day(accepted: DataFrame) -> DataFrame:
    rows = dated(accepted.where(F.col("video_id").isNotNull()))
    first = first_per_key(rows, ["video_id", "date"], SOURCE_ORDER,
                          ["source_file", "source_row", "views", "title"])
    return first.select("video_id", F.col("date").alias("trending_date"), "source_file",
                        "source_row", "views", "title")


def bad_date_report(raw: DataFrame) -> DataFrame:
    missing = is_missing("trending_date")
    bad = ~missing & parse_trending_date("trending_date").isNull()
    per = raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"),
        F.count_if(bad).alias("bad"), F.min(F.when(bad, F.col("trending_date"))).alias("example"))
    return per.where((F.col("missing") > 0) | (F.col("bad") > 0))


def conversion_report(raw: DataFrame) -> DataFrame:
    """Per target column: present values and present values that fail to convert."""
    from trendhouse.functions.text import null_if_missing, to_flag, to_integer
    from trendhouse.schemas import FLAG_FIELDS, INTEGER_FIELDS
    targets = [("publish_time", "timestamp_ntz", lambda c: iso_to_utc(c))]
    targets += [(n, t.simpleString(), (lambda t: lambda c: to_integer(c, t))(t))
                for n, t in INTEGER_FIELDS.items()]
    targets += [(n, "boolean", to_flag) for n in FLAG_FIELDS]
    aggs = []
    for name, _, conv in targets:
        present = null_if_missing(name).isNotNull()
        aggs += [F.count_if(present).alias(f"{name}__p"),
                 F.count_if(present & conv(F.col(name)).isNull()).alias(f"{name}__f")]
    wide = raw.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("target_type"),
                 F.col(f"{n}__p").alias("present"), F.col(f"{n}__f").alias("failed"))
        for n, t, _ in targets]))
    return wide.select(stacked.alias("s")).select("s.*")
