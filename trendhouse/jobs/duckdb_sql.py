"""Independent DuckDB SQL stating what several jobs return.

Each constant is a complete query over the delivered tables registered as
views under their own names (``trending_rows``, ``category_lists``,
``wh_channel`` ...).  Tests run it next to the Spark job and compare.
The shared ``WITH`` prefix restates staging, quarantine and the loaded
dimensions in SQL terms, written separately from the Spark code.
"""

MISSING = "('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>', '#N/A')"
ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def _clean(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN {MISSING} THEN NULL ELSE {c} END"


def _int(c: str, t: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS {t}) END")


def _flag(c: str) -> str:
    return f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _iso(c: str) -> str:
    local = (f"TRY_CAST(regexp_extract({c}, '{ISO}', 1) || ' ' || regexp_extract({c}, '{ISO}', 2)"
             f" || regexp_extract({c}, '{ISO}', 3) AS TIMESTAMP)")
    zone = f"regexp_extract({c}, '{ISO}', 4)"
    digits = f"regexp_replace({zone}, '[^0-9]', '', 'g')"
    minutes = f"(TRY_CAST(substr({digits}, 1, 2) AS INT) * 60 + TRY_CAST(substr({digits}, 3, 2) AS INT))"
    offset = (f"CASE WHEN {zone} IN ('', 'Z') THEN 0 WHEN starts_with({zone}, '-') "
              f"THEN -{minutes} ELSE {minutes} END")
    return (f"CASE WHEN regexp_matches({c}, '{ISO}') "
            f"THEN {local} - to_minutes(CAST({offset} AS BIGINT)) END")


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}') "
            f"THEN CAST(try_strptime('20' || {c}, '%Y.%d.%m') AS DATE) END")


_TEXT = ["video_id", "trending_date", "title", "channel_title", "category_id", "publish_time", "tags",
         "views", "likes", "dislikes", "comment_count", "thumbnail_link", "comments_disabled",
         "ratings_disabled", "video_error_or_removed", "description"]
_INTS = {"category_id": "INTEGER", "views": "BIGINT", "likes": "BIGINT", "dislikes": "BIGINT",
         "comment_count": "BIGINT"}
_FLAGS = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]

_clean_cols = ",\n    ".join(f"{_clean(c)} AS {c}" for c in _TEXT)
_typed_cols = ",\n    ".join(
    [f"{_int(c, t)} AS {c}" for c, t in _INTS.items()] + [f"{_flag(c)} AS {c}" for c in _FLAGS])
_fail = " OR ".join(
    [f"({c} IS NOT NULL AND {_int(c, t)} IS NULL)" for c, t in _INTS.items()]
    + [f"({c} IS NOT NULL AND {_flag(c)} IS NULL)" for c in _FLAGS]
    + [f"(publish_time IS NOT NULL AND {_iso('publish_time')} IS NULL)"])

# Staged rows, quarantined files and accepted rows of the raw archive.
STAGED_CTE = f"""
WITH cleaned AS (
  SELECT file_name AS source_file, line_no AS source_row,
    CAST(strptime(regexp_extract(file_name, '([0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}})', 1), '%Y_%m_%d') AS DATE)
      AS snapshot_date,
    substr(file_name, 1, 2) AS country_code,
    {_clean_cols}
  FROM trending_rows
), typed AS (
  SELECT source_file, source_row, snapshot_date, country_code, video_id, trending_date, title,
    channel_title, publish_time, tags, thumbnail_link, description,
    {_typed_cols},
    ({_fail}) AS bad
  FROM cleaned
), list_items AS (
  SELECT regexp_extract(file_name, '^(.*)_category_id\\.json$', 1) AS list_country,
         unnest(items) AS item, generate_subscripts(items, 1) AS pos
  FROM category_lists
), names AS (
  SELECT list_country, category_id, category_name FROM (
    SELECT list_country, TRY_CAST(item.id AS INTEGER) AS category_id, item.snippet.title AS category_name,
           row_number() OVER (PARTITION BY list_country, TRY_CAST(item.id AS INTEGER) ORDER BY pos DESC) AS rn
    FROM list_items WHERE list_country <> '' AND TRY_CAST(item.id AS INTEGER) IS NOT NULL)
  WHERE rn = 1
), staged AS (
  SELECT t.*, n.category_name FROM typed t
  LEFT JOIN names n ON n.list_country = t.country_code AND n.category_id = t.category_id
), quarantined AS (
  SELECT source_file, count(*) AS bad_rows FROM staged WHERE bad GROUP BY source_file
), accepted AS (
  SELECT * FROM staged WHERE source_file NOT IN (SELECT source_file FROM quarantined)
)"""

FILE_QUARANTINE = STAGED_CTE + """
SELECT source_file, bad_rows FROM quarantined
"""

STAGE_ARCHIVE = STAGED_CTE + """
SELECT source_file, source_row, snapshot_date, country_code, video_id, trending_date, title, channel_title,
       category_id, category_name, publish_time, tags, views, likes, dislikes, comment_count, thumbnail_link,
       comments_disabled, ratings_disabled, video_error_or_removed, description
FROM staged
"""

# What the load adds: new channels, categories, videos, dates and facts.
LOAD_CTE = STAGED_CTE + """,
new_channels AS (
  SELECT (SELECT coalesce(max(channel_id), 0) FROM wh_channel)
           + row_number() OVER (ORDER BY channel_title) AS channel_id,
         channel_title, TIMESTAMP '2025-06-03 00:00:00' AS channel_update_timestamp
  FROM (SELECT DISTINCT channel_title FROM accepted WHERE channel_title IS NOT NULL
        AND channel_title NOT IN (SELECT channel_title FROM wh_channel WHERE channel_title IS NOT NULL))
), new_categories AS (
  SELECT category_id, category_name FROM (
    SELECT category_id, category_name, row_number() OVER (PARTITION BY category_id
           ORDER BY snapshot_date, country_code, source_file, source_row) AS rn
    FROM accepted WHERE category_id IS NOT NULL AND category_name IS NOT NULL)
  WHERE rn = 1 AND category_id NOT IN (SELECT category_id FROM wh_category)
), known_categories AS (
  SELECT category_id FROM wh_category UNION SELECT category_id FROM new_categories
), first_video_rows AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY video_id
           ORDER BY snapshot_date, country_code, source_file, source_row) AS rn
    FROM accepted a WHERE video_id IS NOT NULL AND category_id IN (SELECT category_id FROM known_categories))
  WHERE rn = 1 AND video_id NOT IN (SELECT video_id FROM wh_video WHERE video_id IS NOT NULL)
), all_channels AS (
  SELECT channel_id, channel_title FROM wh_channel UNION ALL SELECT channel_id, channel_title FROM new_channels
), new_videos AS (
  SELECT (SELECT coalesce(max(video_sk), 0) FROM wh_video) + row_number() OVER (ORDER BY video_id) AS video_sk,
         v.video_id, v.title, """ + _iso("v.publish_time") + """ AS publish_time, v.tags, v.thumbnail_link,
         v.description, v.comments_disabled, v.ratings_disabled, v.video_error_or_removed,
         c.channel_id, v.category_id
  FROM first_video_rows v LEFT JOIN all_channels c ON c.channel_title = v.channel_title
), all_videos AS (
  SELECT video_sk, video_id, title, channel_id, CAST(category_id AS INTEGER) AS category_id,
         publish_time, tags FROM wh_video
  UNION ALL SELECT video_sk, video_id, title, channel_id, category_id, publish_time, tags FROM new_videos
), new_dates AS (
  SELECT d AS trending_date, strftime(d, '%a') AS day_of_week, CAST(month(d) AS VARCHAR) AS month,
         CAST(quarter(d) AS VARCHAR) AS quarter, year(d) AS year
  FROM (SELECT DISTINCT """ + _date("trending_date") + """ AS d FROM accepted)
  WHERE d IS NOT NULL AND d NOT IN (SELECT trending_date FROM wh_time)
), candidates AS (
  SELECT * FROM (
    SELECT v.video_sk, """ + _date("a.trending_date") + """ AS trending_date, a.views, a.likes, a.dislikes,
           a.comment_count, a.country_code,
           row_number() OVER (PARTITION BY v.video_sk, """ + _date("a.trending_date") + """
             ORDER BY a.snapshot_date, a.country_code, a.source_file, a.source_row) AS rn
    FROM accepted a JOIN all_videos v ON v.video_id = a.video_id
    WHERE """ + _date("a.trending_date") + """ IS NOT NULL AND a.views IS NOT NULL)
  WHERE rn = 1
), new_facts AS (
  SELECT c.video_sk, c.trending_date, c.views, c.likes, c.dislikes, c.comment_count, c.country_code
  FROM candidates c ANTI JOIN wh_views w ON w.video_sk = c.video_sk AND w.trending_date = c.trending_date
), all_facts AS (
  SELECT video_sk, trending_date, views, likes, dislikes, comment_count, country_code FROM wh_views
  UNION ALL SELECT * FROM new_facts
), all_categories AS (
  SELECT CAST(category_id AS INTEGER) AS category_id, category_name FROM wh_category
  UNION ALL SELECT category_id, category_name FROM new_categories
), all_dates AS (
  SELECT trending_date, day_of_week FROM wh_time UNION ALL SELECT trending_date, day_of_week FROM new_dates
)"""

DIM_CHANNEL_BUILD = LOAD_CTE + "\nSELECT * FROM new_channels"
DIM_CATEGORY_BUILD = LOAD_CTE + "\nSELECT * FROM new_categories"
DIM_VIDEO_BUILD = LOAD_CTE + "\nSELECT * FROM new_videos"
DIM_TIME_BUILD = LOAD_CTE + "\nSELECT * FROM new_dates"
FACT_VIEWS_BUILD = LOAD_CTE + "\nSELECT * FROM new_facts"

TRENDING_STAR_VIEW = LOAD_CTE + """
SELECT f.video_sk, v.video_id, v.title, c.channel_title, v.category_id, k.category_name, f.trending_date,
       d.day_of_week, f.views, f.likes, f.dislikes, f.comment_count, f.country_code
FROM all_facts f LEFT JOIN all_videos v ON v.video_sk = f.video_sk
LEFT JOIN all_channels c ON c.channel_id = v.channel_id
LEFT JOIN all_categories k ON k.category_id = v.category_id
LEFT JOIN all_dates d ON d.trending_date = f.trending_date
"""

DAILY_VIEWS_BY_CATEGORY = LOAD_CTE + """
SELECT f.trending_date, v.category_id, k.category_name, count(*) AS videos, sum(f.views) AS views
FROM all_facts f LEFT JOIN all_videos v ON v.video_sk = f.video_sk
LEFT JOIN all_categories k ON k.category_id = v.category_id
GROUP BY ALL
"""

TRENDING_STREAKS = LOAD_CTE + """
SELECT video_sk, min(trending_date) AS streak_start, max(trending_date) AS streak_end,
       CAST(max(trending_date) - min(trending_date) + 1 AS INTEGER) AS days
FROM (SELECT video_sk, trending_date,
             trending_date - CAST(row_number() OVER (PARTITION BY video_sk ORDER BY trending_date) AS INTEGER) AS g
      FROM (SELECT DISTINCT video_sk, trending_date FROM all_facts))
GROUP BY video_sk, g
"""

COUNTRY_FROM_FILENAME = """
SELECT file_name, substr(file_name, 1, 2) AS country_code, count(*) AS rows
FROM trending_rows GROUP BY file_name
"""

PARSE_TRENDING_DATE = f"""
SELECT trending_date, {_date('trending_date')} AS parsed, count(*) AS rows
FROM trending_rows GROUP BY trending_date
"""

BAD_DATE_REPORT = f"""
SELECT file_name, count(*) AS rows,
       count(*) FILTER (WHERE trending_date IS NULL OR trending_date IN {MISSING}) AS missing,
       count(*) FILTER (WHERE NOT (trending_date IS NULL OR trending_date IN {MISSING})
                        AND {_date('trending_date')} IS NULL) AS bad,
       min(trending_date) FILTER (WHERE NOT (trending_date IS NULL OR trending_date IN {MISSING})
                        AND {_date('trending_date')} IS NULL) AS example
FROM trending_rows GROUP BY file_name HAVING missing > 0 OR bad > 0
"""

NULL_TOKEN_NORMALIZE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls_before, "
    f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN {MISSING}) AS nulls_after FROM trending_rows"
    for c in _TEXT)

RAW_DUPLICATE_RECORDS = """
SELECT file_name, line_no, count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM trending_rows t GROUP BY file_name, line_no HAVING count(*) > 1
"""

CATEGORY_JSON_FLATTEN = """
WITH items AS (
  SELECT substr(file_name, 1, 2) AS country_code, unnest(items) AS item, generate_subscripts(items, 1) AS pos
  FROM category_lists
)
SELECT country_code, category_id, category_name, assignable FROM (
  SELECT country_code, TRY_CAST(item.id AS INTEGER) AS category_id, item.snippet.title AS category_name,
         item.snippet.assignable AS assignable,
         row_number() OVER (PARTITION BY country_code, TRY_CAST(item.id AS INTEGER) ORDER BY pos DESC) AS rn
  FROM items WHERE TRY_CAST(item.id AS INTEGER) IS NOT NULL)
WHERE rn = 1
"""

MULTI_SOURCE_UNION = """
SELECT CAST(strptime(regexp_extract(file_name, '([0-9]{4}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d') AS DATE)
         AS snapshot_date,
       substr(file_name, 1, 2) AS country_code, list_sort(list(DISTINCT file_name)) AS files,
       count(*) AS rows, min(file_name) AS first_file
FROM trending_rows GROUP BY ALL
"""

SURROGATE_KEYS = f"""
SELECT video_id, (SELECT coalesce(max(video_sk), 0) FROM wh_video) + row_number() OVER (ORDER BY video_id)
         AS video_sk
FROM (SELECT DISTINCT video_id FROM trending_rows
      WHERE NOT (video_id IS NULL OR video_id IN {MISSING})
        AND video_id NOT IN (SELECT video_id FROM wh_video WHERE video_id IS NOT NULL))
"""

UNIQUE_KEY_CHECK = """
SELECT 'wh_channel.channel_id' AS check_name,
  (SELECT count(*) FROM (SELECT channel_id FROM wh_channel WHERE channel_id IS NOT NULL
                         GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT count(*) FROM wh_channel WHERE channel_id IS NULL) AS null_keys
UNION ALL SELECT 'wh_category.category_id',
  (SELECT count(*) FROM (SELECT category_id FROM wh_category WHERE category_id IS NOT NULL
                         GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM wh_category WHERE category_id IS NULL)
UNION ALL SELECT 'wh_video.video_sk',
  (SELECT count(*) FROM (SELECT video_sk FROM wh_video WHERE video_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM wh_video WHERE video_sk IS NULL)
UNION ALL SELECT 'wh_time.trending_date',
  (SELECT count(*) FROM (SELECT trending_date FROM wh_time WHERE trending_date IS NOT NULL
                         GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM wh_time WHERE trending_date IS NULL)
UNION ALL SELECT 'wh_views.video_sk+trending_date',
  (SELECT count(*) FROM (SELECT video_sk, trending_date FROM wh_views
                         WHERE video_sk IS NOT NULL AND trending_date IS NOT NULL
                         GROUP BY 1, 2 HAVING count(*) > 1)),
  (SELECT count(*) FROM wh_views WHERE video_sk IS NULL OR trending_date IS NULL)
UNION ALL SELECT 'wh_channel.channel_title',
  (SELECT count(*) FROM (SELECT channel_title FROM wh_channel WHERE channel_title IS NOT NULL
                         GROUP BY 1 HAVING count(*) > 1)), 0
UNION ALL SELECT 'wh_video.video_id',
  (SELECT count(*) FROM (SELECT video_id FROM wh_video WHERE video_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  0
"""

SNAPSHOT_INVENTORY = """
WITH f AS (
  SELECT file_name, substr(file_name, 1, 2) AS country,
         CAST(strptime(regexp_extract(file_name, '([0-9]{4}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d') AS DATE) AS d,
         count(*) AS rows, min(file_modified) AS first, max(file_modified) AS last
  FROM trending_rows GROUP BY file_name
), every AS (SELECT DISTINCT country FROM f)
SELECT d AS snapshot_date, count(DISTINCT country) AS countries, count(*) AS files, sum(rows) AS rows,
       min(first) AS first_landed, max(last) AS last_landed,
       (SELECT coalesce(list_sort(list(e.country)), []) FROM every e
        WHERE e.country NOT IN (SELECT country FROM f f2 WHERE f2.d = f.d)) AS missing
FROM f GROUP BY d
"""

_VALID = _date("trending_date")
_ORDER = "snapshot_date, country_code, source_file, source_row"

CATEGORY_LIST_CHECK = """
SELECT substr(file_name, 1, 2) AS country_code, count(DISTINCT file_name) AS files,
       substr(file_name, 1, 2) || '_category_id.json' IN (SELECT file_name FROM category_lists) AS has_list
FROM trending_rows GROUP BY 1
"""

CATEGORY_ENRICH = STAGED_CTE + """
SELECT country_code, category_id, max(category_name) AS category_name, count(*) AS rows
FROM staged GROUP BY country_code, category_id
"""

UNMAPPED_CATEGORY_REPORT = STAGED_CTE + """
SELECT snapshot_date, country_code, count(*) AS rows, count(*) FILTER (WHERE category_name IS NULL) AS unnamed,
       coalesce(list_sort(list(DISTINCT category_id) FILTER (WHERE category_name IS NULL
                                                            AND category_id IS NOT NULL)), []) AS unnamed_ids
FROM staged GROUP BY ALL
"""

DISTINCT_ROWS = STAGED_CTE + """
SELECT category_id, category_name, count(*) AS rows FROM accepted
WHERE category_id IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL
"""

CHANNEL_KEY_LOOKUP = STAGED_CTE + """
SELECT a.channel_title, w.channel_id, count(*) AS rows
FROM accepted a LEFT JOIN (SELECT channel_title, channel_id FROM wh_channel WHERE channel_title IS NOT NULL) w
  ON w.channel_title = a.channel_title
WHERE a.channel_title IS NOT NULL GROUP BY ALL
"""

CATEGORY_GATE = STAGED_CTE + """
SELECT category_id,
       coalesce(category_id IN (SELECT category_id FROM wh_category)
                OR category_id IN (SELECT category_id FROM accepted WHERE category_name IS NOT NULL), false)
         AS admitted,
       count(*) AS rows, count(DISTINCT video_id) AS videos
FROM accepted WHERE video_id IS NOT NULL GROUP BY category_id
"""

CATEGORY_GATE_ARRIVAL = STAGED_CTE + """,
first_named AS (
  SELECT category_id, min((snapshot_date, country_code, source_file)) AS first_file
  FROM accepted WHERE category_id IS NOT NULL AND category_name IS NOT NULL GROUP BY category_id
), passing AS (
  SELECT a.* FROM accepted a LEFT JOIN first_named f ON f.category_id = a.category_id
  WHERE a.category_id IN (SELECT category_id FROM wh_category)
     OR (f.first_file IS NOT NULL AND (a.snapshot_date, a.country_code, a.source_file) >= f.first_file)
)
SELECT video_id, source_file, source_row FROM (
  SELECT video_id, source_file, source_row,
         row_number() OVER (PARTITION BY video_id ORDER BY """ + _ORDER + """) AS rn
  FROM passing WHERE video_id IS NOT NULL)
WHERE rn = 1
"""

FIRST_PER_KEY = STAGED_CTE + """
SELECT video_id, d AS trending_date, source_file, source_row, views, title FROM (
  SELECT *, """ + _VALID + """ AS d,
         row_number() OVER (PARTITION BY video_id, """ + _VALID + """ ORDER BY """ + _ORDER + """) AS rn
  FROM accepted WHERE video_id IS NOT NULL AND """ + _VALID + """ IS NOT NULL)
WHERE rn = 1
"""

VIDEO_KEY_LOOKUP = LOAD_CTE + """
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE video_id IN (SELECT video_id FROM all_videos WHERE video_id IS NOT NULL)) AS matched,
       count(*) - count(*) FILTER (WHERE video_id IN (SELECT video_id FROM all_videos
                                                      WHERE video_id IS NOT NULL)) AS unmatched
FROM accepted GROUP BY source_file
"""

REQUIRED_COLUMNS_FILTER = LOAD_CTE + """
SELECT a.source_file, a.source_row, v.video_sk, """ + _date("a.trending_date") + """ AS trending_date,
       a.views, a.likes, a.dislikes, a.comment_count, a.country_code
FROM accepted a JOIN all_videos v ON v.video_id = a.video_id
WHERE """ + _date("a.trending_date") + """ IS NOT NULL AND a.views IS NOT NULL
"""

LOAD_FUNNEL = LOAD_CTE + """,
marked AS (
  SELECT a.source_file, a.video_id, """ + _date("a.trending_date") + """ AS d,
         a.video_id IN (SELECT video_id FROM all_videos WHERE video_id IS NOT NULL) AS j, a.views
  FROM accepted a
)
SELECT source_file, count(*) AS rows_read, count(d) AS valid_dates,
       count(*) FILTER (WHERE coalesce(j, false)) AS joined,
       count(*) FILTER (WHERE coalesce(j, false) AND d IS NOT NULL AND views IS NOT NULL) AS complete,
       count(DISTINCT (video_id, d)) FILTER (WHERE coalesce(j, false) AND d IS NOT NULL
                                             AND views IS NOT NULL) AS fact_keys,
       count(DISTINCT video_id) AS videos
FROM marked GROUP BY source_file
"""

FACT_CONFLICT_REPORT = LOAD_CTE + """
SELECT c.video_sk, c.trending_date, w.views AS stored_views, c.views AS incoming_views,
       (c.views IS NOT DISTINCT FROM w.views AND c.likes IS NOT DISTINCT FROM w.likes
        AND c.dislikes IS NOT DISTINCT FROM w.dislikes AND c.comment_count IS NOT DISTINCT FROM w.comment_count
        AND c.country_code IS NOT DISTINCT FROM w.country_code) AS same
FROM candidates c JOIN wh_views w ON w.video_sk = c.video_sk AND w.trending_date = c.trending_date
"""

LATE_ROWS_REPORT = STAGED_CTE + """
SELECT snapshot_date, country_code, count(*) AS dated,
       count(*) FILTER (WHERE snapshot_date - d > 1) AS late,
       CAST(max(snapshot_date - d) FILTER (WHERE snapshot_date - d > 1) AS INTEGER) AS max_lag_days
FROM (SELECT *, """ + _VALID + """ AS d FROM accepted) WHERE d IS NOT NULL GROUP BY ALL
"""

CROSS_COUNTRY_VIDEOS = STAGED_CTE + """
SELECT video_id, count(DISTINCT country_code) AS countries, list_sort(list(DISTINCT country_code)) AS country_list,
       arg_min(country_code, (d, """ + _ORDER + """)) AS first_country
FROM (SELECT *, """ + _VALID + """ AS d FROM accepted WHERE video_id IS NOT NULL)
WHERE d IS NOT NULL GROUP BY video_id HAVING count(DISTINCT country_code) >= 2
"""

CATEGORY_SHARE_BY_COUNTRY = STAGED_CTE + """
SELECT country_code, category_name, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share
FROM accepted GROUP BY country_code, category_name
"""

VIDEO_TREND_SUMMARY = LOAD_CTE + """
SELECT f.video_sk, v.video_id, min(f.trending_date) AS first_date, max(f.trending_date) AS last_date,
       count(*) AS trending_days, max(f.views) AS peak_views,
       min(f.trending_date) FILTER (WHERE f.views = (SELECT max(views) FROM all_facts g
                                                     WHERE g.video_sk = f.video_sk)) AS peak_date
FROM all_facts f LEFT JOIN all_videos v ON v.video_sk = f.video_sk GROUP BY f.video_sk, v.video_id
"""

VIEWS_DAY_OVER_DAY = LOAD_CTE + """
SELECT video_sk, trending_date, lag(trending_date) OVER w AS prev_date,
       CAST(trending_date - lag(trending_date) OVER w AS INTEGER) AS gap_days,
       views - lag(views) OVER w AS views_change
FROM all_facts WINDOW w AS (PARTITION BY video_sk ORDER BY trending_date)
"""

CHANNEL_TRENDING_LEADERBOARD = LOAD_CTE + """
SELECT year, month, rank, channel_title, videos FROM (
  SELECT year, month, channel_title, videos,
         CAST(row_number() OVER (PARTITION BY year, month ORDER BY videos DESC, channel_title) AS INTEGER) AS rank
  FROM (SELECT year(f.trending_date) AS year, month(f.trending_date) AS month, c.channel_title,
               count(DISTINCT f.video_sk) AS videos
        FROM all_facts f JOIN all_videos v ON v.video_sk = f.video_sk
        JOIN all_channels c ON c.channel_id = v.channel_id
        WHERE c.channel_title IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

TIME_TO_TREND = LOAD_CTE + """
SELECT f.video_sk, CAST(v.publish_time AS DATE) AS publish_date, min(f.trending_date) AS first_date,
       CAST(min(f.trending_date) - CAST(v.publish_time AS DATE) AS INTEGER) AS days_to_trend
FROM all_facts f LEFT JOIN all_videos v ON v.video_sk = f.video_sk GROUP BY f.video_sk, v.publish_time
"""

ENGAGEMENT_BY_CATEGORY = LOAD_CTE + """
SELECT v.category_id, count(*) AS fact_rows,
       CASE WHEN sum(f.views) FILTER (WHERE f.likes IS NOT NULL) <> 0 THEN
         sum(f.likes) / sum(f.views) FILTER (WHERE f.likes IS NOT NULL) END AS like_ratio,
       CASE WHEN sum(f.views) FILTER (WHERE f.dislikes IS NOT NULL) <> 0 THEN
         sum(f.dislikes) / sum(f.views) FILTER (WHERE f.dislikes IS NOT NULL) END AS dislike_ratio,
       CASE WHEN sum(f.views) FILTER (WHERE f.comment_count IS NOT NULL) <> 0 THEN
         sum(f.comment_count) / sum(f.views) FILTER (WHERE f.comment_count IS NOT NULL) END AS comment_ratio
FROM all_facts f LEFT JOIN all_videos v ON v.video_sk = f.video_sk GROUP BY v.category_id
"""

FOREIGN_KEY_CHECK = LOAD_CTE + """
SELECT 'dim_video.channel_id' AS fk_name, count(*) AS orphans FROM all_videos
  WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM all_channels WHERE channel_id IS NOT NULL)
UNION ALL SELECT 'dim_video.category_id', count(*) FROM all_videos
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM all_categories
                                                        WHERE category_id IS NOT NULL)
UNION ALL SELECT 'fact_views.video_sk', count(*) FROM all_facts
  WHERE video_sk IS NOT NULL AND video_sk NOT IN (SELECT video_sk FROM all_videos WHERE video_sk IS NOT NULL)
UNION ALL SELECT 'fact_views.trending_date', count(*) FROM all_facts
  WHERE trending_date IS NOT NULL AND trending_date NOT IN (SELECT trending_date FROM all_dates
                                                            WHERE trending_date IS NOT NULL)
"""

VIDEO_ATTRIBUTE_DRIFT = STAGED_CTE + """,
per AS (
  SELECT video_id, count(DISTINCT title) AS titles,
         arg_min(title, (""" + _ORDER + """)) FILTER (WHERE title IS NOT NULL) AS first_title
  FROM accepted WHERE video_id IS NOT NULL GROUP BY video_id
)
SELECT p.video_id, p.titles, p.first_title, w.title AS stored_title
FROM per p LEFT JOIN (SELECT video_id, title FROM wh_video WHERE video_id IS NOT NULL) w ON w.video_id = p.video_id
WHERE p.titles > 1 OR (w.title IS NOT NULL AND w.title IS DISTINCT FROM p.first_title)
"""

CONFORM_SCHEMA = "\nUNION ALL\n".join(
    [f"SELECT 'publish_time' AS column_name, 'timestamp_ntz' AS target_type, "
     f"count(*) FILTER (WHERE {_clean('publish_time')} IS NOT NULL) AS present, "
     f"count(*) FILTER (WHERE {_clean('publish_time')} IS NOT NULL AND {_iso('publish_time')} IS NULL) AS failed "
     f"FROM trending_rows"]
    + [f"SELECT '{c}', '{'int' if t == 'INTEGER' else 'bigint'}', "
       f"count(*) FILTER (WHERE {_clean(c)} IS NOT NULL), "
       f"count(*) FILTER (WHERE {_clean(c)} IS NOT NULL AND {_int(c, t)} IS NULL) FROM trending_rows"
       for c, t in _INTS.items()]
    + [f"SELECT '{c}', 'boolean', count(*) FILTER (WHERE {_clean(c)} IS NOT NULL), "
       f"count(*) FILTER (WHERE {_clean(c)} IS NOT NULL AND {_flag(c)} IS NULL) FROM trending_rows"
       for c in _FLAGS])

FACT_VIEWS_BY_COUNTRY = LOAD_CTE + """,
by_country AS (
  SELECT * FROM (
    SELECT v.video_sk, """ + _date("a.trending_date") + """ AS trending_date, a.views, a.likes, a.dislikes,
           a.comment_count, a.country_code,
           row_number() OVER (PARTITION BY v.video_sk, """ + _date("a.trending_date") + """, a.country_code
             ORDER BY a.snapshot_date, a.country_code, a.source_file, a.source_row) AS rn
    FROM accepted a JOIN all_videos v ON v.video_id = a.video_id
    WHERE """ + _date("a.trending_date") + """ IS NOT NULL AND a.views IS NOT NULL)
  WHERE rn = 1
)
SELECT c.video_sk, c.trending_date, c.views, c.likes, c.dislikes, c.comment_count, c.country_code
FROM by_country c ANTI JOIN wh_views w
  ON w.video_sk = c.video_sk AND w.trending_date = c.trending_date AND w.country_code = c.country_code
"""

INSERT_IF_ABSENT = LOAD_CTE + """
SELECT video_sk, trending_date, views, likes, dislikes, comment_count, country_code FROM wh_views
UNION ALL SELECT * FROM new_facts
"""

# Facts that the load took from the April drops of Japan, and the next record for each of them.
DROP_WITHDRAWAL = LOAD_CTE + """, complete AS (
  SELECT v.video_sk, """ + _date("a.trending_date") + """ AS day, a.*,
         a.country_code = 'JP' AND a.snapshot_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30' AS withdrawn
  FROM accepted a JOIN all_videos v ON v.video_id = a.video_id
  WHERE """ + _date("a.trending_date") + """ IS NOT NULL AND a.views IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY video_sk, day ORDER BY """ + _ORDER + """) AS place,
         row_number() OVER (PARTITION BY video_sk, day, withdrawn ORDER BY """ + _ORDER + """) AS among_remaining
  FROM complete
)
SELECT t.video_sk, t.day AS trending_date, CASE WHEN r.day IS NULL THEN 'removed' ELSE 'replaced' END AS action,
       t.views AS old_views, r.views AS new_views, r.country_code AS new_country
FROM placed t LEFT JOIN placed r
  ON r.video_sk = t.video_sk AND r.day = t.day AND NOT r.withdrawn AND r.among_remaining = 1
WHERE t.place = 1 AND t.withdrawn
  AND NOT EXISTS (SELECT 1 FROM wh_views w WHERE w.video_sk = t.video_sk AND w.trending_date = t.day)
"""

RECORD_TRACE = LOAD_CTE + """, records AS (
  SELECT DISTINCT s.source_file, s.source_row, s.snapshot_date, s.country_code, s.video_id, v.video_sk,
         """ + _date("s.trending_date") + """ AS day, s.views,
         s.source_file IN (SELECT source_file FROM quarantined) AS rejected
  FROM staged s LEFT JOIN all_videos v ON v.video_id = s.video_id
), judged AS (
  SELECT r.*, CASE WHEN rejected THEN 'rejected_file' WHEN r.video_sk IS NULL THEN 'unknown_video'
                   WHEN day IS NULL THEN 'no_date' WHEN r.views IS NULL THEN 'no_views'
                   WHEN w.video_sk IS NOT NULL THEN 'stored' END AS reason
  FROM records r LEFT JOIN wh_views w ON w.video_sk = r.video_sk AND w.trending_date = r.day
), placed AS (
  SELECT *, row_number() OVER w AS place, first_value(source_file) OVER w AS first_file, first_value(source_row) OVER w AS first_row
  FROM judged WHERE reason IS NULL WINDOW w AS (PARTITION BY video_sk, day ORDER BY """ + _ORDER + """)
)
SELECT source_file, source_row, video_id, reason AS outcome, NULL AS winner_file, NULL AS winner_row
FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, source_row, video_id, CASE place WHEN 1 THEN 'loaded' ELSE 'superseded' END,
       CASE WHEN place > 1 THEN first_file END, CASE WHEN place > 1 THEN first_row END
FROM placed
"""

VIDEO_HISTORY_LOAD = STAGED_CTE + """, states AS (
  SELECT video_id, snapshot_date, title, channel_title, category_id FROM accepted WHERE video_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_date
                             ORDER BY country_code DESC, source_file DESC, source_row DESC) = 1
), changes AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date)
  QUALIFY row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
       OR channel_title IS DISTINCT FROM lag(channel_title) OVER w OR category_id IS DISTINCT FROM lag(category_id) OVER w
)
SELECT video_id, row_number() OVER w AS version, title, channel_title, category_id, snapshot_date AS valid_from,
       lead(snapshot_date) OVER w - 1 AS valid_to
FROM changes WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date)
"""

PUBLISH_HISTORY = STAGED_CTE + """, written AS (
  SELECT r.run_id, r.run_date, r.started_at, substr(t.file_name, 1, 2) AS country_code, count(*) AS rows
  FROM publish_runs r JOIN trending_rows t ON t.file_modified <= r.started_at
   AND CAST(strptime(regexp_extract(t.file_name, '([0-9]{4}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d') AS DATE) = r.run_date
  GROUP BY ALL
)
SELECT run_date, country_code, arg_max(rows, (started_at, run_id)) AS rows, count(*) AS publishes,
       count(*) > 1 AS replaced, max(started_at) AS last_published_at
FROM written GROUP BY run_date, country_code
"""

CATEGORY_LIST_RECONCILE = """
WITH items AS (
  SELECT substr(file_name, 1, 2) AS country_code, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_lists
), listed AS (
  SELECT country_code, TRY_CAST(item.id AS INTEGER) AS category_id, arg_max(struct_pack(name := item.snippet.title), pos).name AS name
  FROM items WHERE TRY_CAST(item.id AS INTEGER) IS NOT NULL GROUP BY ALL
)
SELECT coalesce(l.category_id, w.category_id) AS category_id, any_value(w.category_name) AS stored_name,
       coalesce(list_sort(list(DISTINCT country_code) FILTER (WHERE country_code IS NOT NULL)), []) AS countries,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names,
       coalesce(bool_or(name <> w.category_name), false) AS differs
FROM listed l FULL JOIN wh_category w ON w.category_id = l.category_id GROUP BY 1
"""

COUNTRY_OVERLAP = STAGED_CTE + """, starts AS (
  SELECT video_id, country_code, min(""" + _VALID + """) AS start FROM accepted
  WHERE video_id IS NOT NULL AND """ + _VALID + """ IS NOT NULL GROUP BY ALL
), countries AS (SELECT DISTINCT country_code FROM starts)
SELECT a.country_code AS country_a, b.country_code AS country_b, count(y.start) AS shared,
       count(*) FILTER (WHERE x.start < y.start) AS a_first, count(*) FILTER (WHERE x.start > y.start) AS b_first,
       count(*) FILTER (WHERE x.start = y.start) AS same_day,
       count(y.start) / (SELECT count(DISTINCT video_id) FROM starts s WHERE s.country_code IN (a.country_code, b.country_code)) AS similarity
FROM countries a JOIN countries b ON a.country_code < b.country_code
JOIN starts x ON x.country_code = a.country_code LEFT JOIN starts y ON y.country_code = b.country_code AND y.video_id = x.video_id
GROUP BY a.country_code, b.country_code
"""

DAILY_COUNTRY_CHART = STAGED_CTE + """, firsts AS (
  SELECT *, """ + _VALID + """ AS day FROM accepted
  WHERE video_id IS NOT NULL AND views IS NOT NULL AND """ + _VALID + """ IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, day, country_code ORDER BY snapshot_date, source_file, source_row) = 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, country_code ORDER BY views DESC, video_id) AS INTEGER) AS rank FROM firsts
)
SELECT r.day AS trending_date, r.country_code, r.rank, r.video_id, r.title, r.views, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.video_id = r.video_id AND p.country_code = r.country_code AND p.day = r.day - 1
WHERE r.rank <= 10
"""

TAG_TRENDS = LOAD_CTE + """, parts AS (
  SELECT video_sk, unnest(string_split(tags, '|')) AS part FROM all_videos WHERE tags <> '[none]'
), opened AS (
  SELECT video_sk, CASE WHEN starts_with(part, '"') THEN part[2:] ELSE part END AS part FROM parts
), tagged AS (
  SELECT DISTINCT video_sk, CASE WHEN ends_with(part, '"') THEN part[:-2] ELSE part END AS tag FROM opened
)
SELECT tag, year(f.trending_date) AS year, month(f.trending_date) AS month, count(DISTINCT f.video_sk) AS videos, sum(f.views) AS views
FROM tagged JOIN all_facts f ON f.video_sk = tagged.video_sk WHERE tag <> '' GROUP BY ALL
"""

CHANNEL_GROWTH = LOAD_CTE + """, firsts AS (
  SELECT video_sk, min(trending_date) AS first_day FROM all_facts GROUP BY video_sk
)
SELECT v.channel_id, year(f.trending_date) AS year, month(f.trending_date) AS month, any_value(c.channel_title) AS channel_title,
       count(DISTINCT f.video_sk) FILTER (WHERE date_trunc('month', first_day) = date_trunc('month', f.trending_date)) AS new_videos,
       sum(f.views) AS views
FROM all_facts f JOIN firsts USING (video_sk) JOIN all_videos v ON v.video_sk = f.video_sk
LEFT JOIN all_channels c ON c.channel_id = v.channel_id
WHERE v.channel_id IS NOT NULL GROUP BY v.channel_id, 2, 3
"""
