"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from trendhouse.functions import text as X


def values(spark, expr, inputs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"s {dtype}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_trending_dates(spark):
    got = values(spark, X.parse_trending_date,
                 ["17.14.11", "98.03.10", "17.31.02", "17.1.1", "24.29.02", "25.29.02", "bad", None,
                  "2025-03-04", " 17.14.11"])
    assert got == [dt.date(2017, 11, 14), dt.date(2098, 10, 3), None, None, dt.date(2024, 2, 29),
                   None, None, None, None, None]


def test_missing_tokens(spark):
    got = values(spark, X.null_if_missing, ["NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None",
                                            "<NA>", "#N/A", "", None, " NA", "na", "x"])
    assert got == [None] * 12 + [" NA", "na", "x"]


def test_integers(spark):
    got = values(spark, lambda c: X.to_integer(c), ["24", "24.0", "24.00", "24.5", "-3", "+7", "1e3",
                                                    " 5", "99999999999", None])
    assert got == [24, 24, 24, None, -3, 7, None, None, 99999999999, None]
    assert values(spark, lambda c: X.to_integer(c, "int"), ["99999999999"]) == [None]


def test_flags(spark):
    assert values(spark, X.to_flag, ["True", "FALSE", "false", "yes", None]) == [True, False, False, None, None]


def test_iso_times_apply_offsets_whatever_the_session_zone(spark):
    inputs = ["2025-02-03T00:22:29.000Z", "2025-04-29T08:27:42+09:00", "2025-04-29T08:27:42-0130",
              "2025-04-29T08:27:42", "11/03/2025 18:06", "2025-13-29T08:27:42Z", None]
    want = [dt.datetime(2025, 2, 3, 0, 22, 29), dt.datetime(2025, 4, 28, 23, 27, 42),
            dt.datetime(2025, 4, 29, 9, 57, 42), dt.datetime(2025, 4, 29, 8, 27, 42), None, None, None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert values(spark, X.iso_to_utc, inputs) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_file_tags(spark):
    df = spark.createDataFrame([("USvideos_2025_03_01_p00a.csv",), ("xx.csv",)], "f string")
    rows = df.select(X.country_of_file("f"), X.snapshot_date_of_file("f")).collect()
    assert [tuple(r) for r in rows] == [("US", dt.date(2025, 3, 1)), ("xx", None)]
