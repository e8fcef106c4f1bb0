"""Staging of raw records (made up for the test)."""

import re

from pyspark.sql import functions as F

from trendhouse.plans.staging import require_category_lists, typed_fields
from trendhouse.schemas import BAD_FIELDS, CATEGORY_LIST, RAW_ROWS

#: Java runs longer methods without compiling them.
LONGEST_COMPILED = 8000


def records(spark, **fields):
    row = {"file_name": "USvideos_2025_05_01_a.csv", "line_no": 1, **fields}
    return spark.createDataFrame([tuple(row.get(name) for name in RAW_ROWS.names)], RAW_ROWS)


def test_generated_code_is_small_enough_to_be_compiled(spark, tmp_path, capsys):
    records(spark).write.parquet(f"{tmp_path}/raw")
    typed_fields(spark.read.parquet(f"{tmp_path}/raw")).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < LONGEST_COMPILED


def test_fields_that_do_not_convert_are_named(spark):
    def bad(**fields):
        return typed_fields(records(spark, **fields)).first()[BAD_FIELDS]

    assert bad() == bad(views="24.0", likes="NA", comments_disabled="TRUE", publish_time="2025-02-28T10:00:00.5+09:00") == []
    assert bad(views="many", dislikes="2.5", ratings_disabled="yes", publish_time="2025-02-30T10:00:00Z") == [
        "views", "dislikes", "ratings_disabled", "publish_time"]


def test_records_are_not_read_if_all_files_have_category_lists(spark):
    lists = spark.createDataFrame([("US_category_id.json", None, None, [])], CATEGORY_LIST)
    unread = records(spark).withColumn("file_name", F.raise_error(F.concat(F.lit("read "), "file_name")).cast("string"))
    require_category_lists(unread, lists, records(spark).select("file_name"))
