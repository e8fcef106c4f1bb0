"""Staging: raw text records to typed, tagged and category-labelled rows.

One staged row per raw record, repeats kept.  Missing-value tokens become
null, numbers and flags are converted, dates and publish times stay text.
Fields whose present text fails to convert become null and are named in
``bad_fields``, which is what file quarantine looks at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.functions.text import (country_of_file, is_real_datetime, null_if_missing,
                                       snapshot_date_of_file, to_flag, to_integer)
from trendhouse.operators.joins import bounded_broadcast
from trendhouse.schemas import (BAD_FIELDS, FLAG_FIELDS, INTEGER_FIELDS, RAW_FIELDS,
                                STAGED, STAGED_COLUMNS)
from trendhouse.sources.categories import category_names, list_countries


class MissingCategoryList(RuntimeError):
    """A country present in the drops has no category list document."""


def category_list_check(raw: DataFrame, lists: DataFrame) -> DataFrame:
    """Per country of the raw files: number of files and whether its list exists."""
    countries = (raw.select(country_of_file("file_name").alias("country_code"), "file_name")
                 .groupBy("country_code").agg(F.count_distinct("file_name").alias("files")))
    have = list_countries(lists).withColumn("has_list", F.lit(True))
    return (countries.join(F.broadcast(have), countries.country_code == have.list_country, "left")
            .select("country_code", "files", F.coalesce("has_list", F.lit(False)).alias("has_list")))


def require_category_lists(raw: DataFrame, lists: DataFrame, files: DataFrame | None = None) -> None:
    """Raise before anything is written when some country has no list.

    ``files`` holds the ``file_name`` of each file behind ``raw``.  If all of them have lists, no record is read.
    """
    if files is not None and category_list_check(files, lists).where(~F.col("has_list")).isEmpty():
        return
    missing = (category_list_check(raw, lists).where(~F.col("has_list"))
               .select("country_code").collect())
    if missing:
        names = ", ".join(sorted(r.country_code for r in missing))
        raise MissingCategoryList(f"no category list for countries: {names}")


def typed_fields(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tag records with file, drop date and country; clean and convert fields."""
    cleaned = raw.select(
        *keep,
        F.col("file_name").alias("source_file"),
        F.col("line_no").cast("bigint").alias("source_row"),
        snapshot_date_of_file("file_name").alias("snapshot_date"),
        country_of_file("file_name").alias("country_code"),
        *[null_if_missing(c).alias(c) for c in RAW_FIELDS],
    )
    # Converted in a step of its own, so that what tells failures needn't convert again and the code of each step stays small.
    values = {name: to_integer(name, dtype) for name, dtype in INTEGER_FIELDS.items()} | {name: to_flag(name) for name in FLAG_FIELDS}
    converted = cleaned.withColumns({f"{name}_value": value for name, value in values.items()})
    failures = [F.when(F.col(name).isNotNull() & F.col(f"{name}_value").isNull(), F.lit(name)) for name in values]
    failures.append(F.when(F.col("publish_time").isNotNull() & ~is_real_datetime("publish_time"), F.lit("publish_time")))
    # Joined as text, as a filter of the list would leave the generated code.
    bad = F.array_remove(F.split(F.concat_ws(",", *failures), ","), "").cast("array<string>")
    return converted.withColumns({**{name: F.col(f"{name}_value") for name in values}, BAD_FIELDS: bad}).drop(
        *[f"{name}_value" for name in values])


def stage_rows(raw: DataFrame, lists: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows with ``bad_fields``; the category name comes from the row's own country list.

    ``keep`` names raw columns carried through unchanged (such as ``file_modified``).
    """
    typed = typed_fields(raw, keep)
    names = bounded_broadcast(category_names(lists))
    labelled = typed.join(
        names, (typed.country_code == names.list_country) & (typed.category_id == names.category_id),
        "left")
    return labelled.select(*[typed[c] if c != "category_name" else names.category_name
                             for c in STAGED_COLUMNS], typed[BAD_FIELDS], *[typed[c] for c in keep])


def staged_view(staged: DataFrame) -> DataFrame:
    """Only the public staged columns, in order."""
    return staged.select(*[F.col(f.name).cast(f.dataType) for f in STAGED.fields])
