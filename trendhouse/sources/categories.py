"""Per-country category list documents, flattened to one row per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.functions.text import country_of_file
from trendhouse.schemas import CATEGORY_LIST

LIST_SUFFIX = "_category_id.json"


def read_category_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read list documents ``{CC}_category_id.json`` from a folder of JSON files.

    Each file is one multi-line document; the file name is kept so that the
    country can be taken from it.
    """
    docs = (spark.read.schema(_document_schema())
            .option("multiLine", True)
            .option("pathGlobFilter", f"*{LIST_SUFFIX}")
            .json(path))
    return docs.select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
                       .alias("file_name"), "kind", "etag", "items")


def _document_schema():
    from pyspark.sql import types as T
    return T.StructType([f for f in CATEGORY_LIST.fields if f.name != "file_name"])


def flatten_categories(lists: DataFrame, country: Column | None = None) -> DataFrame:
    """One row per country and category id: name and assignable flag.

    The country is the first two characters of the list's file name.  When a
    list names an id more than once the last entry wins; an entry without a
    snippet gives a null name unless a later entry wins.
    """
    country = country_of_file("file_name") if country is None else country
    items = lists.select(country.alias("country_code"),
                         F.posexplode("items").alias("pos", "item"))
    items = items.select(
        "country_code", "pos",
        F.col("item.id").try_cast("int").alias("category_id"),
        F.col("item.snippet.title").alias("category_name"),
        F.col("item.snippet.assignable").alias("assignable"),
    ).where(F.col("category_id").isNotNull())
    last = F.max_by(F.struct("category_name", "assignable"), "pos")
    return (items.groupBy("country_code", "category_id").agg(last.alias("e"))
            .select("country_code", "category_id", "e.category_name", "e.assignable"))


def category_names(lists: DataFrame) -> DataFrame:
    """Names used to label staged rows, keyed by the country whose list it is.

    Only a list whose file is named exactly ``country_code + '_category_id.json'``
    labels that country's rows.
    """
    named = lists.select(
        F.regexp_extract("file_name", r"^(.*)_category_id\.json$", 1).alias("list_country"),
        "file_name", "items").where(F.col("list_country") != "")
    flat = flatten_categories(named, F.col("list_country"))
    return flat.select(F.col("country_code").alias("list_country"), "category_id", "category_name")


def list_countries(lists: DataFrame) -> DataFrame:
    """Countries that have a list document, by exact file name."""
    return lists.select(
        F.regexp_extract("file_name", r"^(.*)_category_id\.json$", 1).alias("list_country")
    ).where(F.col("list_country") != "").distinct()


def reconcile_categories(lists: DataFrame, stored: DataFrame) -> DataFrame:
    """Per category id: its stored name, the countries that list it, their names for it, and whether any differs.

    ``lists`` are list documents and ``stored`` the category dimension, which is only read.  Names compare
    exactly; ``differs`` is false for an id that isn't stored.
    """
    listed = flatten_categories(lists).groupBy("category_id").agg(
        F.sort_array(F.collect_set("country_code")).alias("countries"), F.sort_array(F.collect_set("category_name")).alias("names"))
    stored = stored.select(F.col("category_id").cast("int"), F.col("category_name").alias("stored_name"))
    nothing = F.array().cast("array<string>")
    both = listed.join(stored, "category_id", "full")
    return both.select(
        "category_id", "stored_name", F.coalesce("countries", nothing).alias("countries"), F.coalesce("names", nothing).alias("names"),
        F.coalesce(F.exists("names", lambda name: name != F.col("stored_name")), F.lit(False)).alias("differs"))
