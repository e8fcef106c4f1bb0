"""De-duplication operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, key: list[str], order: list[str],
                  columns: list[str] | None = None) -> DataFrame:
    """One whole row per key: the first in ``order`` (ascending).

    Planned as a grouped ``min_by`` over a struct, so each task keeps only its
    own first row per key before the shuffle (partial aggregation).  A key
    held by a large share of all rows therefore costs one row per task, not a
    sort of the whole group.  Values are never mixed from two rows.
    """
    columns = [c for c in (columns or rows.columns) if c not in key]
    first = F.min_by(F.struct(*columns), F.struct(*order))
    return rows.groupBy(*key).agg(first.alias("_first")).select(*key, *[
        F.col(f"_first.{c}").alias(c) for c in columns])


def distinct_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct value combinations of ``columns`` with the number of rows holding each."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
