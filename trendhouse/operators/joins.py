"""Join helpers that keep broadcasts behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a lookup side that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The count is measured, not estimated; a larger side is left to a shuffle
    join, which adaptive execution may still turn into a broadcast at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def anti_join(rows: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is not in ``stored``; rows with a null key are dropped.

    A plain anti join never matches null keys, so nulls are filtered first
    rather than inserted again on every run.
    """
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    return rows.where(not_null).join(stored.select(*key), key, "left_anti")
