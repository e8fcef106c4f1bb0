"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.operators.materialize import discard, materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of its neighbourhood."""
    both = links.union(links.select("low", "high"))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    lower = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.where("high > low").union(least.select("high", F.col("least").alias("low")))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every linked node; a component is named by its smallest node.

    ``links`` has two columns with the nodes of each link; direction, repeats and links of a node to
    itself don't matter.  Links are hung on smaller and smaller nodes until each component is a star.
    Only the smallest neighbour of a node is ever gathered, so that a node may have any number of links.
    """
    one, other = (F.col(name) for name in links.columns[:2])
    now = links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).where("high > low")
    now, before = materialize(now.distinct(), "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38)"))).first()
        if state == before:
            break
        before = state
        hung = materialize(_small_star(_large_star(now).distinct()).distinct(), "links")
        discard(now)
        now = hung
    roots = now.select("low").distinct()
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.select("low", "low"))
