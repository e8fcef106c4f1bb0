"""Find equal texts by sorting the whole corpus by content.

Sampled splitters deal the texts out in ranges, and each task sorts its range on disk as needed.  Equal
texts then stand side by side, so that comparing each text with the one before it finds every group.

Splitters hold the beginning of a text, its digest and an id.  The beginning keeps a sample of very long
texts small; the id lets a range end within a group of copies, so that a text which makes up a third of the
corpus is shared out over a third of the tasks.  What such a group has in each range is put together
afterwards, from the first and the last group of each range.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.llm.batches import small_batches
from trendhouse.operators.materialize import materialize

#: Characters of a text that a splitter holds.
HEAD = 32
#: Which groups of a range may go on in the neighbouring ranges.
FIRST, LAST = 1, 2
#: ``place`` tells the first and last group of a range from the rest; ``edge`` is their text, given once.
GROUPED = ("doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, "
           "range int, place int, edge binary")


def normalized(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _group_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a sorted range with the one before it."""
    part = TaskContext.get().partitionId()
    schema = pa.schema([("doc_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()),
                        ("kept", pa.bool_()), ("text_sha256", pa.string()), ("range", pa.int32()),
                        ("place", pa.int32()), ("edge", pa.binary())])
    text, digest, ids, place = None, None, [], FIRST
    rows: list[tuple] = []

    def close(place: int) -> None:
        for number, doc_id in enumerate(ids):
            edge = text if place and not number else None
            rows.append((doc_id, ids[0], len(ids), not number, digest, part, place, edge))

    def hand_on() -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
        rows.clear()
        return batch

    for batch in (small for large in batches for small in small_batches(large)):
        for doc_id, now, now_digest in zip(*(column.to_pylist() for column in batch.columns)):
            if ids and now == text:
                ids.append(doc_id)
                continue
            if ids:
                close(place)
                place = 0
            text, digest, ids = now, now_digest, [doc_id]
        yield hand_on()
    if ids:
        close(place | LAST)
        yield hand_on()


def _across_ranges(grouped: DataFrame) -> DataFrame:
    """``range, place, keep_id, group_size, first`` of the groups at the edges of ranges, put together.

    Texts are compared by a join; what is put in order has two rows for each range.
    """
    edges = grouped.where("edge IS NOT NULL").select("range", "place", "edge", "keep_id", "group_size")
    before = edges.select("range").distinct().withColumn("before", F.lag("range").over(Window.orderBy("range")))
    last = edges.where(F.col("place").bitwiseAND(LAST) > 0).select(F.col("range").alias("before"), "edge")
    goes_on = (edges.where(F.col("place").bitwiseAND(FIRST) > 0).join(before, "range")
               .join(last, ["before", "edge"], "left_semi").select("range", "place", F.lit(0).alias("new")))
    in_order = Window.orderBy("range", "place")
    chains = edges.drop("edge").join(goes_on, ["range", "place"], "left").withColumn(
        "chain", F.sum(F.coalesce("new", F.lit(1))).over(in_order))
    whole = Window.partitionBy("chain")
    return chains.select("range", "place", F.min("keep_id").over(whole).alias("whole_keep_id"),
                         F.sum("group_size").over(whole).alias("whole_size"), F.col("new").isNull().alias("first"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of each row: which row of its equals stays.

    Texts are equal if they differ in nothing but the amount and kind of ASCII white space between words.
    The row with the lowest ``doc_id`` stays; a row without an id only if none of its equals has one.  Null
    texts count as empty and are copies of each other.  Rows that repeat an id are rows of their own: one
    of them stays.  Other columns are left out, and an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), normalized(F.col("text")).alias("text"))
    keyed = texts.withColumn("text_sha256", F.sha2("text", 256))
    order = [F.substring("text", 1, HEAD), F.col("text_sha256"), F.col("doc_id").asc_nulls_last()]
    ranges = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    # Stored, as the splitters would be sampled anew on each read.
    grouped = materialize(ranges.select("doc_id", F.col("text").cast("binary"), "text_sha256")
                          .mapInArrow(_group_neighbours, GROUPED), "equal-texts")
    # Two rows for each range at most.
    edges = F.broadcast(_across_ranges(grouped))
    return grouped.join(edges, ["range", "place"], "left").select(
        "doc_id", F.coalesce("whole_keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("first", F.lit(True))).alias("kept"), "text_sha256")
