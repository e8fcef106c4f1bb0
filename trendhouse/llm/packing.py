"""Pack tokenized documents into as few fixed-length training sequences as possible.

Best-fit-decreasing packing places items one by one, which no cluster can share out.  But items of
one length are interchangeable, so it is enough to know how many there are of each length.  That
histogram has at most as many rows as a sequence has tokens, whatever the size of the corpus: the
plan is made from it in one place, as runs of slots for items of one length, and each piece of text
then takes the slot that has its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.llm.batches import small_batches
from trendhouse.llm.tokens import WordTokenizer
from trendhouse.operators.materialize import materialize

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
PIECES = "doc_id long, piece int, start long, length int, tokens binary, task int, place long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenize ``text`` and cut what is longer than ``capacity``; a null text counts as empty.

    ``tokens`` are little-endian unsigned 32-bit ids, ``end_id`` last in each document.  ``task``
    and ``place`` number the pieces of each length within the task that made them.
    """
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int32()), ("tokens", pa.binary()), ("task", pa.int32()),
                        ("place", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, met = WordTokenizer(vocabulary), TaskContext.get().partitionId(), Counter()
        for batch in (small for large in batches for small in small_batches(large)):
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows = []
            for doc_id, tokens in zip(ids, tokenizer.encode([text or "" for text in texts])):
                tokens += end
                for piece, start in enumerate(range(0, len(tokens) // 4, capacity)):
                    part = tokens[4 * start : 4 * (start + capacity)]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start, length, part, task, met[length]))
                    met[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def best_fit_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple]:
    """Best-fit-decreasing packing of ``counts[length]`` items of each length.

    Returns runs ``(length, first_rank, last_rank, first_sequence, per_sequence, offset)``: items of
    that length with ranks in between fill consecutive sequences from ``first_sequence`` on,
    ``per_sequence`` in each, one after another from ``offset``.
    """
    plan, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges (first sequence, how many)
    sizes: list[int] = []  # the keys of room in order

    def leave(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in room:
                insort(sizes, free)
            room.setdefault(free, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            free = sizes[at] if at < len(sizes) else capacity
            each = free // length
            if at < len(sizes):
                first, count = room[free].pop()
                if not room[free]:
                    del room[free], sizes[at]
            else:
                first, count = sequences, -(-left // each)
                sequences += count
            placed = min(left, each * count)
            plan.append((length, rank, rank + placed - 1, first, each, capacity - free))
            full, rest = divmod(placed, each)
            leave(free - each * length, first, full)
            leave(free - rest * length, first + full, 1 if rest else 0)
            untouched = full + bool(rest)
            leave(free, first + untouched, count - untouched)
            rank, left = rank + placed, left - placed
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece of :func:`token_pieces` its ``sequence_id`` and ``offset`` there.

    ``pieces`` must be stored, not computed again on each read, as ranks refer to its tasks.
    Ranks are the place within a task plus the pieces of that length in earlier tasks, so that no
    task ever sorts all pieces of a common length.
    """
    spark = pieces.sparkSession
    sizes = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_count"))
    sizes = materialize(sizes, "piece-counts")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "task", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    plan = spark.createDataFrame(
        best_fit_plan(counts, capacity),
        "_length int, _first long, _last long, _sequence long, _each long, _offset long")
    rank = F.col("place") + F.col("_before")
    step = F.col("_rank") - F.col("_first")
    return (
        pieces.join(before, ["length", "task"]).withColumn("_rank", rank)
        # The plan has a few rows for each possible length, however large the corpus.
        .join(F.broadcast(plan), (F.col("length") == F.col("_length"))
              & F.col("_rank").between(F.col("_first"), F.col("_last")))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(step / F.col("_each")))
        .withColumn("offset", F.col("_offset") + step % F.col("_each") * F.col("length"))
        .select(*[c for c in pieces.columns if c not in ("task", "place")], "sequence_id", "offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packed pieces with their tokens: ``doc_id, piece, start, length, tokens, sequence_id, offset``.

    Reads ``doc_id`` and ``text``; other columns are left out, and an empty table gives no piece.
    A null or empty text is a piece with just the end id; repeated rows are packed each for itself.
    """
    return pack(materialize(token_pieces(docs, vocabulary, capacity), "token-pieces"), capacity)
