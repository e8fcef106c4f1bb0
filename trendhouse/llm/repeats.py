"""Remove long passages that occur more than once in a corpus, word for word.

A repeated window of words holds at least one whole block of about half its length, counted from the
start of its document.  Such blocks of all documents are the index, and every run of as many words
probes it.  Only where a block occurs elsewhere are whole windows compared, so that each hit grows to
the full length of the repeat, across block borders.

Hashes travel in packed arrays, each once for a task however often it occurs there; so a passage that a
third of all documents share puts no load on a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.llm.batches import map_batches, small_batches
from trendhouse.llm.words import hash_runs, hash_words
from trendhouse.operators.materialize import materialize

WINDOW_WORDS = 35
#: Text whose hashes one task compares at a time.
BUCKET_BYTES = 16 << 20
#: Hashes gathered before they are handed on.
_GATHERED = 4_000_000


def _in_buckets(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted hashes by their top ``bits``, with the next 32 bits of each."""
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
    rest = (hashes >> np.uint64(32 - bits)).astype(np.uint32)
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    for start, end in zip(cuts, cuts[1:]):
        yield int(buckets[start]), rest[start:end]


def _short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bucket and rest as one number."""
    return (hashes >> np.uint64(32 - bits)).view(np.int64)


def repeated_blocks(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """Short hashes ``block`` of the index blocks that some other run of ``length`` words equals.

    Now and then an unequal run has the same short hash; whole windows are compared later.
    """
    schema = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("hashes", pa.binary())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[np.ndarray] = []
        blocks: list[np.ndarray] = []

        def hand_on() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(runs), return_counts=True)
            rows = [(bucket, kind, part.tobytes())
                    for kind, hashes in enumerate((found[counts == 1], found[counts > 1], np.unique(np.concatenate(blocks))))
                    for bucket, part in _in_buckets(hashes, bits)]
            runs.clear()
            blocks.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 3, schema.types)],
                schema=schema)

        for batch in (small for large in batches for small in small_batches(large)):
            for text in batch.column(0).to_pylist():
                hashes = hash_runs(hash_words((text or "").encode()), length)
                runs.append(hashes)
                blocks.append(hashes[::length])
            if sum(map(len, runs)) > _GATHERED:
                yield hand_on()
        if runs:
            yield hand_on()

    def compare(group: pa.Table) -> pa.Table:
        bucket = group.column("bucket")[0].as_py()
        parts: list[list[np.ndarray]] = [[np.zeros(0, np.uint32)] for _ in range(3)]
        for kind, hashes in zip(group.column("kind").to_pylist(), group.column("hashes")):
            parts[kind].append(np.frombuffer(hashes.as_buffer(), np.uint32))
        once, often, index = map(np.concatenate, parts)
        once.sort()
        repeated = np.union1d(once[1:][once[1:] == once[:-1]], often)
        # A run may be single in one task and repeated in another; then it is in ``often`` anyway.
        found = np.intersect1d(repeated, index).astype(np.int64)
        return pa.table({"block": pa.array(found | bucket << 32)})

    packed = docs.select("text").mapInArrow(gather, "bucket int, kind int, hashes binary")
    return packed.groupBy("bucket").applyInArrow(compare, "block long")


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``row, starts``: where windows of ``length`` words start that occur elsewhere too.

    ``docs`` has ``row``, which tells apart rows that differ, and ``text``.
    """
    block = (length + 1) // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(size // BUCKET_BYTES, 1).bit_length(), 30)
    repeated = materialize(repeated_blocks(docs, block, bits), "repeated-blocks")

    def index(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [_short(hash_runs(hash_words((text or "").encode()), block)[::block], bits)
                 for text in batch.column(1).to_pylist()]
        counts = [len(hashes) for hashes in found]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), counts))),
             pa.array(np.concatenate([np.arange(count, dtype=np.int32) for count in counts])),
             pa.array(np.concatenate(found))], names=["row", "place", "block"])

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, starts, hashes = [], [], []
        for row, text, places in zip(*(column.to_pylist() for column in batch.columns)):
            every = hash_runs(hash_words(text.encode()), length)
            near = np.unique(np.array(places)[:, None] * block + np.arange(block - length, 1))
            near = near[(near >= 0) & (near < len(every))]
            rows.append(np.full(len(near), row))
            starts.append(near.astype(np.int32))
            hashes.append(every[near].view(np.int64))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(column)) for column in (rows, starts, hashes)], names=["row", "start", "window"])

    blocks = map_batches(docs.select("row", "text"), index, "row long, place int, block long")
    hits = blocks.join(repeated, "block", "left_semi").groupBy("row").agg(F.collect_set("place").alias("places"))
    near = map_batches(docs.join(hits, "row").select("row", "text", "places"), windows,
                       "row long, start int, window long")
    near = materialize(near, "windows")
    again = near.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return near.join(again, "window", "left_semi").groupBy("row").agg(F.collect_set("start").alias("starts"))


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: each text without the words that repeated windows cover.

    Words stand between ASCII white space, and the words kept are joined by single spaces.  Windows are
    judged on the texts as they come: a passage goes wherever it occurs, its first place included.
    Reads ``doc_id`` and ``text``; other columns are left out.  A null text has no words.  Of repeated
    rows, each is a repeat of the others.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row"))
    repeats = find_repeats(docs, length)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts, removed = [], [], []
        for text, starts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = (text or "").encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            if starts:
                np.add.at(change, starts, 1)
                np.add.at(change, np.array(starts) + length, -1)
            covered = np.cumsum(change[:-1]) > 0
            texts.append(b" ".join(word for word, gone in zip(words, covered.tolist()) if not gone).decode()
                         if starts else b" ".join(words).decode())
            counts.append(len(words))
            removed.append(int(covered.sum()))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_words", "n_removed"])

    joined = docs.join(repeats, "row", "left").select("doc_id", "text", "starts")
    return map_batches(joined, cut, "doc_id long, text string, n_words long, n_removed long")
