"""Align the tokens of two tokenizers, to carry what is known of one vocabulary over to the other.

Both tokenizers cut the same bytes, so a token's end is a place in the text.  Where both have an end, the
tokens up to there cover the same bytes and form a group; within a group each token of one side is linked
with each of the other.  How many documents hold a pair of linked tokens says how well the pair fits.

Pairs are counted in blocks of documents, each pair once for a block.  So what is shuffled are the pairs
that a block has, not those of each document, and each block is sent the counts of its own pairs only.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trendhouse.llm.batches import small_batches

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in a row from which on the fast encoder may run out of stack.
_LONG_SPACE = re.compile(r"\s{1000}")
#: Pairs of linked tokens that the documents of a block have together, but for a longer document.
BLOCK_PAIRS = 2_000_000
#: Links of a group from which on equal tokens are counted instead of listed.
_WIDE = 1 << 16
_PAIR = 1 << 32  # a pair is the one id times this, plus the other
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, "
           "uses array<long>, block long")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others as letters from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + place): byte for place, byte in enumerate(rest)}


class ByteTokenizer:
    """A byte-level BPE vocabulary whose ids follow the order of its merges."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the JSON text of a tokenizer."""
        content, letters = json.loads(vocabulary), _byte_of_letter()
        special = {token["content"] for token in content["added_tokens"]}
        ids = {bytes(map(letters.get, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.slow = Tokenizer.from_str(vocabulary)
        self.slow.encode_special_tokens = True  # their names in a text are plain text
        self.tokens = _token_bytes(ids)

    def encode(self, text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def _token_bytes(ids: dict[bytes, int]) -> pa.Array:
    table = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        table[i] = token
    return pa.array(table, pa.large_binary())


def _piece_bytes(pieces: SentencePieceProcessor) -> pa.Array:
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return pa.array([bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                     for i, name in enumerate(names)], pa.large_binary())


def _joined(table: pa.Array, places: np.ndarray) -> bytes:
    """The entries at these places, one after another."""
    return table.take(pa.array(places)).buffers()[2].to_pybytes() if len(places) else b""


def common_cuts(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both sides have a token's end: how many tokens each has up to there.

    ``one`` and ``other`` are the ends of the tokens in the text.
    """
    at_one = dict(zip(one.tolist(), range(1, len(one) + 1)))
    at_other = dict(zip(other.tolist(), range(1, len(other) + 1)))
    common = sorted(at_one.keys() & at_other.keys())
    return (np.fromiter(map(at_one.get, common), np.int64, len(common)),
            np.fromiter(map(at_other.get, common), np.int64, len(common)))


def linked_pairs(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of tokens that share a group, and how often each does."""
    width_a, width_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    links = width_a * width_b
    wide = links > _WIDE
    pairs, uses = [], []
    for group in np.flatnonzero(wide):
        some_a, count_a = np.unique(a[cuts_a[group] - width_a[group] : cuts_a[group]], return_counts=True)
        some_b, count_b = np.unique(b[cuts_b[group] - width_b[group] : cuts_b[group]], return_counts=True)
        pairs.append((some_a[:, None] * _PAIR + some_b).ravel())
        uses.append((count_a[:, None] * count_b).ravel())
    links = np.where(wide, 0, links)
    group = np.repeat(np.arange(len(links)), links)
    place = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    in_a, in_b = np.divmod(place, width_b[group])
    pairs.append(a[(cuts_a - width_a)[group] + in_a] * _PAIR + b[(cuts_b - width_b)[group] + in_b])
    uses.append(np.ones(len(group), np.int64))
    found, back = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(back, np.concatenate(uses), len(found)).astype(np.int64)


class Aligner:
    def __init__(self, vocabulary: str, model: bytes):
        self.a, self.b = ByteTokenizer(vocabulary), SentencePieceProcessor(model_proto=model)
        self.tokens_a, self.tokens_b = self.a.tokens, _piece_bytes(self.b)
        self.lengths_a, self.lengths_b = (np.diff(np.asarray(table.buffers()[1]).view(np.int64))
                                          for table in (self.tokens_a, self.tokens_b))
        # Ids as text with what follows them: within a side, at its end, at the end of the group.
        self.written = pa.array([f"{i}{mark}" for size, marks in ((len(self.tokens_a), ",|"), (len(self.tokens_b), ",;"))
                                 for mark in marks for i in range(size)], pa.large_string())

    def write(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[cuts_a - 1] = last_b[cuts_b - 1] = True
        before_a = np.repeat(np.concatenate(([0], cuts_b[:-1])), np.diff(cuts_a, prepend=0))
        before_b = np.repeat(cuts_a, np.diff(cuts_b, prepend=0))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_a] = a + last_a * len(self.tokens_a)
        order[np.arange(len(b)) + before_b] = b + last_b * len(self.tokens_b) + 2 * len(self.tokens_a)
        return _joined(self.written, order)[:-1].decode()

    def align(self, text: str, pieces: list[int]) -> tuple | None:
        """Counts, written groups and linked pairs; none if the tokens don't give back the text."""
        a, b = np.array(self.a.encode(f" {text}"), np.int64), np.array(pieces, np.int64)
        whole = f" {text}".encode()
        if not text or _joined(self.tokens_a, a) != whole or _joined(self.tokens_b, b) != whole:
            return None
        cuts_a, cuts_b = common_cuts(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]))
        pairs, uses = linked_pairs(a, b, cuts_a, cuts_b)
        return len(a), len(b), len(cuts_a), int(uses.sum()), self.write(a, b, cuts_a, cuts_b), pairs, uses


@lru_cache(1)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    """One for each Python process, which works on many tasks."""
    return Aligner(vocabulary, model)


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Token groups of each document, in a byte-level BPE vocabulary (a) and a sentence-piece model (b).

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` are the distinct linked
    tokens, ids of a times 2^32 plus ids of b, and ``uses`` how often each is linked.  ``block`` is for
    :func:`score_links`.  A space is put before each text, as sentence-piece models do.

    Reads ``doc_id`` and ``text``; other columns are left out.  A null or empty text, and one that either
    side's tokens don't give back byte for byte, has no tokens.  Repeated rows are aligned each for itself.
    """
    schema = pa.schema([("doc_id", pa.int64()), *[(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")],
                        ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("uses", pa.list_(pa.int64())),
                        ("block", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, size = _aligner(vocabulary, model), TaskContext.get().partitionId() << 32, 0
        for batch in (small for large in batches for small in small_batches(large)):
            ids, texts = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()]
            rows = []
            for doc_id, text, pieces in zip(ids, texts, aligner.b.encode(texts, num_threads=1)):
                found = aligner.align(text, pieces) or (0, 0, 0, 0, "", [], [])
                if size and size + len(found[-1]) > BLOCK_PAIRS:
                    block, size = block + 1, 0
                size += len(found[-1])
                rows.append((doc_id, *found, block))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, is_best``: how many documents hold each pair, and whether no pair of its a id has more."""
    per_block = _pairs_of_blocks(aligned)
    counts = per_block.groupBy("pair").agg(F.sum("count").alias("count"))
    # An id has as many partners as the other vocabulary has ids, at most.
    same_a = Window.partitionBy(F.floor(F.col("pair") / F.lit(_PAIR)))
    return counts.withColumn("is_best", F.col("count") == F.max("count").over(same_a))


def _pairs_of_blocks(aligned: DataFrame) -> DataFrame:
    return aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count(F.lit(1)).alias("count"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Each row of :func:`align_tokens` with ``n_best`` and ``count_sum``, without its pairs.

    ``count_sum`` adds up, over all links, how many documents hold the pair; ``n_best`` counts the links
    whose pair is the commonest of its a id, ties included.  ``aligned`` must be stored, not computed again
    on each read, as blocks refer to its tasks.
    """
    known = _pairs_of_blocks(aligned).drop("count").join(pair_counts(aligned), "pair").select(
        F.col("block").alias("to_block"), "pair", "count", "is_best")
    kept = [field for field in aligned.schema if field.name not in ("pairs", "uses", "block")]
    names = [field.name for field in kept]

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        pair, count, is_best = (counts.column(name).to_numpy() for name in ("pair", "count", "is_best"))
        rows = rows.combine_chunks()
        pairs, uses = (rows.column(name).combine_chunks() for name in ("pairs", "uses"))
        at, uses = np.searchsorted(pair, pairs.flatten().to_numpy()), uses.flatten().to_numpy()
        ends = np.cumsum([0, *pairs.value_lengths().to_pylist()])

        def add_up(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[ends]))

        return pa.table([*(rows.column(name) for name in names), add_up(uses * is_best[at]), add_up(uses * count[at])],
                        names=[*names, "n_best", "count_sum"])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return aligned.groupBy("block").cogroup(known.groupBy("to_block")).applyInArrow(score, f"{columns}, n_best long, count_sum long")
