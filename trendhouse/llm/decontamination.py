"""Find benchmark questions and answers that leaked into training documents.

Texts are normalised to lower-case words; digits and everything beyond ASCII belong to words.  Each
benchmark item gives all its windows of ten words, and one Aho-Corasick automaton finds them all in
a single scan of a document.  Matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.llm.batches import map_batches
from trendhouse.operators.materialize import materialize

WINDOW_WORDS = 10
#: Text of the windows in one automaton; a larger benchmark is scanned for in several passes.
AUTOMATON_BYTES = 32 << 20
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Letters in lower case, digits and bytes of non-ASCII characters stay; the rest separates words.
_NORMAL = bytes(
    byte if byte >= 0x80 or 0x30 <= byte <= 0x39 else byte | 0x20 if chr(byte).isalpha() else 0x20
    for byte in range(256))
#: A run of hit words: places of its first and last word, and its character range in the text.
HIT = pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")])
FOUND = ("doc_id long, text string, n_words long, "
         "hits array<struct<first: int, last: int, start: int, end: int>>, items array<string>")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text; none for a null text."""
    return (text or "").encode().translate(_NORMAL).split()


def _framed(words: list[bytes]) -> str:
    """Words between single spaces, one character for each byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window of the items with the ids of those that have it: ``window, items``.

    An item of fewer words is one window; one without words has none.  An item without an id is
    looked for like any other but appears in no list of ids.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows, items = [], []
        for item, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = words_of(text)
            for start in range(max(len(words) - length, 0) + 1 if words else 0):
                windows.append(_framed(words[start : start + length]))
                items.append(item)
        return pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(items, pa.string())],
                                          names=["window", "item"])

    windows = map_batches(benchmark.select(F.col("item_id").cast("string"), "text"), run, "window string, item string")
    return windows.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _with_places(text: str, ranges: list[tuple[int, int]]) -> list[dict]:
    """Map ranges of words to character offsets of the original text."""
    places = [match.span() for match in _WORD.finditer(text)]
    return [{"first": first, "last": last, "start": places[first][0], "end": places[last][1]}
            for first, last in ranges]


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges (both ends included) in order, with those that overlap or touch made one."""
    out: list[list[int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [(first, last) for first, last in out]


def _scan(docs: DataFrame, windows: list[tuple[str, list[str]]], keep_text: bool) -> DataFrame:
    """Add what one automaton finds to the ``hits`` and ``items`` of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    built: list[ahocorasick.Automaton] = []

    def automaton() -> ahocorasick.Automaton:
        if not built:
            built.append(ahocorasick.Automaton())
            for window, items in shared.value:
                built[0].add_word(window, (len(window), items))
            built[0].make_automaton()
        return built[0]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, all_hits, all_items = [], [], []
        old_hits, old_items = (batch.column(place).to_pylist() for place in (3, 4))
        for text, hits, items in zip(batch.column(1).to_pylist(), old_hits, old_items):
            words = words_of(text)
            framed = _framed(words)
            found = list(automaton().iter(framed)) if shared.value and words else []
            if found:
                spaces = np.flatnonzero(np.frombuffer(framed.encode("latin-1"), np.uint8) == 0x20)
                last = np.searchsorted(spaces, [end for end, _ in found]) - 1
                first = np.searchsorted(spaces, [end + 1 - size for end, (size, _) in found])
                ranges = [*((hit["first"], hit["last"]) for hit in hits), *zip(first.tolist(), last.tolist())]
                hits = _with_places(text, merged(ranges))
                items = sorted({*items, *(item for _, (_, ids) in found for item in ids)})
            counts.append(len(words))
            all_hits.append(hits)
            all_items.append(items)
        text = batch.column(1) if keep_text else pa.nulls(batch.num_rows, pa.string())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), text, pa.array(counts, pa.int64()), pa.array(all_hits, pa.list_(HIT)),
             pa.array(all_items, pa.list_(pa.string()))], names=["doc_id", "text", "n_words", "hits", "items"])

    return map_batches(docs, run, FOUND)


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS,
                       automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """For each document what it shares with the benchmark.

    ``n_words`` and ``n_hit`` count its words and those inside windows of benchmark items,
    ``item_ids`` are the items (as sorted text) and ``hits`` the runs of hit words with their
    character ranges in the original text.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``benchmark``; other
    columns are left out.  A null text has no words.  Repeated rows are reported each for itself.
    An empty benchmark hits nothing.
    """
    windows = materialize(benchmark_windows(benchmark, length), "benchmark-windows")
    size = windows.agg(F.sum(F.octet_length("window"))).first()[0] or 0
    blocks = size // automaton_bytes + 1
    found = docs.select(
        F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first: int, last: int, start: int, end: int>>").alias("hits"),
        F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        if block:
            found = materialize(found, "contamination")
        found = _scan(found, [(row.window, row["items"]) for row in part], keep_text=block < blocks - 1)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["last"] - hit["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.col("items").alias("item_ids"), "hits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark window, all columns as they are.

    Rows are told apart by a hash of their text, so that they need no id and may share one.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    hit = find_contamination(texts, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("found")).distinct()
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["found"], "left_anti")
