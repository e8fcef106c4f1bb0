"""Fingerprints of documents from their improbable features.

Most byte windows of a text are of a kind that every text has.  What marks a text are the windows
whose entropy is rare in the corpus: in each neighbourhood the rarest window stands out, and windows
that do so often enough become features.  They go into a chain of small Bloom filters, and two
documents are alike as far as the bits of their filters overlap beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendhouse.llm.batches import map_batches, small_batches
from trendhouse.llm.words import mix

#: Bytes of a window, and windows of the neighbourhood in which it has to be the rarest.
WINDOW = 64
#: In so many neighbourhoods it has to be so.
POPULARITY = 16
FILTER_BITS, FEATURES, HASHES = 2048, 160, 5
#: Steps in which the entropy of a window is told apart.
LEVELS = 1024
#: Bytes looked at together, so that they stay in a processor's cache.
_GROUP = 1 << 17
_N = np.arange(1, WINDOW + 2, dtype=float)
#: What one more equal byte adds to the sum of c * log2(c), in fixed point.
_STEP = np.concatenate([[0, 0], np.round(np.diff(_N * np.log2(_N)) * (1 << 16))]).astype(np.int64)
_TOP = round(WINDOW * np.log2(WINDOW) * (1 << 16))
_FACTORS = np.random.default_rng(11).integers(1, 2**63, WINDOW // 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level of the entropy of the window at each place; ``data`` has a window's bytes at least."""
    leaving, entering = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for step in range(1, WINDOW):
        equal = (data[:-step] == data[step:]).view(np.uint8)
        leaving[:-step] += equal
        entering[step:] += equal
    first = np.unique(data[:WINDOW], return_counts=True)[1]
    change = _STEP[entering[WINDOW:]] - _STEP[leaving[:-WINDOW]]
    start = int(sum(_STEP[1 : count + 1].sum() for count in first))
    sums = np.concatenate([[start], start + np.cumsum(change)])
    return ((_TOP - sums) * (LEVELS - 1) // _TOP).clip(0, LEVELS - 1)


def _groups(texts: list[bytes]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Texts joined up to a group's size: their places in the list, the bytes, where each text starts."""
    places, size = [], 0
    for place, text in enumerate(texts):
        places.append(place)
        size += len(text)
        if size >= _GROUP or place == len(texts) - 1:
            joined = b"".join([*(texts[p] for p in places), bytes(WINDOW)])
            starts = np.cumsum([0, *(len(texts[p]) for p in places)])
            yield places, np.frombuffer(joined, np.uint8), starts
            places, size = [], 0


def _whole(starts: np.ndarray, count: int) -> np.ndarray:
    """Which windows lie in one text."""
    ends = np.repeat(starts[1:], np.diff(starts))
    inside = np.zeros(count, bool)
    inside[: len(ends)] = np.arange(len(ends)) + WINDOW <= ends
    return inside


def level_counts(texts: list[bytes]) -> np.ndarray:
    """How many windows of the texts have each entropy level."""
    total = np.zeros(LEVELS, np.int64)
    for _, data, starts in _groups(texts):
        levels = _entropy_levels(data)
        total += np.bincount(levels[_whole(starts, len(levels))], minlength=LEVELS)
    return total


def features(texts: list[bytes], rarity: np.ndarray) -> list[np.ndarray]:
    """Hashes of each text's features in order; ``rarity`` ranks the levels, the rarest first.

    A text shorter than a window is one feature; an empty one has none.
    """
    found: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(texts)
    for places, data, starts in _groups(texts):
        levels = _entropy_levels(data)
        key = rarity[levels].astype(np.int64) << 32 | np.arange(len(levels))
        key[~_whole(starts, len(levels))] = np.iinfo(np.int64).max
        edge = np.full(WINDOW - 1, np.iinfo(np.int64).max)
        least, reach = np.concatenate([edge, key, edge]), 1
        while reach < WINDOW:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        least = least[least != np.iinfo(np.int64).max] & 0xFFFFFFFF
        chosen = np.flatnonzero(np.bincount(least) >= POPULARITY) if len(least) else least
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen]
        hashes = mix((windows.view(np.uint64) * _FACTORS).sum(axis=1, dtype=np.uint64))
        cuts = np.searchsorted(chosen, starts)
        for place, a, b in zip(places, cuts, cuts[1:]):
            text = texts[place]
            if 0 < len(text) < WINDOW:
                short = np.frombuffer(text.ljust(WINDOW, b"\0"), np.uint64)
                found[place] = mix((short * _FACTORS).sum(dtype=np.uint64, keepdims=True))
            else:
                found[place] = hashes[a:b]
    return found


def bloom_chain(hashes: np.ndarray) -> np.ndarray:
    """Bits of the filters, one row for every ``FEATURES`` features."""
    bits = np.zeros((-(-len(hashes) // FEATURES), FILTER_BITS), bool)
    row = np.arange(len(hashes)) // FEATURES
    for turn in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * turn)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(bits, axis=1)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """From 0 (no more bits in common than by chance) to 1; two empty chains are alike.

    Each filter of the shorter chain is compared with its best match in the other one.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    small, large = sorted((one, other), key=lambda chain: (len(chain), chain.tobytes()))
    small, large = small.view(np.uint64), large.view(np.uint64)
    sizes = np.bitwise_count(large).sum(axis=1, dtype=float)
    best = []
    for row in small:
        size = float(np.bitwise_count(row).sum())
        common = np.bitwise_count(large & row).sum(axis=1, dtype=float)
        chance = size * sizes / FILTER_BITS
        most = np.minimum(size, sizes)
        best.append((size, np.max((common - chance) / np.maximum(most - chance, 1e-9))))
    total = sum(size for size, _ in best)
    return float(np.clip(sum(size * value for size, value in best) / total, 0, 1))


def entropy_rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how few windows of all texts have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in (small for large in batches for small in small_batches(large)):
            total += level_counts([(text or "").encode() for text in batch.column(0).to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(total)], names=["level", "n"])

    counts = docs.select("text").mapInArrow(run, "level int, n long").groupBy("level").agg(F.sum("n").alias("n"))
    total = np.zeros(LEVELS, np.int64)
    for row in counts.collect():  # one row for each level
        total[row.level] = row.n
    # Levels that no window has rank last: they are not rare features but none.
    order = np.lexsort([np.arange(LEVELS), np.where(total == 0, np.iinfo(np.int64).max, total)])
    rank = np.empty(LEVELS, np.int64)
    rank[order] = np.arange(LEVELS)
    return rank


def encoded(chain: np.ndarray) -> str:
    """A chain of filters as text; empty for no filter."""
    return base64.b64encode(chain.tobytes()).decode()


def decoded(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, FILTER_BITS // 8)


def fingerprint(texts: list[str | None], rarity: np.ndarray) -> list[np.ndarray]:
    """Filter chain of each text; a null text counts as empty."""
    return [bloom_chain(hashes) for hashes in features([(text or "").encode() for text in texts], rarity)]


def fingerprint_texts(table: DataFrame, texts: dict[str, str], rarity: np.ndarray,
                      near: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Put fingerprints in the place of text columns, and compare them.

    ``texts`` gives the name of the fingerprint for each text column, ``near`` the two text columns
    whose likeness a new column holds.  Other columns stay as they are, repeated rows too.  Equal
    texts have equal fingerprints; a null text counts as empty.
    """
    near = near or {}
    others = [c for c in table.columns if c not in texts]
    schema = T.StructType([*(table.schema[c] for c in others),
                           *(T.StructField(name, T.StringType()) for name in texts.values()),
                           *(T.StructField(name, T.DoubleType()) for name in near)])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {c: batch.column(len(others) + place).to_pylist() for place, c in enumerate(texts)}
        known = list({text or "" for column in columns.values() for text in column})
        chains = dict(zip(known, fingerprint(known, rarity)))
        made = [pa.array([encoded(chains[text or ""]) for text in columns[c]], pa.string()) for c in texts]
        alike = [pa.array([likeness(chains[a or ""], chains[b or ""]) for a, b in zip(columns[one], columns[other])],
                          pa.float64()) for one, other in near.values()]
        return pa.RecordBatch.from_arrays([*batch.columns[: len(others)], *made, *alike], names=schema.names)

    return map_batches(table.select(*others, *texts), run, schema)
