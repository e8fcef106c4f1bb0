"""Words of a text as 64-bit hashes, computed without making a Python object for each word."""

from __future__ import annotations

import numpy as np

#: Longest stretch hashed at once; longer texts are cut between words.
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
#: ASCII white space: the space and the five control characters from tab to carriage return.
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = powers(_BASE, CHUNK_BYTES)
_INVERSES = powers(pow(_BASE, -1, 2**64), CHUNK_BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits; distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _hash_stretch(data: np.ndarray) -> np.ndarray:
    spread, inverse = _POWERS, _INVERSES
    if len(data) > len(spread):  # one word longer than a chunk
        spread = powers(_BASE, len(data))
        inverse = powers(pow(_BASE, -1, 2**64), len(data))
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * spread[: len(data)], out=sums[1:])
    starts, ends = edges[::2], edges[1::2]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_words(text: bytes) -> np.ndarray:
    """One hash for each run of bytes between ASCII white space, in order of appearance."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= CHUNK_BYTES:
        return _hash_stretch(data)
    parts, start = [], 0
    while start < len(data):
        end = min(start + CHUNK_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        parts.append(_hash_stretch(data[start:end]))
        start = end
    return np.concatenate(parts)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` consecutive words; none if there are fewer words."""
    count = len(words) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    runs = np.zeros(count, np.uint64)
    for place in range(length):
        runs = runs * np.uint64(_BASE) + words[place : place + count]
    return mix(runs)
