"""Word and shingle hashes of whole Arrow columns, computed with numpy.

The bytes of many texts are hashed at once: random values per byte, weighted by
powers of an odd number, are summed over each word.  Work goes in steps of
bounded size, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MISSING = np.uint64(0x7F4A7C159E3779B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base, and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 2**64)))


def runs_of_texts(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive parts of a column, each of about ``size`` bytes of text or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        yield texts.slice(start, stop - start)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first text, word hashes, offsets)`` for consecutive runs of texts.

    ``offsets[i]`` to ``offsets[i + 1]`` are the words of the run's text ``i``.
    A null text has no words.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, raw = column.buffers()
    ends = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + STEP_BYTES, "right")) - 1)
        cut = ends[first:last + 1] - ends[first]
        part = data[ends[first]:ends[last]]
        solid = ~_IS_SPACE[part]
        bounds = cut[(cut > 0) & (cut < len(part))]
        edge = np.zeros(len(part) + 1, bool)  # between a character and the one before it
        edge[bounds] = edge[[0, -1]] = True
        padded = np.r_[False, solid, False]
        starts = np.flatnonzero(solid & (~padded[:-2] | edge[:-1]))
        stops = np.flatnonzero(solid & (~padded[2:] | edge[1:])) + 1
        up, down = _powers(max(STEP_BYTES, 1 << (len(part)).bit_length()))
        total = np.r_[np.uint64(0), np.cumsum(np.where(solid, _BYTE[part] * up[:len(part)], np.uint64(0)))]
        yield first, mix((total[stops] - total[starts]) * down[starts]), np.searchsorted(starts, cut)
        first = last


def shingles(words: np.ndarray, offsets: np.ndarray, k: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of ``k``-word windows, how many different words each has, and the offsets per text.

    A text of one to ``k - 1`` words is one window.
    """
    counts = np.diff(offsets)
    n = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
    bounds = np.r_[0, np.cumsum(n)]
    if not bounds[-1]:
        return np.zeros(0, np.uint64), np.zeros(0), bounds
    at = np.repeat(offsets[:-1] - bounds[:-1], n) + np.arange(bounds[-1])
    stop = np.repeat(offsets[1:], n)
    window = [np.where(at + j < stop, words[np.minimum(at + j, len(words) - 1)], _MISSING) for j in range(k)]
    total = sum(w * np.uint64(pow(_BASE, 2 * j + 1, 2**64)) for j, w in enumerate(window))
    different = np.ones(len(at))
    for j in range(1, k):
        different += ~np.logical_or.reduce([window[j] == window[i] for i in range(j)])
    return mix(total), different, bounds
