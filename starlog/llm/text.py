"""Vectorised word hashing over Arrow string columns.

Words are runs of bytes that are no separator, so a word is hashed without
decoding it: a prefix sum of letter values times powers of an odd number gives
every word's polynomial hash modulo 2**64 in a few passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(2024)

#: Blank, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

#: Everything but ASCII letters and the bytes of non-ASCII characters.
NON_LETTERS = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])

#: A random value for every byte; A-Z have the values of a-z.
LETTERS = _rng.integers(1, 2**63, 256, dtype=np.uint64)
LETTERS[65:91] = LETTERS[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return up(_BASE), up(pow(_BASE, -1, 2**64))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row bounds) for runs of whole rows of about
    ``limit`` bytes; a longer text is a run of its own.  Null texts are empty."""
    if not len(column):
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums P and factors F: the bytes from a to b hash to
    ``(P[b] - P[a]) * F[a]``, wherever they stand."""
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * power[: len(data)], out=total[1:])
    return total, inverse


def words(data: np.ndarray, rows: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and each row's bounds in them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads, tails = rows[:-1][rows[:-1] < len(data)], rows[1:][rows[1:] > 0] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total, factor = running_hash(data)
    return mix((total[ends] - total[starts]) * factor[starts]), np.searchsorted(starts, rows)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words of one text, as sorted hashes; a
    shorter text is one run, and a text without words has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(runs)]
    return np.unique(mix(runs + np.uint64(size)))
