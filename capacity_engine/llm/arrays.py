"""Text columns as numpy arrays.

Operators that look at every byte or word of a corpus run inside Arrow tasks
on the column's own UTF-8 buffer: positions, words and their hashes are arrays,
and no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Separators of words: space, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a piece holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total, first = np.cumsum(size), 0
        while first < len(total):
            before = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and the rows' bounds in them. Nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each unbroken run of true values within one row."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def rows_of(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The row that holds each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def gather(symbols: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The spans' symbols, end to end."""
    ends = np.cumsum(length)
    return symbols[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any span of a sequence, from one pass over it.

    A span's hash depends on its symbols alone, not on where it stands. Symbols
    are bytes, or 64-bit hashes such as those of words.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols) + 1
        if len(_powers[0]) < n:
            size = max(n, 1 << 16)
            for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                _powers[k] = np.cumprod(steps, dtype=np.uint64)
        values = _SYMBOLS[symbols] if symbols.dtype == np.uint8 else symbols
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * _powers[0][:n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _powers[1][start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length`` symbols, by start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:length + n] - self.sums[:n]) * _powers[1][:n])


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the column, start and end of each word, its hash, and each row's bounds among the words."""
    data, bounds = utf8(column)
    start, end = runs(~SPACE[data], bounds)
    return data, start, end, SpanHash(data).of(start, end), np.searchsorted(start, bounds)
