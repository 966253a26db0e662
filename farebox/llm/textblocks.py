"""Texts of Arrow batches as flat byte arrays, so that words, hashes and cuts need no per-row Python.

Batches are taken in blocks of a few megabytes of text, which bounds the
memory of a task whatever the length of its documents or its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

#: Bytes of words that any ASCII white space separates.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words of letters and digits: 0-9, a-z and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in order, in slices of about ``limit`` bytes of text (a longer text is a slice alone)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(low, high - low)
            low = high


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the n+1 offsets of its rows. NULL is empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string()).cast(pa.large_binary())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def column_of(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The inverse of ``flat``: a string or binary column."""
    wide = pa.large_string() if pa.types.is_string(kind) else pa.large_binary()
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
               pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(wide, len(offsets) - 1, buffers).cast(kind)


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per row the index of its first word (n+1 values)."""
    n = len(data)
    on = np.zeros(n + 1, bool)
    on[:n] = inside[data]
    before = np.zeros(n + 1, bool)
    before[1:] = on[:-1]
    before[offsets] = False
    starts = np.flatnonzero(on & ~before)
    after = np.zeros(n + 1, bool)
    after[:-1] = on[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(on & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class Powers:
    """Powers of a base modulo 2**64, each the product of an entry of two short tables."""

    BITS = 12

    def __init__(self, base: int):
        self.low = self._table(base)
        self.high = self._table(pow(base, 1 << self.BITS, 2**64))

    def _table(self, base: int) -> np.ndarray:
        table = np.full(1 << self.BITS, base, np.uint64)
        table[0] = 1
        return np.cumprod(table, dtype=np.uint64)

    def at(self, exponents: np.ndarray) -> np.ndarray:
        """Of any exponents below 2**36."""
        found = self.low[exponents & 4095]
        if len(exponents) and exponents.max() >> 24:
            found *= Powers(int(self.high[-1]) * int(self.high[1]) % 2**64).low[exponents >> 24]
        found *= self.high[(exponents >> self.BITS) & 4095]
        return found

    def scale(self, values: np.ndarray, out: np.ndarray) -> None:
        """Multiplies each value by the power of its index."""
        for low in range(0, len(values), 1 << self.BITS):
            part = slice(low, min(low + (1 << self.BITS), len(values)))
            factor = self.at(np.array([low]))[0]
            np.multiply(values[part], self.low[:part.stop - low] * factor, out=out[part])


_FORWARD, _BACKWARD = Powers(_BASE), Powers(pow(_BASE, -1, 2**64))


class RangeHash:
    """64-bit polynomial hashes of any ranges of a sequence, equal for equal ranges."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        _FORWARD.scale(values, out=self.sums[1:])
        np.cumsum(self.sums, out=self.sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * _BACKWARD.at(starts)

    def rolling(self, width: int) -> np.ndarray:
        """The hash of each range of ``width`` values, by its start."""
        n = max(0, len(self.sums) - width)
        hashes = self.sums[width:] - self.sums[:n]
        _BACKWARD.scale(hashes, out=hashes)
        return hashes


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A well mixed 64-bit hash of each word's bytes."""
    x = RangeHash(byte_values(data)).of(starts, ends)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def per_row(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds ``first`` (n+1 of them)."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[first])
