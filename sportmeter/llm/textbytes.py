"""Vectorised work on the UTF-8 bytes of a column of texts, for use inside Arrow functions.

A batch of texts is one byte array with document offsets. Words, windows of words and their hashes
are then array operations over the whole batch, with no Python code per word. Batches are cut by
their bytes, so memory depends on the largest text and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODE = np.random.RandomState(7).randint(1, 2**62, 256, dtype=np.int64).astype(_U) * _U(2) + _U(1)
#: Tables of powers grow by so many at a time.
_POWER_STEP = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended on demand."""

    up = np.ones(1, _U)
    down = np.ones(1, _U)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = -(-n // _POWER_STEP) * _POWER_STEP
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, _U)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=_U))
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row and the documents' offsets into them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and len(data) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds at most `limit` bytes of text, or a single longer text.

    Parts are copies, so that a batch can go before the next one is read, and Arrow gives back what it keeps
    of it: worker processes live on after their tasks, beside whatever needs the memory then.
    """
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1] if len(sizes) else []
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
            yield batch.take(pa.array(np.arange(start, stop)))
            start = stop
        del batch, sizes, ends
        pa.default_memory_pool().release_unused()


class Words:
    """Words (runs of bytes other than ASCII white space) of a batch of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data, self.offsets = data, offsets
        solid = ~_SPACE[data]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        inner = offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        first[inner] = solid[inner]
        last[inner - 1] = solid[inner - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Index of the first word of each document, and one past the last.
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self.lower = lower

    @property
    def doc(self) -> np.ndarray:
        """Document (row of the batch) of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(_LOWER[self.data] if self.lower else self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte span, from running sums: equal bytes give equal hashes anywhere."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_CODE[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every `width` consecutive values, starting at each position that has that many."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, _U)
    for i in range(width):
        out = out * _U(_BASE) + hashes[i:i + n]
    return mix(out)


def windows_within(bounds: np.ndarray, width: int) -> np.ndarray:
    """Start positions of the windows that do not cross a document's bounds."""
    spans = np.maximum(np.diff(bounds) - width + 1, 0)
    return ranges(bounds[:-1], spans)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every (start, length), one after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def sums_by(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of `values` between successive bounds; empty stretches give 0."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype != bool else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def order_within(group: np.ndarray, values: np.ndarray, stable: bool = False) -> np.ndarray:
    """Order by group (a document of the batch), then value; `stable` keeps equal values in place."""
    by_value = np.argsort(values, kind="stable" if stable else None)
    small = group.astype(np.uint16) if not len(group) or group.max() < 65536 else group
    return by_value[np.argsort(small[by_value], kind="stable")]


def repeated(group: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: is it found twice or more in its group, and did it occur there before?"""
    order = order_within(group, values, stable=True)
    g, v = group[order], values[order]
    same = (g[1:] == g[:-1]) & (v[1:] == v[:-1])
    again = np.zeros(len(values), bool)
    twice = np.zeros(len(values), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again
