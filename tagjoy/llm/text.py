"""Words and hashes of whole Arrow text columns, computed with numpy.

A column's texts are handled as one run of UTF-8 bytes plus offsets, so the cost
per document is small and no text is cut.  All hashes are 64 bits wide and the
same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and lower-case letters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_RADIX = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 512 << 10) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        share = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end last; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def as_text(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The Arrow text column of such bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


def ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Integer ids; a missing one counts as the largest."""
    return pc.fill_null(column.cast(pa.int64()), 2**63 - 1).to_numpy(zero_copy_only=False)


@dataclass
class Words:
    """Words of several texts: byte ``starts`` and ``ends``; text i has words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> np.ndarray:
        """For each word, whether ``size`` words from it on lie in its text."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        return left >= size


@cache
def _table(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Words:
    """Maximal runs of bytes that aren't separators; none runs from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _table(separators)[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[1:-1][heads]
    stops[heads[1:] - 1] = inside[1:-1][heads[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64; kept up to 4 million of them."""
    if base not in _POWERS or len(_POWERS[base]) < count:
        powers = np.full(max(count, 1 << 16), base, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        if count > 1 << 22:
            return powers[:count]
        _POWERS[base] = powers
    return _POWERS[base][:count]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each span, all from one running sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, _powers(_RADIX, len(values)), out=sums[1:])
    np.cumsum(sums, out=sums)
    return mixed((sums[ends] - sums[starts]) * _powers(pow(_RADIX, -1, 2**64), len(values) + 1)[starts])


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    return hash_spans(BYTE_VALUES[data], words.starts, words.ends)


def hash_windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start on."""
    return hash_spans(hashes, starts, starts + size)


def gathered(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[begin:begin + size] of all spans, one after another."""
    shift = np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    return values[shift + np.arange(len(shift))]


def covered(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` places lie in a window of ``size`` places from one of the starts."""
    edges = np.bincount(starts, minlength=count + 1) - np.bincount(starts + size, minlength=count + 1)[:count + 1]
    return np.cumsum(edges[:count]) > 0
