"""Overlapping runs of characters as hashed features, computed with numpy.

The features are those that Spark's ``NGram`` and binary ``HashingTF`` give for single
characters, without an object for every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text worked on at a time.
PART = 256 << 10


def hashed_runs(text: Column, size: int, features: int) -> Column:
    """A sparse vector of which runs of ``size`` characters occur in the text, hashed into ``features`` places."""
    def vectors(texts: pa.Array) -> pa.Array:
        share = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // PART
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([_vectors(texts.slice(a, b - a), size, features) for a, b in zip(cuts, cuts[1:])])

    return F.arrow_udf(vectors, VectorUDT())(text)


def _vectors(texts: pa.Array, size: int, features: int) -> pa.Array:
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).fill_null(b"").to_pylist()), np.uint8)
    offsets = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64))
    heads = (data & 0xC0) != 0x80
    # Every character is followed by a blank, so that a run is one span of bytes.
    places = np.arange(len(data)) + np.cumsum(heads) - 1
    spaced = np.full(len(data) + int(heads.sum()) + 5 * size + 4, 0x20, np.uint8)
    spaced[places] = data
    heads = np.flatnonzero(heads)
    starts = np.append(places[heads], len(data) + len(heads))
    first = np.searchsorted(heads, offsets)
    runs = np.maximum(np.diff(first) - size + 1, 0)
    owner = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(len(owner)) + np.repeat(first[:-1] - np.cumsum(runs) + runs, runs)
    found = np.unique(owner * features + _murmur3(spaced, starts[at], starts[at + size] - 1) % features)
    owner, places = np.divmod(found, features)
    ends = pa.array(np.searchsorted(owner, np.arange(len(runs) + 1)).astype(np.int32))
    return pa.StructArray.from_arrays([
        pa.array(np.zeros(len(runs), np.int8)), pa.array(np.full(len(runs), features, np.int32)),
        pa.ListArray.from_arrays(ends, pa.array(places.astype(np.int32))), pa.ListArray.from_arrays(ends, pa.array(np.ones(len(places)))),
    ], names=["type", "size", "indices", "values"])


def _murmur3(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """The 32-bit MurmurHash3 of each span of bytes; beyond the last one there must be room for the longest."""
    turned = lambda x, by: (x << np.uint32(by)) | (x >> np.uint32(32 - by))
    scrambled = lambda x: turned(x * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)
    wide = data.astype(np.uint32)
    words = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    sizes = ends - starts
    state = np.full(len(starts), seed, np.uint32)
    for at in range(0, int(sizes.max(initial=0)) - 3, 4):
        following = turned(state ^ scrambled(words[starts + at]), 13) * np.uint32(5) + np.uint32(0xE6546B64)
        state = np.where(sizes >= at + 4, following, state)
    rest = sizes % 4
    state ^= scrambled(words[ends - rest] & ((1 << 8 * rest) - 1).astype(np.uint32)) ^ sizes.astype(np.uint32)
    for by, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        state = (state ^ (state >> np.uint32(by))) * np.uint32(factor)
    return (state ^ (state >> np.uint32(16))).astype(np.int64)
