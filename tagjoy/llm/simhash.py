"""Groups of near-duplicate documents by SimHash.

A document's fingerprint takes, bit by bit, the majority over the hashes of its
word shingles.  Documents whose fingerprints differ in at most ``max_bits`` bits
are linked, and everything linked, directly or through others, is one group.

Candidates come from the pigeonring principle.  Cut the 64 bits, seen as a ring,
into ``max_bits + 1`` segments.  If two fingerprints differ in at most
``max_bits`` bits, then from some segment on, every run of 1, 2, 3, ... segments
differs in at most 0, 1, 2, ... bits.  The first two conditions are an equality
test once one bit of the second segment is left out, so they become join keys;
the longer runs prune what shares a key, and the full distance decides.

Equal fingerprints are one node throughout, so a text copied millions of times
costs one row.  Within a key, linked fingerprints leave the search as soon as they
are reached, so a dense group yields a tree of links, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.llm import text as tx
from tagjoy.llm.components import connected_components

SEED = 42


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is a signed 64-bit integer; ``component_id`` is the smallest
    doc_id of the group.  Null, empty and blank texts have fingerprint zero and are
    linked like any other; a text shorter than a shingle is one shingle.  Rows
    without an id get a component but never name one unless no member has an id.
    ``max_bits`` is 1 to 15.
    """
    if not 1 <= max_bits <= 15:
        raise ValueError("max_bits must be 1 to 15")
    marked = fingerprints(docs, shingle, id_column, text_column).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(links(nodes.select("fingerprint"), max_bits))
    placed = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = placed.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``doc_id, fingerprint`` of whole texts; A-Z count as lower case."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_fingerprints, shingle), "doc_id long, fingerprint long")


def _fingerprints(shingle: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text"):
        data, offsets = tx.utf8(batch.column("text"))
        data = tx.LOWER[data]
        words = tx.find_words(data, offsets, tx.WHITE_SPACE)
        prints = np.zeros(len(words.counts), np.uint64)
        sizes = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
        if sizes.any():
            hashes = _shingle_hashes(data, words, shingle)
            filled = np.flatnonzero(sizes)
            ends = np.cumsum(sizes)[filled]
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            for row, start, end in zip(filled, [0, *ends[:-1]], ends):
                majority = 2 * bits[start:end].sum(axis=0, dtype=np.int32) > end - start
                prints[row] = np.packbits(majority, bitorder="little").view(np.uint64)[0]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])


def _shingle_hashes(data: np.ndarray, words: tx.Words, shingle: int) -> np.ndarray:
    """XXH64 of every shingle, its words joined by one blank, text by text."""
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    spaced = np.full(int(ends[-1]) + 1, 0x20, np.uint8)
    inside = np.ones(len(spaced), bool)
    inside[ends] = False
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    spaced[inside] = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    raw, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    first, last = words.first[:-1][words.counts > 0], words.first[1:][words.counts > 0]
    heads = words.windows(shingle)
    heads[first] = True
    heads = np.flatnonzero(heads)
    stops = ends[np.minimum(heads + shingle, np.repeat(last, np.maximum(last - first - shingle + 1, 1))) - 1]
    return np.array([digest(raw[a:b], SEED) for a, b in zip(starts[heads].tolist(), stops.tolist())], np.uint64)


def _segments(max_bits: int) -> list[int]:
    """Masks of the segments, each of nearly equal width."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Return links ``a, b`` that connect all distinct fingerprints at most ``max_bits`` apart.

    Every such pair is connected by a path of links, each of them at most
    ``max_bits`` long; within a dense group not every pair has a link of its own.
    """
    segments = _segments(max_bits)
    keys = []
    for start, segment in enumerate(segments):
        second = segments[(start + 1) % len(segments)]
        for bit in range(64):
            if second >> bit & 1:
                mask = F.lit(_signed(segment | second & ~(1 << bit)))
                keys.append(F.struct(F.lit(start).alias("start"), F.xxhash64(
                    F.lit(start * 64 + bit), F.col("fingerprint").bitwiseAND(mask)).alias("key")))
    return (
        prints.select("fingerprint", F.explode(F.array(*keys)).alias("at"))
        .select("at.start", "at.key", "fingerprint").repartition("key")
        .mapInArrow(partial(_link, segments), "a long, b long").distinct()
    )


def _near(segments: list[int], start: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs keep within the budget of every run of segments from ``start``, and so of all bits."""
    masks = np.array(segments, np.uint64)
    alive = np.arange(len(a))
    run = np.zeros(len(a), np.uint64)
    for length in range(1, len(segments) + 1):
        run = run | masks[(start[alive] + length - 1) % len(segments)]
        kept = np.bitwise_count((a[alive] ^ b[alive]) & run) < length
        alive, run = alive[kept], run[kept]
    return alive


def _link(segments: list[int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    start, keys, prints = (table[x].to_numpy() for x in ("start", "key", "fingerprint"))
    order = np.argsort(keys, kind="stable")
    start, keys, prints = start[order], keys[order], prints[order].view(np.uint64)
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff([*heads, len(keys)])
    found = []
    small = np.repeat(sizes <= 8, sizes)
    for shift in range(1, 8):
        first = np.flatnonzero((keys[shift:] == keys[:-shift]) & small[shift:])
        first = first[_near(segments, start[first], prints[first], prints[first + shift])]
        found.append((prints[first], prints[first + shift]))
    for head, size in zip(heads[sizes > 8], sizes[sizes > 8]):
        found += _tree(segments, start[head:head + size], prints[head:head + size])
    a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _tree(segments: list[int], start: np.ndarray, rest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that span the near fingerprints of one key: what has been reached isn't compared again."""
    reached: list[np.ndarray] = []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        one = np.full(len(rest), reached.pop(), np.uint64)
        near = _near(segments, start[:len(rest)], one, rest)
        if len(near):
            yield one[near], rest[near]
            reached += rest[near].tolist()
            rest = np.delete(rest, near)
