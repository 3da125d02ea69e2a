"""Similarity digests of documents from their most improbable byte windows.

Every window of 64 bytes has an entropy, and entropies that few windows of the
corpus share are improbable.  In each stretch of 64 windows the most improbable one
wins, and windows that win often enough are the document's features: passages that
chance hardly produces twice.  Features go into Bloom filters of fixed size, chained
as each fills up.  Two documents are compared by how many bits their filters share
beyond what chance would give.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.llm import text as tx

WINDOW = 64
#: Entropies are told apart in so many steps from 0 to that of 64 different bytes.
LEVELS = 1000
#: Windows below this share of the highest entropy repeat a few bytes and say nothing.
LEAST = 0.15
#: A feature wins at least so many of the 64 stretches that it is in.
WINS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
NEVER = 1 << 20
#: Bytes of text looked at together.
STRIP = 1 << 18

_COUNTS = np.arange(1, WINDOW + 1, dtype=float)
_TERMS = np.append(0, _COUNTS * np.log(_COUNTS))
#: What a byte adds to the sum of n log n when its count becomes n; whole numbers, so sums are exact.
_GAINS = np.append(0, np.round(np.diff(_TERMS) * 2**24)).astype(np.int64)


def _levels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The entropy level of the window from each byte on, or -1 where it leaves its text."""
    levels = np.full(len(data), -1, np.int64)
    count = len(data) - WINDOW + 1
    if count < 1:
        return levels
    after, before = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        after[:-lag] += same
        before[lag:] += same
    # From one window to the next, one byte leaves and one enters.
    changes = _GAINS[1 + before[WINDOW:]] - _GAINS[1 + after[:count - 1]]
    first = _GAINS.cumsum()[np.unique(data[:WINDOW], return_counts=True)[1]].sum()
    sums = np.cumsum(np.append(first, changes)) / (2**24 * WINDOW)
    levels[:count] = (1 - sums / np.log(WINDOW)) * LEVELS
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    levels[left < WINDOW] = -1
    return levels


def learn_ranks(docs: DataFrame, text_column: str = "text") -> list[int]:
    """Rank all entropy levels by how many windows of the whole corpus have them, rarest first."""
    counts = docs.select(F.col(text_column).alias("text")).mapInArrow(_histogram, "level int, windows long")
    counts = dict(counts.groupBy("level").agg(F.sum("windows")).collect())
    order = sorted(range(LEVELS + 1), key=lambda level: (counts.get(level, 0), level))
    ranks = [0] * (LEVELS + 1)
    for rank, level in enumerate(order):
        ranks[level] = rank if level >= LEAST * LEVELS else NEVER
    return ranks


def _histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(LEVELS + 2, np.int64)
    for batch in tx.slices(batches, "text"):
        data, offsets = tx.utf8(batch.column("text"))
        for begin in range(0, len(data), STRIP):
            end = min(len(data), begin + STRIP + WINDOW - 1)
            inner = offsets[np.searchsorted(offsets, begin, "right"):np.searchsorted(offsets, end)]
            levels = _levels(data[begin:end], np.unique(np.concatenate([[begin], inner, [end]])) - begin)
            total += np.bincount(levels[:STRIP] + 1, minlength=len(total))
    yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS + 1, dtype=np.int32), "windows": total[1:]})


def _selected(ranks: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows begin that win often enough, and a hash of each.

    Works in strips that overlap by two windows, so that what it needs beside the
    texts doesn't grow with them.
    """
    starts, hashes = [], []
    for begin in range(0, len(data), STRIP):
        low, high = max(0, begin - WINDOW), min(len(data), begin + STRIP + 2 * WINDOW)
        strip = data[low:high]
        inner = offsets[np.searchsorted(offsets, low, "right"):np.searchsorted(offsets, high)]
        levels = _levels(strip, np.unique(np.concatenate([[low], inner, [high]])) - low)
        # Padding keeps every stretch of windows within one text, wherever that stands in the batch.
        rank = np.full(len(strip) + 2 * WINDOW, NEVER, np.int64)
        rank[WINDOW:-WINDOW][levels >= 0] = ranks[levels[levels >= 0]]
        best = rank << 40 | np.arange(len(rank))
        for step in (1, 2, 4, 8, 16, 32):
            best = np.minimum(best[:-step], best[step:])
        winners = best[best >> 40 < NEVER] & (1 << 40) - 1
        found = np.flatnonzero(np.bincount(winners, minlength=1) >= WINS) - WINDOW
        found = found[(found >= begin - low) & (found < begin - low + STRIP)]
        starts.append(found + low)
        hashes.append(tx.hash_spans(tx.BYTE_VALUES[strip], found, found + WINDOW))
    return np.concatenate([np.zeros(0, np.int64), *starts]), np.concatenate([np.zeros(0, np.uint64), *hashes])


def _filters(ranks: np.ndarray, texts: pa.Array) -> list[str]:
    """The chained filters of each text in base 64."""
    data, offsets = tx.utf8(texts)
    starts, features = _selected(ranks, data, offsets)
    owner = np.searchsorted(offsets, starts, "right") - 1
    # Texts without such a window, as all shorter ones, are one feature as a whole.
    whole = np.flatnonzero((np.diff(offsets) > 0) & (np.bincount(owner, minlength=len(texts)) == 0))
    digests = [hashlib.blake2b(data[offsets[i]:offsets[i + 1]], digest_size=8).digest() for i in whole]
    owner = np.concatenate([owner, whole])
    features = np.concatenate([features, np.frombuffer(b"".join(digests), np.uint64)])
    # A feature counts once in a text.
    order = np.lexsort((np.arange(len(owner)), features, owner))
    again = np.zeros(len(order), bool)
    again[1:] = (owner[order][1:] == owner[order][:-1]) & (features[order][1:] == features[order][:-1])
    kept = np.sort(order[~again])
    kept = kept[np.argsort(owner[kept], kind="stable")]
    owner, features = owner[kept], features[kept]
    counts = np.bincount(owner, minlength=len(texts))
    chain = -(-counts // FILTER_FEATURES)
    heads = np.append(0, np.cumsum(chain))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    row = heads[owner] + place // FILTER_FEATURES
    bits = np.zeros((heads[-1], FILTER_BITS), bool)
    for shift in range(0, 55, 11):
        bits[row, (features >> np.uint64(shift) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:b].tobytes()).decode() for a, b in zip(heads, heads[1:])]


def add_fingerprints(docs: DataFrame, ranks: list[int], columns: dict[str, str], keep_texts: bool = False,
                     likenesses: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add the fingerprint of each text column: ``columns`` maps new names to text columns.

    Whole texts count, whatever their length.  Equal texts have equal fingerprints; a
    text shorter than 64 bytes or without an improbable window is one feature, and a null
    or empty one has an empty fingerprint.  Text columns are dropped unless ``keep_texts``;
    all others stay, but one that has the name of a new column is replaced.
    ``likenesses`` adds how alike two fingerprint columns are, old or new ones.
    """
    likenesses = likenesses or {}
    kept = docs.drop(*columns, *likenesses, *(() if keep_texts else columns.values()))
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in kept.dtypes),
                        *(f"`{name}` string" for name in columns), *(f"`{name}` double" for name in likenesses)])
    return docs.mapInArrow(partial(_add, np.array(ranks), kept.columns, columns, likenesses), schema)


def _add(ranks: np.ndarray, kept: list[str], columns: dict[str, str], likenesses: dict[str, tuple[str, str]],
         batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, next(iter(columns.values()))):
        prints = {name: _filters(ranks, batch.column(text)) for name, text in columns.items()}
        of = lambda name: prints[name] if name in prints else batch.column(name).to_pylist()
        alike = [pa.array(map(likeness, of(a), of(b)), pa.float64()) for a, b in likenesses.values()]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in kept), *(pa.array(x, pa.string()) for x in prints.values()), *alike],
            names=[*kept, *columns, *likenesses])


def _read(prints: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(prints or ""), np.uint64).reshape(-1, FILTER_BITS // 64)


def likeness(one: str | None, other: str | None) -> float:
    """How alike two fingerprints are, from 0 to 1: 1 for equal ones, about 0 for unrelated texts.

    Each filter of the longer chain takes its best match in the other.  A match is the
    share of common bits, from what chance gives (0) to all bits of the fuller one (1).
    """
    if (one or "") == (other or ""):
        return 1.0
    a, b = sorted((_read(one), _read(other)), key=len)
    if not len(a):
        return 0.0
    sizes, total = np.bitwise_count(a).sum(axis=1, dtype=float), 0.0
    for row in b:
        size = float(np.bitwise_count(row).sum())
        common = np.bitwise_count(a & row).sum(axis=1)
        chance = size * sizes / FILTER_BITS
        total += max(0.0, float(((common - chance) / np.maximum(np.maximum(size, sizes) - chance, 1)).max()))
    return min(1.0, total / len(b))
