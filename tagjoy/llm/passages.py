"""Remove passages that an earlier document already has.

A window is ``window`` consecutive words of one document.  It goes if the same
words in a row also start in a document with a smaller id.  Comparing every
window of a corpus would move each word many times, so the search has two steps:

1. *Anchors.*  Word positions count modulo 7, and only positions 0, 1 and 3 of
   each seven carry an anchor, the hash of the next ``window - 6`` words.  Any
   two positions modulo 7 differ by as much as two of {0, 1, 3} do, so two equal
   windows always hold an equal anchor at the same distance from their start.
2. *Extension.*  Only windows around an anchor that several documents share are
   compared in full, and the smallest document of each is found.

Documents are dealt into chunks of a few megabytes.  A chunk sends each distinct
hash once, packed by hash range, and gets back the ones it needs.  A passage in a
third of all documents therefore costs one entry per chunk, never a row per copy
or pair.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.llm import text as tx

PERIOD = 7
COVER = (0, 1, 3)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text",
    chunk_bytes: int = 2 << 20,
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, text`` with repeated windows taken out of the text.

    Words are runs of anything but ASCII white space and stay unchanged; the kept
    ones are joined by one blank.  Windows are judged on the input, so a passage is
    kept exactly where it first appears.  A null text has no words; texts shorter
    than a window stay whole; a row without an id comes after all others.  Rows that
    repeat an id are one document's and don't count against each other.
    ``window`` is at least 7; ``chunk_bytes`` is the text handled at a time.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, ranges = size // chunk_bytes + 1, size // (8 * chunk_bytes) + 1
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))).groupBy("chunk")
    anchors = (
        dealt.applyInArrow(lambda docs: _send_anchors(window, ranges, docs), "part long, chunk long, keys binary")
        .groupBy("part").applyInArrow(_shared_keys, "chunk long, keys binary")
    )
    windows = (
        dealt.cogroup(anchors.groupBy("chunk"))
        .applyInArrow(lambda docs, shared: _send_windows(window, ranges, docs, shared), "part long, chunk long, keys binary, owners binary")
        .groupBy("part").applyInArrow(_first_owners, "chunk long, keys binary, owners binary")
    )
    return dealt.cogroup(windows.groupBy("chunk")).applyInArrow(
        lambda docs, earlier: _remove(window, docs, earlier), "doc_id long, n_words long, n_removed long, text string")


def _read(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, tx.Words, np.ndarray]:
    data, offsets = tx.utf8(docs["text"])
    words = tx.find_words(data, offsets, tx.WHITE_SPACE)
    return data, offsets, words, tx.hash_words(data, words)


def _anchors(words: tx.Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors."""
    size = window - PERIOD + 1
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
    at = np.flatnonzero(np.isin(place % PERIOD, COVER) & words.windows(size))
    return at, tx.hash_windows(hashes, at, size)


def _packed(chunk, ranges: int, keys: np.ndarray, **more: np.ndarray) -> pa.Table:
    """A row for each range of hashes that occurs; ``keys`` are sorted."""
    part = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    parts, begins = np.unique(part, return_index=True)
    ends = [*begins[1:], len(keys)]
    columns = {"keys": keys, **more}
    return pa.table({
        "part": pa.array(parts.astype(np.int64)), "chunk": pa.array([chunk] * len(parts), pa.int64()),
        **{name: pa.array([x[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()) for name, x in columns.items()},
    })


def _unpacked(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table[column].to_pylist()]


def _joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


def _send_anchors(window: int, ranges: int, docs: pa.Table) -> pa.Table:
    _, _, words, hashes = _read(docs)
    return _packed(docs["chunk"][0].as_py(), ranges, np.unique(_anchors(words, hashes, window)[1]))


def _shared_keys(sent: pa.Table) -> pa.Table:
    """Tell each chunk which of its hashes another chunk has too."""
    own = _unpacked(sent, "keys", np.uint64)
    keys = np.sort(np.concatenate(own))
    shared = np.unique(keys[1:][keys[1:] == keys[:-1]])
    return pa.table({"chunk": sent["chunk"], "keys": pa.array(
        [np.intersect1d(x, shared, assume_unique=True).tobytes() for x in own], pa.binary())})


def _least(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each row's key is among them, and the smallest owner of each."""
    distinct, where = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), 2**63 - 1)
    np.minimum.at(least, where, owners)
    return distinct, where, least


def _send_windows(window: int, ranges: int, docs: pa.Table, shared: pa.Table) -> pa.Table:
    """Send the windows that hold an anchor of several documents, each with its first document here."""
    if not docs.num_rows:
        return _packed(None, ranges, np.zeros(0, np.uint64), owners=np.zeros(0, np.int64))
    _, _, words, hashes = _read(docs)
    owner = tx.ids(docs["doc_id"])[words.owner]
    at, keys = _anchors(words, hashes, window)
    distinct, where, least = _least(keys, owner[at])
    several = np.isin(distinct, _joined(_unpacked(shared, "keys", np.uint64), np.uint64))
    several[where[owner[at] != least[where]]] = True
    at = at[several[where]]
    # A window of 13 words holds an anchor that begins 0 to 6 words after its start.
    near = tx.covered(np.maximum(at - PERIOD + 1, 0), PERIOD, len(hashes) + PERIOD)[:len(hashes)]
    starts = np.flatnonzero(near & words.windows(window))
    distinct, _, least = _least(tx.hash_windows(hashes, starts, window), owner[starts])
    return _packed(docs["chunk"][0].as_py(), ranges, distinct, owners=least)


def _first_owners(sent: pa.Table) -> pa.Table:
    """Tell each chunk which of its windows start in an earlier document elsewhere, and in which."""
    own, owners = _unpacked(sent, "keys", np.uint64), _unpacked(sent, "owners", np.int64)
    distinct, where, least = _least(np.concatenate(own), np.concatenate(owners))
    rows, done = [], 0
    for keys, first in zip(own, owners):
        found = least[where[done:done + len(keys)]]
        done += len(keys)
        rows.append((keys[found < first].tobytes(), found[found < first].tobytes()))
    return pa.table({"chunk": sent["chunk"], "keys": pa.array([x for x, _ in rows], pa.binary()),
                     "owners": pa.array([x for _, x in rows], pa.binary())})


def _remove(window: int, docs: pa.Table, earlier: pa.Table) -> pa.Table:
    data, offsets, words, hashes = _read(docs)
    owner = tx.ids(docs["doc_id"])[words.owner]
    starts = np.flatnonzero(words.windows(window))
    keys = tx.hash_windows(hashes, starts, window)
    known = _joined(_unpacked(earlier, "keys", np.uint64), np.uint64)
    _, where, least = _least(
        np.concatenate([keys, known]),
        np.concatenate([owner[starts], _joined(_unpacked(earlier, "owners", np.int64), np.int64)]))
    removed = tx.covered(starts[least[where[:len(keys)]] < owner[starts]], window, len(hashes) + window)[:len(hashes)]
    before = np.concatenate([[0], np.cumsum(removed)])
    n_removed = before[words.first[1:]] - before[words.first[:-1]]
    raw, texts = data.tobytes(), []
    for i, gone in enumerate(n_removed.tolist()):
        kept = raw[offsets[i]:offsets[i + 1]].split()
        if gone:
            kept = compress(kept, (~removed[words.first[i]:words.first[i + 1]]).tolist())
        texts.append(b" ".join(kept))
    return pa.table({
        "doc_id": docs["doc_id"], "n_words": pa.array(words.counts.astype(np.int64)),
        "n_removed": pa.array(n_removed.astype(np.int64)), "text": pa.array(texts, pa.binary()).cast(pa.string())})
