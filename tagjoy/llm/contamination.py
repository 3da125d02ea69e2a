"""Find benchmark passages in a corpus through a positional inverted index.

``build_index`` stores, for every few megabytes of text, the postings of each
term: the sorted positions where the word occurs.  A part of the index covers
whole documents, so a phrase never needs two parts, and a very frequent word
adds to every part alike.

``search`` looks up each window of consecutive benchmark words: it starts from the
positions of the window's rarest term in that part and keeps those where every
other term, by rising frequency, occurs at its own distance.  It also reports
proximity matches, where the same words stand close together in any order.  One
index serves any number of benchmarks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.llm import text as tx

INDEX = "part string, doc_ids array<long>, sizes array<int>, terms binary, ends binary, steps binary"
FOUND = "part string, row int, doc_id long, n_words long, hits array<int>, items array<string>, near_items array<string>"


def _words(column: pa.Array) -> tuple[tx.Words, np.ndarray]:
    data, offsets = tx.utf8(column)
    data = tx.LOWER[data]
    words = tx.find_words(data, offsets, tx.NOT_ALPHANUMERIC)
    return words, tx.hash_words(data, words)


def build_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                part_bytes: int = 2 << 20) -> DataFrame:
    """Write the index of all texts to ``path``, a new folder on shared storage, and return it.

    A term is a run of letters and digits, A-Z in lower case, with every character
    beyond ASCII taken as a letter.  Null and empty texts are indexed without terms.
    """
    docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_index, part_bytes), INDEX).write.parquet(path)
    return docs.sparkSession.read.schema(INDEX).parquet(path)


def _index(part_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text", part_bytes):
        words, hashes = _words(batch.column("text"))
        order = np.argsort(hashes, kind="stable").astype(np.uint32)
        hashes = hashes[order]
        heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
        # Positions of a term are stored as steps from one to the next.
        steps = np.diff(order, prepend=np.uint32(0))
        steps[heads] = order[heads]
        yield pa.RecordBatch.from_pydict({
            "part": [uuid.uuid4().hex], "doc_ids": [batch.column("doc_id").to_pylist()],
            "sizes": [words.counts.astype(np.int32)], "terms": [hashes[heads].tobytes()],
            "ends": [np.append(heads[1:], len(hashes))[:len(heads)].astype(np.uint32).tobytes()],
            "steps": [steps.tobytes()],
        }, pa.schema([("part", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                      ("terms", pa.binary()), ("ends", pa.binary()), ("steps", pa.binary())]))


@dataclass
class Windows:
    """Distinct windows by length: the terms of each, and which item it comes from."""

    names: list[str | None]
    by_size: list[tuple[np.ndarray, np.ndarray]]


def _windows(items: list, window: int) -> Windows:
    words, hashes = _words(pa.array([x["text"] for x in items], pa.string()))
    sizes = np.minimum(words.counts, window)
    by_size = []
    for size in np.unique(sizes[sizes > 0]).tolist():
        starts = np.flatnonzero((sizes[words.owner] == size) & words.windows(size))
        by_size.append((hashes[starts[:, None] + np.arange(size)], words.owner[starts]))
    return Windows([x["item_id"] for x in items], by_size)


def search(index: DataFrame, passages: DataFrame, window: int = 10, slack: int = 20, id_column: str = "item_id",
           text_column: str = "text", block_bytes: int = 8 << 20) -> DataFrame:
    """Return a row for every indexed document: ``doc_id, n_words, hits, items, near_items``.

    ``hits`` are the positions of words inside any exact occurrence of a window of
    ``window`` consecutive passage words (a shorter passage is one window); ``items``
    are the ids, as text, of the passages such windows come from.  ``near_items`` are
    those with a window whose words all occur within ``slack`` words of its rarest
    one, in any order; every exact match is one too.  Passages without words match
    nothing, and those without an id add to ``hits`` only.

    Passages are sent to the index in blocks of about ``block_bytes`` of text, one
    search for each, so no broadcast grows with their number.
    """
    if slack < window - 1:
        raise ValueError("slack must cover a whole window")
    passages = passages.select(F.col(id_column).cast("string").alias("item_id"), F.col(text_column).alias("text"))
    blocks = (passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = []
    for block in range(blocks):
        part = passages if blocks == 1 else passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = index.mapInArrow(partial(_search, _windows(part.collect(), window), slack), FOUND)
        found.append(rows if blocks == 1 else rows.checkpoint())
    if blocks > 1:
        every = lambda name: F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        found = [reduce(DataFrame.unionByName, found).groupBy("part", "row", "doc_id", "n_words").agg(
            every("hits"), every("items"), every("near_items"))]
    return found[0].drop("part", "row")


def _search(windows: Windows, slack: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            yield _search_part(windows, slack, part)


def _search_part(windows: Windows, slack: int, part: dict) -> pa.RecordBatch:
    terms, ends = np.frombuffer(part["terms"], np.uint64), np.frombuffer(part["ends"], np.uint32).astype(np.int64)
    begins = np.append(0, ends)[:len(ends)]
    steps = np.frombuffer(part["steps"], np.uint32).astype(np.int64)
    sums = np.cumsum(steps)
    places = sums - np.repeat((sums - steps)[begins], ends - begins)
    term_at = np.empty(len(places), np.int64)
    term_at[places] = np.repeat(np.arange(len(terms)), ends - begins)
    postings = term_at[places] * (len(places) + 1) + places
    stops = np.cumsum(part["sizes"], dtype=np.int64)
    exact, near = set(), set()
    hit = np.zeros(len(places), bool)
    for wanted, item in windows.by_size if len(terms) else []:
        size = wanted.shape[1]
        ids = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
        known = np.flatnonzero((terms[ids] == wanted).all(axis=1))
        ids, item = ids[known], item[known]
        rarest = np.argsort((ends - begins)[ids], axis=1, kind="stable")
        row, at = _seeds(begins, ends, places, np.take_along_axis(ids, rarest[:, :1], 1)[:, 0])
        text = np.searchsorted(stops, at, "right")
        # Proximity first: it needs the same seeds and leaves fewer for the exact test.
        for k in range(1, size):
            term = ids[row, rarest[row, k]]
            low = term * (len(places) + 1) + np.maximum(at - slack, np.append(0, stops)[text])
            high = term * (len(places) + 1) + np.minimum(at + slack, stops[text] - 1)
            next_one = np.minimum(np.searchsorted(postings, low), len(postings) - 1)
            kept = (postings[next_one] >= low) & (postings[next_one] <= high)
            row, at, text = row[kept], at[kept], text[kept]
        near.update(zip(text.tolist(), item[row].tolist()))
        start = at - rarest[row, 0]
        kept = (start >= np.append(0, stops)[text]) & (start + size <= stops[text])
        row, start, text = row[kept], start[kept], text[kept]
        for k in range(1, size):
            offset = rarest[row, k]
            kept = term_at[start + offset] == ids[row, offset]
            row, start, text = row[kept], start[kept], text[kept]
        exact.update(zip(text.tolist(), item[row].tolist()))
        hit |= tx.covered(start, size, len(hit))
    return _rows(part, windows.names, np.flatnonzero(hit), stops, exact, near)


def _seeds(begins: np.ndarray, ends: np.ndarray, places: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of each term, with the row of ``terms`` that it belongs to."""
    counts = (ends - begins)[terms]
    row = np.repeat(np.arange(len(terms)), counts)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, places[begins[terms][row] + inner]


def _rows(part: dict, names: list, hits: np.ndarray, stops: np.ndarray, exact: set, near: set) -> pa.RecordBatch:
    count = len(stops)
    items: dict[tuple[bool, int], set] = {}
    for kind, found in ((True, exact), (False, near)):
        for row, item in found:
            if names[item] is not None:
                items.setdefault((kind, row), set()).add(names[item])
    cuts = np.searchsorted(hits, np.append(0, stops))
    within = hits - np.repeat(stops - part["sizes"], np.diff(cuts))
    return pa.RecordBatch.from_arrays([
        pa.array([part["part"]] * count, pa.string()), pa.array(np.arange(count, dtype=np.int32)),
        pa.array(part["doc_ids"], pa.int64()), pa.array(np.array(part["sizes"], np.int64)),
        pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(within.astype(np.int32))),
        *(pa.array([sorted(items.get((kind, row), ())) for row in range(count)], pa.list_(pa.string()))
          for kind in (True, False)),
    ], names=["part", "row", "doc_id", "n_words", "hits", "items", "near_items"])
