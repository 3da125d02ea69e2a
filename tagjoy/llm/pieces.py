"""Encode texts with a SentencePiece vocabulary, and decode them again.

Ids are those that the model's own encoder gives.  Vocabularies made by merging pairs
apply their merges in order within each word, and each word is encoded once.

With a unigram model a text becomes the sequence of pieces with the highest total
weight.  The search goes through the text once.  It keeps the best path to each of
the last few characters only, as many as the longest piece has, and gives out ids as
soon as all of these paths agree on a boundary, so a text without a single blank needs
no more memory for its search than a short one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property, partial
from math import inf

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.llm import text as tx

BLANK = "▁"


def read_model(path: str | None = None) -> bytes:
    """Read a model file; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Pieces:
    """The vocabulary of a model, its rule for normalising texts, and the way to its pieces.

    ``merges`` tells that the vocabulary was made by merging pairs, so its scores are the
    order of the merges.  For unigram models turn it off, and the pieces with the highest
    sum of stored log-probabilities are searched.
    """

    #: Runs of text remembered with their ids; beyond that the memory starts afresh.
    KNOWN = 100_000

    def __init__(self, model: bytes, merges: bool = True):
        self.merges = merges
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.bytes = {int(self.model.id_to_piece(i)[3:5], 16): i for i in ids if self.model.is_byte(i)}
        plain = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i)
                                        or self.model.is_unknown(i) or self.model.is_unused(i))]
        names = [self.model.id_to_piece(i).replace(BLANK, " ") for i in plain]
        weights = [self.model.get_score(i) for i in plain]
        self.plain = list(zip(names, plain, weights))
        spelled = dict(zip(plain, (name.encode() for name in names)))
        spelled.update((i, bytes([value])) for value, i in self.bytes.items())
        self.spelled = np.frombuffer(b"".join(spelled.get(i, b"") for i in ids), np.uint8)
        self.sizes = np.array([len(spelled.get(i, b"")) for i in ids])
        self.prefix = self.model.normalize("a").startswith(BLANK)
        self.longest = max(map(len, names))
        self.step = 4 * self.longest
        # An unknown character costs more than any way around it.
        self.unknown = 2 * min(weights) - 10
        # If no piece has a blank after another character, every path meets before a word.
        self.by_word = not any(" " in name.lstrip(" ") for name in names)
        self.known: dict[bytes, bytes] = {}

    @cached_property
    def tree(self) -> dict[str, list]:
        """By first character: id and weight of the piece that ends there, and what may follow."""
        tree: dict[str, list] = {}
        for name, i, weight in self.plain:
            follow = tree
            for char in name:
                node = follow.setdefault(char, [-1, -inf, {}])
                follow = node[2]
            node[:2] = i, weight
        return tree

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where those of each begin, with the end last."""
        normal = [self.model.normalize(text or "").replace(BLANK, " ").encode() for text in texts]
        raw = b"".join(normal)
        data, offsets = np.frombuffer(raw, np.uint8), np.cumsum([0, *map(len, normal)])
        heads = np.zeros(len(data) + 1, bool)
        heads[offsets] = True
        if self.by_word:
            heads[1:-1] |= (data[1:] == 0x20) & (data[:-1] != 0x20)
        starts = np.flatnonzero(heads[:-1])
        runs = tx.Words(starts, np.append(starts, len(data))[1:], np.searchsorted(starts, offsets))
        _, first, where = np.unique(tx.hash_words(data, runs), return_index=True, return_inverse=True)
        found = [self._ids(raw[a:b]) for a, b in zip(runs.starts[first].tolist(), runs.ends[first].tolist())]
        sizes = np.array([len(x) // 4 for x in found], np.int64)
        ids = tx.gathered(np.frombuffer(b"".join(found), np.int32), (np.cumsum(sizes) - sizes)[where], sizes[where])
        return ids, np.append(0, np.cumsum(sizes[where]))[runs.first]

    def _ids(self, run: bytes) -> bytes:
        """The ids, as 32-bit integers, of a run of text that no piece crosses."""
        found = self.known.get(run)
        if found is None:
            text = run.decode()
            ids = self._merged(text) if self.merges else [i for part in self.search(text) for i in part]
            found = np.array(ids, np.int32).tobytes()
            if len(run) <= self.step:
                if len(self.known) >= self.KNOWN:
                    self.known.clear()
                self.known[run] = found
        return found

    def _merged(self, run: str) -> list[int]:
        """The ids after all merges."""
        if not self.prefix:
            return self.model.encode(run)
        # The model puts the first blank back, unless nothing follows it.
        return self.model.encode(run.removeprefix(" ")) or [self.model.piece_to_id(BLANK)]

    def search(self, run: str) -> Iterator[list[int]]:
        """Yield the ids of the best path, part by part, as soon as they are certain."""
        unknown, count = self.unknown, len(run)
        # For each boundary from ``done`` on: the weight of the best path to it, its last piece and that one's start.
        done, check = 0, self.step
        room = min(count, check) + self.longest + 1
        weights, last, origin = [-inf] * room, [-1] * room, [0] * room
        weights[0] = 0.0
        for start in range(count):
            at = start - done
            weight = weights[at]
            if weight + unknown > weights[at + 1]:
                weights[at + 1], last[at + 1], origin[at + 1] = weight + unknown, -1, at
            follow = self.tree
            for end in range(at + 1, count - done + 1):
                node = follow.get(run[done + end - 1])
                if node is None:
                    break
                piece, gain, follow = node
                if weight + gain > weights[end]:
                    weights[end], last[end], origin[end] = weight + gain, piece, at
            if start == check:
                agreed = self._agreed(weights, origin, at + 1)
                yield self._path(run[done:done + agreed], last, origin, agreed)
                done += agreed
                check += self.step
                # The lists still reach as far past the next check as the longest piece.
                weights, last = weights[agreed:] + [-inf] * self.step, last[agreed:] + [-1] * self.step
                origin = [x - agreed for x in origin[agreed:]] + [0] * self.step
        yield self._path(run[done:], last, origin, count - done)

    @staticmethod
    def _agreed(weights: list[float], origin: list[int], first: int) -> int:
        """The last boundary on the paths to all boundaries from ``first`` on."""
        alive = {at for at in range(first, len(weights)) if weights[at] > -inf}
        while len(alive) > 1:
            latest = max(alive)
            alive.remove(latest)
            alive.add(max(origin[latest], 0))
        return alive.pop()

    def _path(self, run: str, last: list[int], origin: list[int], end: int) -> list[int]:
        ids: list[int] = []
        while end > 0:
            if last[end] >= 0:
                ids.append(last[end])
            elif self.bytes:
                ids += [self.bytes[x] for x in reversed(run[origin[end]:end].encode())]
            else:
                ids.append(self.model.unk_id())
            end = origin[end]
        return ids[::-1]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each span of ids; bytes that form no character become U+FFFD."""
        sizes = self.sizes[ids]
        raw = tx.gathered(self.spelled, (np.cumsum(self.sizes) - self.sizes)[ids], sizes).tobytes()
        cuts = np.append(0, np.cumsum(sizes))[offsets].tolist()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
        return [text.removeprefix(" ") for text in texts] if self.prefix else texts


def encode_texts(docs: DataFrame, model: bytes, merges: bool = True, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Return ``doc_id, ids`` for every row, with whole texts encoded; null and empty texts have no ids.

    The model has a fixed size and is sent to every task.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_encode, model, merges), "doc_id long, ids array<int>")


def _encode(model: bytes, merges: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = Pieces(model, merges)
    for batch in tx.slices(batches, "text"):
        ids, offsets = pieces.encode(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))],
            names=["doc_id", "ids"])


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Return ``doc_id, ids, text`` with the text of each row's ids; null ids are an empty text."""
    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        partial(_decode, model), "doc_id long, ids array<int>, text string")


def _decode(model: bytes, batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    pieces = Pieces(model)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            offsets = part.column("ids").offsets.to_numpy()
            ids = part.column("ids").values.to_numpy()[offsets[0]:offsets[-1]]
            texts = pieces.decode(ids, offsets - offsets[0])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])
