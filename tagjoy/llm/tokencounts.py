"""Count tokens per section of a document.

Encoding sections one by one would give other tokens than the document has: pieces
merge across section ends.  So each document is encoded once, as a whole, and its
tokens are joined to the sections by their character spans.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.llm import text as tx

#: How the published byte-level vocabulary cuts a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space from this length on are found before the pattern above, whose look-ahead fails on very long ones.
LONG = 100_000
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_SPACE = re.compile(rf"(?<!{_SPACE}){_SPACE}{{{LONG},}}+")
RULES = ("first", "last", "most")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a vocabulary of ranked byte strings; by default one from the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], rule: str = "first", id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Return ``doc_id, n_tokens, sections`` for every row, with whole texts encoded.

    A section is a line with its line feed; ``sections`` holds ``start`` and ``end``, in
    characters, and ``n_tokens`` of each, in order, and these counts add up to the
    document's.  A token that crosses a boundary counts for one section by ``rule``:
    ``first`` and ``last`` go by the token's first or last byte, ``most`` by where most
    of its bytes lie, the earlier section on a tie.  Null and empty texts have no
    section and no token.  ``ranks`` is a vocabulary of fixed size, sent to every task.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_count, ranks, rule),
        "doc_id long, n_tokens long, sections array<struct<start: long, end: long, n_tokens: long>>")


class Encoder:
    """Encodes texts with a vocabulary, whatever the length of their white space."""

    def __init__(self, ranks: dict[bytes, int]):
        self.usual = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        tokens, done = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= LONG else ():
            # The last character of a run is cut off from it, unless the text ends there.
            end = run.end() - (run.end() < len(text))
            tokens += self.usual.encode_ordinary(text[done:run.start()]) + self.space.encode_ordinary(text[run.start():end])
            done = end
        return tokens + self.usual.encode_ordinary(text[done:])


def _count(ranks: dict[bytes, int], rule: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(ranks)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(piece) for piece in ranks]
    for batch in tx.slices(batches, "text"):
        data, offsets = tx.utf8(batch.column("text"))
        tokens = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
        counts = np.array([len(x) for x in tokens], np.int64)
        # Tokens cover every byte, so their ends follow from their sizes.
        ends = np.cumsum(sizes[np.concatenate([np.zeros(0, np.int64), *tokens]).astype(np.int64)])
        starts = np.append(0, ends)[:len(ends)]
        # A section begins at each text and after each line feed.
        cuts = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 0x0A) + 1)
        cuts = cuts[cuts < len(data)]
        section = np.searchsorted(cuts, {"first": starts, "last": ends - 1, "most": starts}[rule], "right") - 1
        if rule == "most":
            section = _most(starts, ends, np.append(cuts, len(data)), section)
        per_section = np.bincount(section, minlength=len(cuts))
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        first = np.searchsorted(cuts, offsets)
        base = np.repeat(chars[offsets[:-1]], np.diff(first))
        sections = pa.StructArray.from_arrays(
            [pa.array(chars[cuts] - base), pa.array(chars[np.append(cuts, len(data))[1:]] - base), pa.array(per_section)],
            names=["start", "end", "n_tokens"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), sections)],
            names=["doc_id", "n_tokens", "sections"])


def _most(starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray, section: np.ndarray) -> np.ndarray:
    """The section with most bytes of each token; a token may run over several."""
    best, most = section.copy(), np.minimum(ends, cuts[section + 1]) - starts
    row = np.flatnonzero(ends > cuts[section + 1])
    step = 1
    while len(row):
        at = section[row] + step
        share = np.minimum(ends[row], cuts[at + 1]) - cuts[at]
        more = share > most[row]
        best[row[more]], most[row[more]] = at[more], share[more]
        row, step = row[ends[row] > cuts[at + 1]], step + 1
    return best
