"""Score documents for quality by learning from preference pairs.

A pair is a good and a poor document.  By the Bradley-Terry model the chance that the
first is preferred depends on the difference of two scores alone, so the weights of
the score follow from a logistic regression on feature differences.  Only the order
of scores is learned this way; the level that parts good from poor is the quantile
that leaves as many labelled documents below it as are labelled poor.

Features describe form, not content: capitals, symbols, repeated words and lines,
word and line lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagjoy.llm import text as tx

NAMES = ["capitals", "symbols", "odd_ends", "bars", "echoes", "known_words", "known_lines", "digits", "word_length",
         "line_length", "size", "worst_line"]
SCHEMA = "doc_id long, features array<double>"


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``doc_id, features`` of every whole text, in the order of ``NAMES``; empty and null texts have zeros."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(_measure, SCHEMA)


def _kinds(chars: str) -> np.ndarray:
    kinds = np.zeros(256, bool)
    kinds[list(chars.encode())] = True
    return kinds


_CAPITAL, _DIGIT = _kinds("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _kinds("0123456789")
_LETTER = _CAPITAL | _kinds("abcdefghijklmnopqrstuvwxyz")
_SYMBOL = _kinds("".join(map(chr, range(0x21, 0x7F)))) & ~_LETTER & ~_DIGIT & ~_kinds(".,;:'\"-()")
#: What seldom ends a word in prose.
_ODD_END = _SYMBOL & ~_kinds("?")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "text"):
        data, offsets = tx.utf8(batch.column("text"))
        words, lines = tx.find_words(data, offsets, tx.WHITE_SPACE), tx.find_words(data, offsets, b"\n")
        hashes, owner = tx.hash_words(data, words), words.owner
        share = lambda flags, parts, places: _per_text(flags, places) / np.maximum(parts, 1)
        n_words, n_lines, size = words.counts, lines.counts, np.diff(offsets)
        echo = np.zeros(len(hashes), bool)
        echo[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        odd = _ODD_END[data[words.ends - 1]]
        # The share of words in each line that look wrong; the worst line tells of junk amid prose.
        strange = odd | echo
        first = np.searchsorted(words.starts, lines.starts)
        in_line = np.diff(np.append(first, len(hashes)))
        wrong = _per_text(strange, np.append(first, len(hashes))) / np.maximum(in_line, 8)
        worst = np.zeros(batch.num_rows)
        np.maximum.at(worst, lines.owner, wrong)
        features = [
            share(_CAPITAL[data], _per_text(_LETTER[data], offsets), offsets), share(_SYMBOL[data], size, offsets),
            share(odd, n_words, words.first), share(data == 0x7C, n_words, offsets), share(echo, n_words, words.first),
            share(_again(owner, hashes), n_words, words.first),
            share(_again(lines.owner, tx.hash_words(data, lines)), n_lines, lines.first),
            share(_DIGIT[data], size, offsets), np.log1p(share(words.ends - words.starts, n_words, words.first)),
            np.log1p(size / np.maximum(n_lines, 1)), np.log1p(size), worst,
        ]
        table = np.where(n_words[:, None] > 0, np.column_stack(features).astype(float), 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(list(table), pa.list_(pa.float64()))], names=["doc_id", "features"])


def _per_text(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The sum of values between one place and the next."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[places])


def _again(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which items have occurred before in their text."""
    again = np.ones(len(hashes), bool)
    again[np.unique(owner.astype(np.uint64) ^ tx.mixed(hashes), return_index=True)[1]] = False
    return again


@dataclass
class Ranking:
    """A linear score, and the level that parts good from poor."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    level: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights


def learn_ranking(measured: DataFrame, labels: DataFrame, sample: int = 40_000, pairs: int = 200_000,
                  steps: int = 25, label_column: str = "quality") -> Ranking:
    """Learn from the ``features`` of documents labelled 1 (good) or 0 (poor) in ``labels (doc_id, ...)``.

    The weights come from at most about ``sample`` labelled documents, chosen by a hash of
    their id, and ``pairs`` random pairs of them; the level from all labelled documents.  Without documents of both labels every score
    is the same and counts as good.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select("doc_id", F.col(label_column).cast("int").alias("label"))
    known = measured.join(known, "doc_id")
    share = min(1.0, sample / max(1, known.count()))
    rows = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).orderBy("doc_id").collect()
    table = np.array([r.features for r in rows]).reshape(-1, len(NAMES))
    label = np.array([r.label for r in rows], int)
    good, poor = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    if not len(good) or not len(poor):
        return Ranking(np.zeros(len(NAMES)), np.ones(len(NAMES)), np.zeros(len(NAMES)), -1.0)
    ranking = Ranking(table.mean(axis=0), table.std(axis=0) + 1e-6, np.zeros(len(NAMES)), 0.0)
    scaled = np.clip((table - ranking.mean) / ranking.scale, -8, 8)
    rng = np.random.default_rng(11)
    apart = scaled[rng.choice(good, pairs)] - scaled[rng.choice(poor, pairs)]
    # Newton's method on the logistic loss, with a small penalty on large weights.
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-apart @ ranking.weights))
        slope = apart.T @ (1 - chance) / pairs - 0.001 * ranking.weights
        bend = (apart * (chance * (1 - chance))[:, None]).T @ apart / pairs + 0.001 * np.eye(len(NAMES))
        ranking.weights = ranking.weights + np.linalg.solve(bend, slope)
    raw = F.pandas_udf(lambda rows: pd.Series(ranking.raw(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float), "double")
    count, n_poor = known.agg(F.count("*"), F.count_if(F.col("label") == 0)).first()
    # The scores of the last document below the level and of the first above it.
    places = [(n_poor - 0.5) / count, (n_poor + 0.5) / count]
    around = known.select(raw("features").alias("raw")).agg(F.percentile_approx("raw", places, 1_000_000)).first()[0]
    ranking.level = float(np.mean(around))
    return ranking


def quality_score(ranking: Ranking, at_level: float = 0.3, features: str = "features") -> Column:
    """A score from 0 to 1 that is ``at_level`` at the level between good and poor, and higher for better documents."""
    odds = np.log(at_level / (1 - at_level))

    def score(rows: pd.Series) -> pd.Series:
        raw = ranking.raw(np.stack(rows.to_numpy())) if len(rows) else np.zeros(0)
        return pd.Series(1 / (1 + np.exp(np.clip(ranking.level - raw - odds, -500, 500))))

    return F.pandas_udf(score, "double")(features)
