"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
into one vector by rotating the first twice and the second once and multiplying
all three; a text's profile is the sum over its triples, with one blank between
words.  The profile of a language is the sum over its texts, and a document gets
the language whose profile has the largest cosine with its own.

Sums don't need the vectors of single documents: the product of a document's
profile with a language's is a sum of one weight per triple, which is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.llm import text as tx

SYMBOLS = 64
DIMENSIONS = 2048


@cache
def _symbols() -> np.ndarray:
    """The symbol of every code point: 0 no letter, 1-26 a-z in either case, the others share 27-63."""
    table = np.zeros(0x32400, np.int64)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            lower = ord(char.lower()[0])
            table[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower * 2654435761 % 2**32 % 37
    return table


def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of all symbols as first, second and third of a triple."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors


def _triples(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The triples of all texts as numbers, and the text that each is in."""
    padded = [f" {text or ''} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbols()[np.minimum(codes, len(_symbols()) - 1)]
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in padded])
    kept = np.flatnonzero((symbols > 0) | np.append(True, symbols[:-1] > 0) | np.append(True, owner[1:] != owner[:-1]))
    symbols, owner = symbols[kept], owner[kept]
    triples = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    within = (owner[:-2] == owner[2:]) & (symbols[1:-1] > 0)
    return triples[within], owner[:-2][within]


@dataclass
class Profiles:
    """Languages, and the weight of every triple for each: its product with the language's unit profile."""

    languages: list[str]
    weights: np.ndarray


def learn_profiles(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> Profiles:
    """Learn a profile of every language from all its texts; rows without text or language add nothing.

    The profiles are the only thing that reaches the driver: ``DIMENSIONS`` numbers
    for each value of ``lang_column``, which is meant to have few.
    """
    sums = (
        docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
        .where("lang IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(_profiles, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile").alias("at", "value"))
        .groupBy("lang", "at").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("profile"))
        .orderBy("lang").collect()
    )
    first, second, third = _letters()
    weights = np.zeros((SYMBOLS**3, len(sums)), np.float32)
    for i, row in enumerate(sums):
        profile = np.array([x.value for x in row.profile])
        profile = (profile / max(np.linalg.norm(profile), 1e-9)).astype(np.float32)
        weights[:, i] = np.concatenate([(second * (a * profile)) @ third.T for a in first]).ravel()
    return Profiles([row.lang for row in sums], weights)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the profiles of one task's texts by language."""
    counts: dict[str, np.ndarray] = {}
    for batch in tx.slices(batches, "text"):
        triples, owner = _triples(batch.column("text").to_pylist())
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            own = np.bincount(triples[(langs == lang)[owner]], minlength=SYMBOLS**3)
            counts[lang] = counts.get(lang, 0) + own
        if len(counts) > 100:
            yield _bundled(counts)
            counts = {}
    if counts:
        yield _bundled(counts)


def _bundled(counts: dict[str, np.ndarray]) -> pa.RecordBatch:
    first, second, third = (x.astype(np.float64) for x in _letters())
    profiles = []
    for count in counts.values():
        count = count.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
        profiles.append(sum(first[a] * (second * (count[a] @ third)).sum(axis=0) for a in np.flatnonzero(count.any(axis=(1, 2)))))
    profiles = [np.broadcast_to(x, DIMENSIONS).astype(float) for x in profiles]
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(profiles, pa.list_(pa.float64()))],
                                      names=["lang", "profile"])


def identify_languages(docs: DataFrame, profiles: Profiles, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row: the nearest language and its cosine, from 0 to 1.

    Texts without a letter, null ones included, get ``und`` and 0, as does every text
    if no language was learned.  The length of a sum of nearly orthogonal vectors
    stands in for that of the document's profile.  Ties go to the first language by name.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_identify, profiles), "doc_id long, lang_pred string, score double")


def _identify(profiles: Profiles, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = np.array([*profiles.languages, "und"], object)
    for batch in tx.slices(batches, "text"):
        triples, owner = _triples(batch.column("text").to_pylist())
        keys, counts = np.unique(owner * SYMBOLS**3 + triples, return_counts=True)
        owner, triples = np.divmod(keys, SYMBOLS**3)
        rows = batch.num_rows
        length = np.sqrt(np.bincount(owner, counts.astype(float) ** 2, rows) * DIMENSIONS)
        cosines = np.zeros((rows, len(profiles.languages) + 1))
        for i in range(len(profiles.languages)):
            cosines[:, i] = np.bincount(owner, counts * profiles.weights[triples, i], rows) / np.maximum(length, 1)
        cosines[:, -1] = np.where(length > 0, -2 if profiles.languages else 0, 2)
        best = cosines.argmax(axis=1)
        score = np.where(best == len(profiles.languages), 0, np.clip(cosines[np.arange(rows), best], 0, 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
            names=["doc_id", "lang_pred", "score"])
