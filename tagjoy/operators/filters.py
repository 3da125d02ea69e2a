"""Row filters.  All are built-in predicates, so Catalyst pushes the simple
ones into the Parquet scan and runs the rest inside generated code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagjoy.functions import smiles


def keyword_predicate(text: Column, terms: list[str]) -> Column:
    """True when ``text`` holds any term as a literal substring, ignoring case.

    Both sides are lower-cased; null text matches nothing; no terms keep all.
    A term without cased letters (``#``, ``:)``) is matched against the text
    as it is: lower-casing never creates or removes such characters, and the
    plain substring test can be pushed into the Parquet scan.
    """
    if not terms:
        return F.lit(True)
    tests = []
    for t in terms:
        if t.lower() == t.upper():
            tests.append(text.contains(t))
        else:
            tests.append(F.lower(text).contains(t.lower()))
    # Joined pairwise, so the depth of the condition grows with the logarithm of the terms.
    while len(tests) > 1:
        tests = [reduce(lambda a, b: a | b, tests[i:i + 2]) for i in range(0, len(tests), 2)]
    return tests[0]


def keyword_filter(df: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    """Keep rows whose text holds any of ``terms`` (case-insensitive)."""
    if not terms:
        return df
    return df.where(F.coalesce(keyword_predicate(F.col(text_col), terms), F.lit(False)))


def language_filter(df: DataFrame, lang: str = "en") -> DataFrame:
    """Keep rows whose language is exactly ``lang`` (no folding or trimming)."""
    return df.where(F.col("lang") == F.lit(lang))


def known_language_filter(df: DataFrame) -> DataFrame:
    """Keep rows that carry a language code."""
    return df.where(F.col("lang").isNotNull())


def smile_filter(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep rows whose text holds the literal ``:)``."""
    return df.where(smiles.has_text_smile(text_col))


def freshness_filter(df: DataFrame, clock, horizon_seconds: int = 3600,
                     created_col: str = "created_ts") -> DataFrame:
    """Drop rows created more than ``horizon_seconds`` before ``clock``.

    The bound is inclusive; rows dated after the clock pass; rows without a
    usable creation instant are dropped.  ``clock`` is a column (a replay's
    batch end) or a fixed timestamp literal.
    """
    clock = F.col(clock) if isinstance(clock, str) else clock
    bound = F.timestamp_add("SECOND", F.lit(-horizon_seconds), clock)
    return df.where(F.col(created_col) >= bound)


def positive_score_filter(df: DataFrame, score_col: str = "count_smiles") -> DataFrame:
    """Keep rows with a score above zero, so a zero never becomes a key's score."""
    return df.where(F.col(score_col) > 0)


def usable_created_filter(df: DataFrame, created_col: str = "created_ts") -> DataFrame:
    """Keep rows whose creation text parsed to an instant."""
    return df.where(F.col(created_col).isNotNull())
