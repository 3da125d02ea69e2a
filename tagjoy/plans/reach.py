"""Reach of hashtags as tracked terms: how many posts a subscription to each would deliver.

A term matches inside longer words too, so every hashtag would have to be tried on every
text.  Instead all terms are indexed by their first characters.  Each place of a text looks
up only the terms that begin like it, so the work grows with the length of the texts and
the matches found, not with the number of terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.functions import tags
from tagjoy.sources import tables

#: Terms are looked up by this many first characters, shorter ones by all they have.
BEGINNING = 8
#: The same where they are joined, as each length makes a row of every place.
KEY_LENGTH = 4
#: Words whose terms each task remembers.
WORDS_KEPT = 1 << 16
#: Texts are cut into blocks, as finding a place takes time in proportion to its distance from the start.
BLOCK = 256
#: Terms of up to this many bytes in all are sent to every task; more are joined by a shuffle.
BROADCAST_BYTES = 32 * 1024 * 1024
#: What a term takes in a broadcast beside its own characters.
TERM_BYTES = 100


def index_of(terms: Iterable[str]) -> dict[str, list[str]]:
    """The terms by their first ``BEGINNING`` characters; shorter ones stand alone."""
    index = defaultdict(list)
    for term in terms:
        index[term[:BEGINNING]].append(term)
    return dict(index)


def terms_within(text: str, index: dict[str, list[str]], beginnings: frozenset[str]) -> set[str]:
    """The indexed terms that the text contains; ``beginnings`` are the keys of the index."""
    found, runs = set(), text
    for n in range(1, BEGINNING + 1):
        if n > 1:  # All runs of n characters, each from the one before and its next character.
            runs = list(map(add, runs, text[n - 1:]))
        for key in beginnings.intersection(runs):
            found.update(term for term in index[key] if term in text)
    return found


def _count_with_index(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, n_matching`` from an index of all terms in every task; each task sends on one count per term.

    A term without white space lies within a word, and words recur, so each task remembers what
    the last ones contain.  Only terms with white space are looked for across words.
    """
    every = [row.term for row in terms.toLocalIterator()]
    one_word = [term for term in every if term.split() == [term]]
    shared = texts.sparkSession.sparkContext.broadcast((index_of(one_word), index_of(set(every).difference(one_word))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (index, across), posts = shared.value, Counter()
        beginnings, beginnings_across = frozenset(index), frozenset(across)

        @lru_cache(WORDS_KEPT)
        def within_word(word: str) -> set[str]:
            return terms_within(word, index, beginnings)

        def within(text: str) -> set[str]:
            found = set().union(*map(within_word, set(text.split())))
            return found | terms_within(text, across, beginnings_across) if across else found

        for batch in batches:
            for same_post in batch.column("texts").to_pylist():
                posts.update(set().union(*map(within, same_post)))
        yield pa.RecordBatch.from_pydict({"term": pa.array(posts.keys(), pa.string()), "posts": pa.array(posts.values(), pa.int64())})

    counted = texts.select("texts").mapInArrow(count, "term string, posts long")
    return counted.groupBy("term").agg(F.sum("posts").alias("n_matching"))


def _count_with_join(texts: DataFrame, terms: DataFrame, key_lengths: list[int], longest: int) -> DataFrame:
    """``term, n_matching`` by a shuffle of every place of the texts, for terms that are too many for one task."""
    text = texts.select("id", F.explode("texts").alias("text")).where("text != ''")
    starts = F.sequence(F.lit(1), F.char_length("text"), F.lit(BLOCK))
    blocks = text.select("id", "text", F.explode(starts).alias("start")).select(
        "id", F.substring("text", F.col("start"), F.lit(BLOCK + longest - 1)).alias("block"))
    places = F.sequence(F.lit(1), F.least(F.char_length("block"), F.lit(BLOCK)))
    ahead = blocks.select("id", "block", F.explode(places).alias("place")).select(
        "id", F.substring("block", F.col("place"), F.lit(longest)).alias("ahead"))
    lengths = F.array(*map(F.lit, key_lengths)).cast("array<int>")
    looked_up = ahead.select("id", "ahead", F.explode(lengths).alias("key_length")).where(
        F.char_length("ahead") >= F.col("key_length")).withColumn("key", F.substring("ahead", F.lit(1), F.col("key_length")))
    index = terms.select("term", F.substring("term", F.lit(1), F.lit(KEY_LENGTH)).alias("key"))
    matches = looked_up.join(index, "key").where(F.startswith("ahead", "term")).select("id", "term").distinct()
    return matches.groupBy("term").agg(F.count(F.lit(1)).alias("n_matching"))


def matching_posts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, n_matching``: in how many rows one of the ``texts`` contains the ``term``, if in any.

    ``texts`` holds a distinct ``id`` and an array ``texts``, ``terms`` a distinct ``term``; both are compared
    as they are.  Null and empty terms match nothing.
    """
    terms = terms.where("term != ''")
    sizes = terms.groupBy(F.least(F.char_length("term"), F.lit(KEY_LENGTH)).alias("key_length")).agg(  # Four rows at most.
        F.max(F.char_length("term")).alias("longest"), F.sum(F.octet_length("term") + TERM_BYTES).alias("bytes")).collect()
    if sum(row.bytes for row in sizes) <= BROADCAST_BYTES:
        return _count_with_index(texts, terms)
    return _count_with_join(texts, terms, [row.key_length for row in sizes], max(row.longest for row in sizes))


def term_reach(statuses: DataFrame) -> DataFrame:
    """Per lower-cased hashtag, the statuses whose text contains it and those that carry it.

    A status delivered with several texts matches by any of them.  Statuses without an id
    are left out.
    """
    known = statuses.where("status_id IS NOT NULL")
    carried = known.select("status_id", F.explode(tags.hashtag_texts("entities")).alias("tag")).select(
        "status_id", F.lower("tag").alias("term")).where("term != ''").distinct()
    tagged = carried.groupBy("term").agg(F.count(F.lit(1)).alias("n_tagged"))
    texts = known.where("text IS NOT NULL").groupBy(F.col("status_id").alias("id")).agg(F.collect_set(F.lower("text")).alias("texts"))
    matching = matching_posts(texts, tagged.select("term"))
    return tagged.join(matching, "term", "left").select("term", F.coalesce("n_matching", F.lit(0)).alias("n_matching"), "n_tagged")


def track_term_reach(spark: SparkSession, folder: str) -> DataFrame:
    """The reach of every hashtag in the stored statuses."""
    return term_reach(tables.statuses(spark, folder))
