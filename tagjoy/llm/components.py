"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of ``links (a, b)``: the smallest node it can reach.

    Two steps alternate until nothing changes: every node hangs its larger
    neighbours on its smallest neighbour, then its smaller ones.  Trees flatten
    to stars in a number of passes that grows with the logarithm of the longest
    path, and each pass shuffles about as many rows as there are links.
    Self-links and repeated links are fine; ids are integers and not null.
    """
    pairs = _checked(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"))
    state = None
    while (now := _summary(pairs)) != state:
        state = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        pairs = _checked(small.unionByName(least.select("a", F.col("root").alias("b"))))
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _checked(pairs: DataFrame) -> DataFrame:
    return pairs.distinct().checkpoint()


def _summary(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
