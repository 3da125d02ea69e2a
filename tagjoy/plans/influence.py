"""Influence of authors: whose posts others pass on, where an influential author's repost counts more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.sources import tables

#: What every author has without any repost, and the part of their influence that authors hand on.
BASE, PASSED_ON = 0.15, 0.85
#: Steps between two checkpoints.
STEPS = 6


def repost_counts(statuses: DataFrame) -> DataFrame:
    """``by, of, reposts``: how many posts of one author another one reposted; each repost counts once."""
    wrote = statuses.where("user.id IS NOT NULL AND status_id IS NOT NULL").select("status_id", F.col("user.id").alias("author"), "repost_of_id")
    originals = wrote.select(F.col("status_id").alias("repost_of_id"), F.col("author").alias("of")).distinct()
    reposts = wrote.where("repost_of_id IS NOT NULL").withColumnRenamed("author", "by").distinct()
    return reposts.join(originals, "repost_of_id").where("by != of").select("status_id", "by", "of").distinct().groupBy("by", "of").agg(
        F.count(F.lit(1)).alias("reposts"))


def influence(statuses: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``user_id, influence, times_reposted`` of every author.

    Each author hands 85 % of their influence on to those they repost, in proportion to their reposts.  Starting
    from the base value, shares are handed on until the values of all authors together change by no more than
    ``tolerance``.  Each step shrinks what is left by 15 % at least, so a few dozen suffice.
    """
    counts = repost_counts(statuses).checkpoint()
    made = counts.groupBy("by").agg(F.sum("reposts").alias("made"))
    shares = counts.join(made, "by").select("by", "of", (PASSED_ON * F.col("reposts") / F.col("made")).alias("share")).repartition("by").persist()
    # Only authors who were reposted differ from the base value.
    values = counts.groupBy(F.col("of").alias("by")).agg(F.lit(BASE).alias("value")).checkpoint()
    while True:
        latest = values
        for _ in range(STEPS):
            handed = shares.join(latest, "by", "left").select("of", (F.col("share") * F.coalesce("value", F.lit(BASE))).alias("handed"))
            latest = handed.groupBy(F.col("of").alias("by")).agg((BASE + F.sum("handed")).alias("value"))
        latest = latest.checkpoint()
        change = latest.join(values.withColumnRenamed("value", "before"), "by").agg(F.sum(F.abs(F.col("value") - F.col("before")))).first()[0]
        values = latest
        if change is None or change <= tolerance:
            break
    shares.unpersist()
    reposted = counts.groupBy(F.col("of").alias("by")).agg(F.sum("reposts").alias("times")).join(values, "by")
    authors = statuses.where("user.id IS NOT NULL").select(F.col("user.id").alias("by")).distinct()
    return authors.join(reposted, "by", "left").select(
        F.col("by").alias("user_id"), F.coalesce("value", F.lit(BASE)).alias("influence"), F.coalesce("times", F.lit(0)).alias("times_reposted"))


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """The influence of all authors of the stored statuses."""
    return influence(tables.statuses(spark, folder))
