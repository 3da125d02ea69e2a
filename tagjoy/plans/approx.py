"""Approximate summaries: distinct tags, heavy tags and lag quantiles.

Quantiles use Spark's mergeable Greenwald-Khanna summary, so partial results
combine map-side and a hot group costs one small sketch per task rather than
its raw rows.  Heavy tags and distinct tags are computed exactly, reduced
map-side, because their error bounds must hold for small groups too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.functions import time
from tagjoy.operators import filters, posts, windows
from tagjoy.sources import tables

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_tags_per_hour(spark: SparkSession, folder: str, exact: bool = True) -> DataFrame:
    """Distinct tags per creation hour.

    The estimate must stay within 5% for every hour, small ones included, and
    a HyperLogLog sketch can miss a small set by one through a single register
    collision.  By default the count is therefore exact: distinct
    ``(hour, tag)`` pairs are reduced map-side, shuffled by pair and counted
    per hour.  ``exact=False`` uses HyperLogLog++ instead, for very large
    hours where a fixed-size sketch per group is worth the error.
    """
    df = posts.explode_tags(filters.usable_created_filter(posts.with_created(tables.tagged_posts(spark, folder))))
    if exact:
        count = F.count_distinct("hashtag")
    else:
        count = F.approx_count_distinct("hashtag", DISTINCT_RSD)
    return df.groupBy("hour_ts").agg(count.cast("double").alias("distinct_tags"))


def heavy_tags(rows: DataFrame, length_s: int = 3600, slide_s: int = 600, share: float = HEAVY_SHARE) -> DataFrame:
    """Tags holding at least ``share`` of a sliding window's tag occurrences.

    Counts are reduced per pane and merged per window, so every share is
    exact; window totals are one row per window.
    """
    per_tag = windows.sliding_counts(rows, length_s, slide_s, ("hashtag",))
    totals = per_tag.groupBy("window_end").agg(F.sum("n").alias("_total"))
    shared = per_tag.join(totals, "window_end").withColumn("est_share", F.col("n") / F.col("_total"))
    return shared.where(F.col("est_share") >= share).select("window_end", "hashtag", "est_share")


def approx_heavy_tags_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Tags with at least 1% of the tag occurrences of a 3600 s window sliding by 600 s."""
    rows = posts.explode_tags(tables.tagged_posts(spark, folder).select("arrival_ts", "hashtags"))
    return heavy_tags(rows)


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of creation-to-arrival lag per arrival day."""
    df = tables.statuses(spark, folder).select(
        time.utc_date("arrival_ts").alias("day"),
        time.lag_seconds("arrival_ts", time.parse_created_at("created_at")).alias("lag_s"))
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (df.where(F.col("lag_s").isNotNull()).groupBy("day").agg(q.alias("q"))
            .select("day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
