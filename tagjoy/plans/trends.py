"""Hashtags on the rise: which tags gained most posts since the same hour of the day before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.functions import tags, time
from tagjoy.operators import ranking
from tagjoy.sources import tables

DAY_MICROS = 86_400_000_000


def _next_day(hour: str) -> Column:
    """24 hours later, whatever the session's time zone does in between."""
    return F.timestamp_micros(F.unix_micros(hour) + DAY_MICROS)


def rising_tags(statuses: DataFrame, n: int = 10) -> DataFrame:
    """Per arrival hour, the ``n`` tags whose number of posts grew most within 24 hours.

    A post counts once per hour and tag, however often it was delivered or names
    the tag.  Hours for which the day before has no delivery at all are left out,
    as every tag would seem new.  Each count is added to its own hour and taken
    from the hour a day later, so no table is joined with itself.
    """
    landed = statuses.where("arrival_ts IS NOT NULL").withColumn("hour", time.utc_hour_start("arrival_ts"))
    posts = (landed.select("hour", "status_id", F.explode(tags.hashtag_texts("entities")).alias("hashtag"))
             .where("hashtag IS NOT NULL AND status_id IS NOT NULL").distinct())
    counts = posts.groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    both = F.array(F.struct(F.col("hour").alias("hour"), F.col("posts").alias("now"), F.lit(0).cast("long").alias("before")),
                   F.struct(_next_day("hour").alias("hour"), F.lit(0).cast("long").alias("now"), F.col("posts").alias("before")))
    gains = (counts.select("hashtag", F.inline(both)).groupBy("hour", "hashtag")
             .agg(F.sum("now").alias("n_posts"), F.sum("before").alias("prev_posts"))
             .withColumn("gain", F.col("n_posts") - F.col("prev_posts")).where("gain > 0"))
    comparable = landed.select(_next_day("hour").alias("hour")).distinct()
    ranked = ranking.top_n_per_group(gains.join(comparable, "hour", "left_semi"), ["hour"],
                                     [F.desc("gain"), F.asc("hashtag")], n, "rank")
    return ranked.select("hour", "rank", "hashtag", "n_posts", "prev_posts", "gain")


def rising_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fastest-growing tags of each arrival hour of the stored statuses."""
    return rising_tags(tables.statuses(spark, folder))


RISING_HASHTAGS_SQL = """
WITH landed AS (
  SELECT make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS hour, status_id, entities
  FROM statuses WHERE arrival_ts IS NOT NULL),
counts AS (
  SELECT hour, tag.text AS hashtag, count(DISTINCT status_id) AS n_posts
  FROM (SELECT hour, status_id, unnest(entities.hashtags) AS tag FROM landed)
  WHERE tag.text IS NOT NULL GROUP BY ALL),
gains AS (
  SELECT now.hour, now.hashtag, now.n_posts, coalesce(before.n_posts, 0) AS prev_posts,
         now.n_posts - coalesce(before.n_posts, 0) AS gain
  FROM counts now LEFT JOIN counts before
    ON before.hashtag = now.hashtag AND before.hour = now.hour - INTERVAL 24 HOURS
  WHERE now.hour - INTERVAL 24 HOURS IN (SELECT hour FROM landed))
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY gain DESC, hashtag) AS rank, hashtag, n_posts, prev_posts, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 10
"""
