"""Related hashtags: which tags are used along with which, to follow a topic beyond a single tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.functions import tags
from tagjoy.operators import ranking
from tagjoy.sources import tables


def related_tags(statuses: DataFrame, n: int = 10) -> DataFrame:
    """Per hashtag, the ``n`` others with the largest share of common posts among the posts that carry either.

    A post counts once, however often it was delivered or names a tag.  Pairs are listed
    within each post only, whose tags are few, and added up before they are shuffled, so
    a tag that is on every eighth post costs no more than its different companions.
    """
    carried = statuses.select("status_id", F.explode(tags.hashtag_texts("entities")).alias("hashtag")).where(
        "hashtag IS NOT NULL AND status_id IS NOT NULL").distinct()
    posts = carried.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"))
    both = carried.groupBy("status_id").agg(F.collect_list("hashtag").alias("tags")).where("size(tags) > 1")
    pairs = both.select("tags", F.explode("tags").alias("hashtag")).select("hashtag", F.explode("tags").alias("related"))
    together = pairs.where("hashtag != related").groupBy("hashtag", "related").agg(F.count(F.lit(1)).alias("together"))
    known = together.join(posts, "hashtag").join(posts.select(F.col("hashtag").alias("related"), F.col("posts").alias("others")), "related")
    similar = known.withColumn("similarity", F.col("together") / (F.col("posts") + F.col("others") - F.col("together")))
    ranked = ranking.top_n_per_group(similar, ["hashtag"], [F.desc("similarity"), F.desc("together"), F.asc("related")], n, "rank")
    return ranked.select("hashtag", "rank", "related", "together", "similarity")


def related_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The ten hashtags most closely related to each one in the stored statuses."""
    return related_tags(tables.statuses(spark, folder))


RELATED_HASHTAGS_SQL = """
WITH carried AS (
  SELECT DISTINCT status_id, tag.text AS hashtag
  FROM (SELECT status_id, unnest(entities.hashtags) AS tag FROM statuses) WHERE tag.text IS NOT NULL),
posts AS (SELECT hashtag, count(*) AS posts FROM carried GROUP BY hashtag),
pairs AS (
  SELECT a.hashtag, b.hashtag AS related, count(*) AS together
  FROM carried a JOIN carried b ON a.status_id = b.status_id AND a.hashtag <> b.hashtag GROUP BY ALL),
scored AS (
  SELECT pairs.*, together / (p.posts + q.posts - together) AS similarity
  FROM pairs JOIN posts p ON p.hashtag = pairs.hashtag JOIN posts q ON q.hashtag = related)
SELECT hashtag, row_number() OVER (PARTITION BY hashtag ORDER BY similarity DESC, together DESC, related) AS rank, related, together, similarity
FROM scored QUALIFY rank <= 10
"""
