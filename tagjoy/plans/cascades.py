"""Repost cascades: how far each original post spread through reposts and reposts of reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.sources import tables


def repost_links(statuses: DataFrame) -> DataFrame:
    """``id, at, steps, first_arrival`` of every repost, where ``at`` is the status it repeats.

    A status's first delivery decides; of several at the same time the one with the least
    ``repost_of_id`` does, null last.  Statuses without an id are left out.
    """
    order = F.struct(F.col("arrival_ts").isNull(), "arrival_ts", F.col("repost_of_id").isNull(), "repost_of_id")
    first = statuses.where("status_id IS NOT NULL").groupBy(F.col("status_id").alias("id")).agg(F.min(order).alias("first"))
    return first.where("first.repost_of_id IS NOT NULL").select(
        "id", F.col("first.repost_of_id").alias("at"), F.lit(1).alias("steps"), F.col("first.arrival_ts").alias("first_arrival"))


def find_roots(links: DataFrame) -> DataFrame:
    """Follow every link ``id, at, steps`` to its end: ``at`` becomes the first id that has no link itself.

    In each round every pointer takes over the pointer of the status that it has reached,
    so distances double and a chain of a thousand takes about eleven rounds.  Links that
    run into a circle have no end and are left out: as soon as a round brings none to its
    end, all that is left runs in circles.
    """
    nodes = waiting = links.checkpoint()
    ended = links.limit(0)
    while True:
        ahead = nodes.select(F.col("id").alias("reached"), F.col("at").alias("next"), F.col("steps").alias("more"))
        moved = waiting.join(ahead, F.col("at") == F.col("reached"), "left").checkpoint()
        done = moved.where("reached IS NULL").select(links.columns)
        if done.isEmpty():
            return ended
        ended = ended.unionByName(done)
        waiting = moved.where("reached IS NOT NULL").withColumn("at", F.col("next")).withColumn(
            "steps", F.col("steps") + F.col("more")).select(links.columns)
        nodes = ended.unionByName(waiting)


def cascades(statuses: DataFrame) -> DataFrame:
    """One row per original with reposts: how many, over how many steps, and when the last arrived."""
    return find_roots(repost_links(statuses)).groupBy(F.col("at").alias("root_id")).agg(
        F.count(F.lit(1)).alias("reposts"), F.max("steps").alias("depth"), F.max("first_arrival").alias("last_repost_at"))


def repost_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """The cascades of the stored statuses."""
    return cascades(tables.statuses(spark, folder))


REPOST_CASCADES_SQL = """
WITH RECURSIVE first AS (
  SELECT status_id AS id, repost_of_id AS source, arrival_ts FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY arrival_ts, repost_of_id NULLS LAST) = 1),
links AS (SELECT * FROM first WHERE source IS NOT NULL),
walk AS (
  SELECT id, source AS target, 1 AS steps, arrival_ts FROM links
  UNION ALL
  SELECT walk.id, links.source, steps + 1, walk.arrival_ts FROM walk JOIN links ON walk.target = links.id
  WHERE steps <= (SELECT count(*) FROM links))
SELECT target AS root_id, count(*) AS reposts, max(steps) AS depth, max(arrival_ts) AS last_repost_at
FROM walk WHERE target NOT IN (SELECT id FROM links) GROUP BY target
"""
