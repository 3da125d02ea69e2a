"""First emoji score per creation hour, with an event-time watermark.

The state store holds one first score per ``(hour, tag)``; the watermark on
creation time, ``delay`` behind the latest creation seen, closes an hour
and drops its stragglers.  In update mode every micro-batch writes the keys
it changed, so the latest update per key is the result, open hours
included; in append mode each hour is written once, ranked, when it closes.

Spark moves a watermark on only between micro-batches.  A job that catches up on many
hours at once would keep stragglers that it drops while it runs in step with the feed.
``timely_posts_stream`` goes before it then: it judges every post by the watermark of its
own arrival batch, so a few large micro-batches give what many small ones would.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.operators import aggregates, posts
from tagjoy.plans import sliding
from tagjoy.plans import watermark as plan
from tagjoy.sinks import files
from tagjoy.streaming import sources

UPDATES = "hour_ts timestamp, hashtag string, count_smiles long, first_post_id long"
LATEST = "slot long, created_ts timestamp"
CLOSED = "hour_ts timestamp, rank int, hashtag string, count_smiles long"
ALLOW_MULTIPLE = "spark.sql.streaming.statefulOperator.allowMultiple"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def current_batch_watermark(spark: SparkSession, partitions: int | None = None):
    """Start queries inside this block to judge late rows by their own batch's watermark.

    Since Spark 3.4, queries that may chain stateful operators filter late
    rows with the *previous* batch's watermark, so a straggler can survive
    one extra batch.  These jobs have a single stateful operator, and with
    that mode off each batch drops rows of hours its watermark has closed.
    ``partitions`` is the number of parts that a new query keeps its state in.  Every part is
    written in every batch, which takes longer than the work itself if batches are small.
    The settings are captured when a query starts and restored afterwards.
    """
    settings = {ALLOW_MULTIPLE: "false"} | ({SHUFFLE_PARTITIONS: str(partitions)} if partitions else {})
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def timely_posts_stream(posts_stream: DataFrame, out_dir: str, checkpoint: str, batch_seconds: int = plan.BATCH_SECONDS,
                        delay_seconds: int = plan.DELAY_SECONDS):
    """Writer that passes on all posts but those that the watermark of their arrival batch drops.

    A micro-batch may hold any number of whole arrival batches.  The latest creation time of
    each arrival batch is kept under ``out_dir/latest``, the posts are under ``out_dir/posts``.
    Posts without an arrival time count as the first to arrive.
    """
    spark = posts_stream.sparkSession
    slot = F.coalesce(plan.arrival_batch(batch_seconds), F.lit(-2**63))

    def each(batch: DataFrame, batch_id: int) -> None:
        latest = sliding.emoji_rows(batch).groupBy(slot.alias("slot")).agg(F.max("created_ts").alias("created_ts"))
        files.write_batch_table(latest, f"{out_dir}/latest", batch_id)
        known = spark.read.schema(f"{LATEST}, batch long").parquet(f"{out_dir}/latest").where(F.col("batch") <= batch_id)
        marks = plan.batch_watermarks(known.select(F.col("slot").alias("batch"), "created_ts"), batch_seconds, delay_seconds)
        judged = posts.with_created(batch).withColumn("batch", slot).join(marks, "batch", "left")
        files.write_batch_table(judged.where(~plan.is_straggler()).select(batch.columns), f"{out_dir}/posts", batch_id)

    return posts_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)


def read_timely_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The posts passed on, as a stream; whole batches are taken at a time, as their files are in no order."""
    return sources.read_post_stream(spark, f"{out_dir}/posts", 2**31 - 1).drop("batch")


def hourly_first_scores(posts_stream: DataFrame, delay_seconds: int = plan.DELAY_SECONDS) -> DataFrame:
    """Streaming aggregate of the first score per creation hour and tag."""
    rows = sliding.emoji_rows(posts_stream)
    return (rows.withWatermark("created_ts", f"{delay_seconds} seconds")
            .groupBy(F.window("created_ts", "3600 seconds"), "hashtag")
            .agg(F.min(aggregates.arrival_order_key()).alias("_key"),
                 F.min_by("count_smiles", aggregates.arrival_order_key()).alias("count_smiles"))
            .select(F.col("window.start").alias("hour_ts"), "hashtag", "count_smiles",
                    aggregates.id_of_order_key("_key").alias("first_post_id")))


def score_updates_stream(posts_stream: DataFrame, out_dir: str, checkpoint: str,
                         delay_seconds: int = plan.DELAY_SECONDS):
    """Writer that records every batch's changed keys under ``out_dir/updates``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        # Written without a look at it first, which would run the stateful plan twice.
        files.write_batch_table(batch, f"{out_dir}/updates", batch_id)
    files.create_batch_table(posts_stream.sparkSession, UPDATES, f"{out_dir}/updates")
    return (hourly_first_scores(posts_stream, delay_seconds).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(each))


def latest_scores(spark, out_dir: str) -> DataFrame:
    """The latest recorded state of every key."""
    updates = spark.read.schema(f"{UPDATES}, batch long").parquet(f"{out_dir}/updates")
    latest = F.max_by(F.struct("count_smiles", "first_post_id"), "batch")
    return (updates.groupBy("hour_ts", "hashtag").agg(latest.alias("_s"))
            .select("hour_ts", "hashtag", "_s.count_smiles", "_s.first_post_id"))


def closed_hour_top_stream(posts_stream: DataFrame, out_dir: str, checkpoint: str,
                           delay_seconds: int = plan.DELAY_SECONDS, n: int = plan.TOP_N):
    """Writer that ranks each creation hour once, when the watermark closes it."""
    def each(batch: DataFrame, batch_id: int) -> None:
        files.write_batch_table(plan.rank_hours(batch, n), f"{out_dir}/closed", batch_id)
    files.create_batch_table(posts_stream.sparkSession, CLOSED, f"{out_dir}/closed")
    return (hourly_first_scores(posts_stream, delay_seconds).writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint).foreachBatch(each))


def read_closed_hours(spark, out_dir: str) -> DataFrame:
    """The ranked hours written so far."""
    return spark.read.schema(CLOSED).parquet(f"{out_dir}/closed").drop("batch")
