"""Bursts of use of each hashtag, reported as they end.

A session is a run of uses with less than ``gap_seconds`` between one and the next.  It has
ended once the feed's time, the latest arrival less a delay for stragglers, is a gap past
its last use.  If no post comes at all for as long, every open session ends too.

Uses are kept per batch, reduced to one row per hashtag, post and slot of a gap's length.  All uses
within a slot belong to one session, so sessions are put together from slots: a
hashtag on every post has no more of them than a rare one.  Open sessions are one row each.  They
are written anew with every batch, under its number, so a restart goes on from them and a
batch that is run again replaces its own output.  A use that comes later than the delay allows, after its
session was reported, counts for a session of its own.
"""

from __future__ import annotations

import time as clock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagjoy.functions import smiles, tags, time
from tagjoy.sinks import files

GAP_SECONDS = 600
USES = "hashtag string, slot timestamp, status_id long, first timestamp, last timestamp, smiles boolean"
#: ``since`` is the first batch with a use of the session.  The row without a hashtag holds the latest use of all.
OPEN = "hashtag string, session_start timestamp, session_end timestamp, since long"
SESSIONS = "hashtag string, session_start timestamp, session_end timestamp, n_posts long, smile_posts long"


def tag_uses(statuses: DataFrame) -> DataFrame:
    """One row per hashtag entity of each delivery; those without a tag, an id or an arrival are left out."""
    return statuses.where("status_id IS NOT NULL AND arrival_ts IS NOT NULL").select(
        F.explode(tags.hashtag_texts("entities")).alias("hashtag"), "status_id", "arrival_ts",
        F.coalesce(smiles.has_text_smile("text"), F.lit(False)).alias("smiles")).where("hashtag IS NOT NULL")


def slot_uses(uses: DataFrame, gap_seconds: int) -> DataFrame:
    """Uses reduced to one row per hashtag, slot and post."""
    return uses.groupBy("hashtag", time.interval_end("arrival_ts", gap_seconds).alias("slot"), "status_id").agg(
        F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"), F.max("smiles").alias("smiles"))


def merge_sessions(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Join parts of sessions that are less than a gap apart."""
    in_order = Window.partitionBy("hashtag").orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (time.lag_seconds(F.col("session_start"), before) >= gap_seconds)
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("hashtag", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.min("since").alias("since")).drop("number")


def count_posts(sessions: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Add the distinct posts of each session, and those of them that smile, from the uses up to ``batch_id``."""
    spark = sessions.sparkSession
    since = sessions.agg(F.min("since")).first()[0]
    uses = spark.read.schema(f"{USES}, batch long").parquet(f"{out_dir}/uses").where(
        F.col("batch").between(batch_id if since is None else since, batch_id))
    within = F.col("first").between(F.col("session_start"), F.col("session_end"))
    session = ["hashtag", "session_start", "session_end"]
    posts = uses.join(sessions, "hashtag").where(within).groupBy(*session, "status_id").agg(F.max("smiles").alias("smiles"))
    return posts.groupBy(*session).agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("smiles").alias("smile_posts"))


def _open_sessions(spark: SparkSession, out_dir: str, before: int | None = None) -> tuple[int, DataFrame]:
    """The last batch that wrote open sessions, of those before ``before``, and its rows."""
    known = spark.read.schema(f"{OPEN}, batch long").parquet(f"{out_dir}/open")
    if before is not None:
        known = known.where(F.col("batch") < before)
    last = known.where("hashtag IS NULL").agg(F.max("batch")).first()[0]
    return -1 if last is None else last, known.where(F.col("batch") == F.lit(last)).drop("batch")


def tag_session_stream(statuses: DataFrame, out_dir: str, checkpoint: str, gap_seconds: int = GAP_SECONDS, delay_seconds: int = 600):
    """Writer that reports every session once, when it has ended, to ``out_dir/sessions``."""
    spark = statuses.sparkSession
    uses = tag_uses(statuses)
    # A ticking source keeps batches coming when no post does.
    ticks = spark.readStream.format("rate").load().select(*(F.lit(None).cast(kind).alias(name) for name, kind in uses.dtypes))
    last_input = clock.monotonic()

    def each(batch: DataFrame, batch_id: int) -> None:
        nonlocal last_input
        files.write_batch_table(slot_uses(batch.where("hashtag IS NOT NULL"), gap_seconds), f"{out_dir}/uses", batch_id)
        new = spark.read.schema(f"{USES}, batch long").parquet(f"{out_dir}/uses").where(F.col("batch") == batch_id)
        idle = new.isEmpty()
        if idle and clock.monotonic() - last_input < gap_seconds + delay_seconds:
            return
        _, known = _open_sessions(spark, out_dir, batch_id)
        if idle and known.where("hashtag IS NOT NULL").isEmpty():
            return
        slots = new.groupBy("hashtag", "slot").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"))
        parts = known.unionByName(slots.drop("slot").withColumn("since", F.lit(batch_id).cast("long")))
        latest = F.timestamp_micros(F.lit(parts.agg(F.max(F.unix_micros("session_end"))).first()[0]))
        ended = F.lit(True) if idle else time.lag_seconds(latest, F.col("session_end")) >= gap_seconds + delay_seconds
        merged = merge_sessions(parts.where("hashtag IS NOT NULL"), gap_seconds).withColumn("ended", ended).persist()
        try:
            closed = merged.where("ended").drop("ended")
            files.write_batch_table(count_posts(closed, out_dir, batch_id), f"{out_dir}/sessions", batch_id)
            still_open = merged.where("NOT ended").drop("ended")
            mark = spark.range(1).select(F.lit(None).cast("string").alias("hashtag"), F.lit(None).cast("timestamp").alias("session_start"),
                                         latest.alias("session_end"), F.lit(None).cast("long").alias("since"))
            files.write_batch_table(still_open.unionByName(mark), f"{out_dir}/open", batch_id)
        finally:
            merged.unpersist()
        if not idle:
            last_input = clock.monotonic()

    for table, schema in (("uses", USES), ("open", OPEN), ("sessions", SESSIONS)):
        files.create_batch_table(spark, schema, f"{out_dir}/{table}")
    return uses.unionByName(ticks).writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)


def read_sessions(spark: SparkSession, out_dir: str, with_open: bool = False) -> DataFrame:
    """The sessions reported so far; ``with_open`` adds those that are still open, as they stand."""
    # A batch writes its open sessions last.  Without them it did not finish, and its report doesn't count.
    finished = spark.read.schema(f"{OPEN}, batch long").parquet(f"{out_dir}/open").where("hashtag IS NULL").select("batch")
    ended = spark.read.schema(f"{SESSIONS}, batch long").parquet(f"{out_dir}/sessions").join(finished, "batch", "left_semi").drop("batch")
    if not with_open:
        return ended
    last, still_open = _open_sessions(spark, out_dir)
    return ended.unionByName(count_posts(still_open.where("hashtag IS NOT NULL"), out_dir, last))
