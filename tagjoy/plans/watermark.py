"""First emoji score per creation hour under an event-time watermark.

A stream that waits ``delay`` for late posts keeps, per micro-batch, a
watermark equal to the greatest creation time seen in earlier batches minus
the delay; a row whose hour ended at or before its batch's watermark is
dropped as a straggler.  This module computes that result over a stored
table for given arrival batches, exactly as the stream in
``tagjoy.streaming.watermark`` produces it when fed one batch per interval.

Plan shape: one aggregate gives each batch's greatest creation time; a
running maximum over batches - one row per batch, so bounded by the time
span, not the data - gives every batch's watermark; a join attaches it to
the rows and the surviving rows reduce to the first score per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagjoy.functions.time import MICROS_PER_SECOND, epoch_micros
from tagjoy.operators import aggregates, ranking
from tagjoy.plans import sliding
from tagjoy.plans.sliding import emoji_rows_sql
from tagjoy.sources import tables

BATCH_SECONDS = 600
DELAY_SECONDS = 3600
TOP_N = 10


def batch_watermarks(rows: DataFrame, batch_seconds: int = BATCH_SECONDS,
                     delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """``(batch, watermark_us)`` for every arrival batch holding rows (null for the first)."""
    per_batch = rows.groupBy("batch").agg(F.max(epoch_micros("created_ts")).alias("_max_us"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch", (F.max("_max_us").over(earlier) - F.lit(delay_seconds * MICROS_PER_SECOND))
                            .alias("watermark_us"))


def arrival_batch(batch_seconds: int = BATCH_SECONDS) -> Column:
    """The number of the arrival batch that a row falls into."""
    step, us = F.lit(batch_seconds * MICROS_PER_SECOND), epoch_micros("arrival_ts")
    return ((us - F.pmod(us, step)) / step).cast("long")


def is_straggler() -> Column:
    """Whether a row's hour had ended at its batch's ``watermark_us``; without one it is in time."""
    return F.coalesce(epoch_micros("hour_ts") + F.lit(3600 * MICROS_PER_SECOND) <= F.col("watermark_us"), F.lit(False))


def with_watermark(rows: DataFrame, batch_seconds: int = BATCH_SECONDS,
                   delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Add each row's arrival ``batch`` and whether that batch's watermark drops it (``straggler``)."""
    batched = rows.withColumn("batch", arrival_batch(batch_seconds))
    marks = batch_watermarks(batched, batch_seconds, delay_seconds)
    return batched.join(marks, "batch").withColumn("straggler", is_straggler())


def deciding_batches(rows: DataFrame, batch_seconds: int = BATCH_SECONDS,
                     delay_seconds: int = DELAY_SECONDS) -> list[int]:
    """The arrival batches at which a stream must have moved its watermark on, in order.

    Batches from one of these up to the next may be taken together: the watermark that holds
    at the first of them already drops every straggler of the others.  As only whole hours
    close, there are no more of them than hours; one row per batch with stragglers is looked at.
    """
    late = with_watermark(rows, batch_seconds, delay_seconds).where("straggler").groupBy("batch").agg(
        F.max("watermark_us").alias("watermark_us"),
        F.max(epoch_micros("hour_ts") + F.lit(3600 * MICROS_PER_SECOND)).alias("last_end_us"))
    found, reached = [], None
    for row in sorted(late.collect()):
        if reached is None or row.last_end_us > reached:
            found.append(row.batch)
            reached = row.watermark_us
    return found


def watermarked_first_scores(rows: DataFrame, batch_seconds: int = BATCH_SECONDS,
                             delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """First score per ``(hour_ts, hashtag)`` over rows not dropped as stragglers."""
    kept = with_watermark(rows, batch_seconds, delay_seconds).where("NOT straggler")
    return aggregates.first_score_per_key(kept).drop("n_posts")


def rank_hours(scores: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per creation hour, the ``n`` best keys by score, then tag; ``rank`` from 1."""
    ranked = ranking.top_n_per_group(scores, ["hour_ts"], [F.desc("count_smiles"), F.asc("hashtag")], n, "rank")
    return ranked.select("hour_ts", "rank", "hashtag", "count_smiles")


def event_time_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """First score per creation hour and tag with a one-hour watermark over 600 s arrival batches."""
    return watermarked_first_scores(sliding.emoji_rows(tables.tagged_posts(spark, folder)))


def watermarked_hourly_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best tags of each creation hour from the watermarked first scores."""
    return rank_hours(event_time_watermark(spark, folder))


# --- DuckDB check SQL (over the stored tables) --------------------------------

EVENT_TIME_WATERMARK_SQL = f"""
WITH b AS (SELECT *, epoch_us(arrival_ts) // 600000000 AS batch FROM ({emoji_rows_sql()})),
m AS (SELECT batch, max(epoch_us(created_ts)) AS mx FROM b GROUP BY batch),
w AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000000 AS wm
      FROM m)
SELECT hour_ts, hashtag, arg_min(count_smiles, (epoch_us(arrival_ts), post_id)) AS count_smiles,
       arg_min(post_id, (epoch_us(arrival_ts), post_id)) AS first_post_id
FROM b JOIN w USING (batch)
WHERE wm IS NULL OR epoch_us(hour_ts) + 3600000000 > wm
GROUP BY ALL
"""

WATERMARKED_HOURLY_TOP_SQL = f"""
SELECT hour_ts, CAST(row_number() OVER (PARTITION BY hour_ts ORDER BY count_smiles DESC, hashtag) AS INTEGER) AS rank,
       hashtag, count_smiles
FROM ({EVENT_TIME_WATERMARK_SQL})
QUALIFY rank <= 10
"""
