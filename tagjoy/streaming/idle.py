"""The sliding job for feeds that fall silent: the last windows are reported although no later post comes.

A watermark moves on with new posts only, so the sliding stream holds its last windows back
until another post arrives.  Here windows close by the latest arrival less a delay, as there,
and if no post comes for the length of a window and the delay, all windows that hold posts
close.  First scores are kept per batch and pane.  What a batch closes is written down before it
reports, so a batch that is run again reports the same, and a restart goes on from there.
Panes that are older than a window are not read again and can be expired.
"""

from __future__ import annotations

import time as clock
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.functions.time import MICROS_PER_SECOND, interval_end
from tagjoy.operators import aggregates, filters, windows
from tagjoy.plans import sliding as plan
from tagjoy.sinks import files
from tagjoy.streaming.sliding import RESULTS, SLIDING_TERMS, report_closed_windows

PANES = "hour_ts timestamp, hashtag string, arrival_ts timestamp, post_id long, count_smiles long"
#: In microseconds: the latest arrival, and the window ends after ``since`` up to ``until`` that a batch reports.
MARKS = "latest long, since long, until long"


def first_of_panes(rows: DataFrame, pane_seconds: int) -> DataFrame:
    """The earliest row of each key and pane."""
    row = F.struct("arrival_ts", "post_id", "count_smiles")
    return rows.groupBy(interval_end("arrival_ts", pane_seconds).alias("pane"), "hour_ts", "hashtag").agg(
        F.min_by(row, aggregates.arrival_order_key("arrival_ts", "post_id")).alias("row")).select("hour_ts", "hashtag", "row.*")


def idle_sliding_stream(posts_stream: DataFrame, out_dir: str, checkpoint: str, n: int = plan.TOP_N,
                        length_s: int = plan.WINDOW_SECONDS, slide_s: int = plan.SLIDE_SECONDS, delay_seconds: int = 600,
                        terms=SLIDING_TERMS, idle_seconds: float | None = None):
    """Writer for the sliding job whose windows also close when no post comes for ``idle_seconds``.

    These are the window's length and the delay unless given.  Results are read like those of the sliding stream.
    """
    windows.check_window(length_s, slide_s)
    spark = posts_stream.sparkSession
    patience = length_s + delay_seconds if idle_seconds is None else idle_seconds
    rows = plan.emoji_rows(filters.keyword_filter(posts_stream, list(terms))).select("hour_ts", "hashtag", "arrival_ts", "post_id", "count_smiles")
    # A ticking source keeps batches coming when no post does.
    ticks = spark.readStream.format("rate").load().select(*(F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes))
    report = report_closed_windows(out_dir, n)
    last_input = clock.monotonic()

    def decide(batch_id: int, newest: int | None) -> tuple[int, int, int] | None:
        """What the batch is to report, as a row of ``MARKS``; None if there is nothing to do."""
        marks = spark.read.schema(f"{MARKS}, batch long").parquet(f"{out_dir}/marks").where(F.col("batch") <= batch_id)
        last = marks.agg(F.max_by(F.struct("latest", "since", "until", "batch"), "batch").alias("mark")).first().mark
        if last is not None and last.batch == batch_id:
            return last.latest, last.since, last.until
        if newest is None:
            if last is None or clock.monotonic() - last_input < patience or last.until >= last.latest + length_s * MICROS_PER_SECOND:
                return None
            return last.latest, last.until, last.latest + length_s * MICROS_PER_SECOND
        latest = newest if last is None else max(newest, last.latest)
        until = latest - delay_seconds * MICROS_PER_SECOND
        return (latest, 0, until) if last is None else (latest, last.until, max(until, last.until))

    def each(batch: DataFrame, batch_id: int) -> None:
        nonlocal last_input
        files.write_batch_table(first_of_panes(batch.where("hashtag IS NOT NULL"), gcd(length_s, slide_s)), f"{out_dir}/panes", batch_id)
        panes = spark.read.schema(f"{PANES}, batch long").parquet(f"{out_dir}/panes")
        newest = panes.where(F.col("batch") == batch_id).agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        mark = decide(batch_id, newest)
        if mark is not None:
            files.write_batch_table(spark.createDataFrame([mark], MARKS), f"{out_dir}/marks", batch_id)
            _, since, until = mark
            held = panes.where((F.col("batch") <= batch_id) & (F.col("arrival_ts") >= F.timestamp_micros(F.lit(since - length_s * MICROS_PER_SECOND))))
            keys = windows.sliding_first_score(held, length_s, slide_s)
            end = F.unix_micros("window_end")
            report(keys.where((end > since) & (end <= until)).drop("first_post_id"), batch_id)
        if newest is not None:
            last_input = clock.monotonic()

    for table, schema in (("panes", PANES), ("marks", MARKS), ("results", RESULTS)):
        files.create_batch_table(spark, schema, f"{out_dir}/{table}")
    return rows.unionByName(ticks).writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
