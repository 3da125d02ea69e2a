"""The sliding job as a Structured Streaming query.

English posts holding a tracked term are scored and exploded statelessly.
As in the batch plan, rows are first reduced per pane (``gcd(length,
slide)`` seconds) in the state store; each pane, once the arrival watermark
closes it, is merged into the ``length / slide`` windows that contain it,
and a window's first score per ``(hour, tag)`` is emitted when it closes.
``row_number`` is not allowed on a stream, so each closed window - which
arrives whole in one micro-batch - is ranked inside ``foreachBatch`` and
written as a result table and as report lines, best first.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.functions import tags, time
from tagjoy.operators import aggregates, filters, windows
from tagjoy.plans import sliding as plan
from tagjoy.sinks import files

RESULTS = "window_end timestamp, rank int, hour_ts timestamp, hashtag string, count_smiles long"
SLIDING_TERMS = ("#",)


def closed_window_keys(posts_stream: DataFrame, length_s: int = plan.WINDOW_SECONDS,
                       slide_s: int = plan.SLIDE_SECONDS, watermark_seconds: int = 600,
                       terms=SLIDING_TERMS, id_col: str = "post_id") -> DataFrame:
    """First score per window and key, emitted in append mode when the window closes."""
    windows.check_window(length_s, slide_s)
    pane_s = gcd(length_s, slide_s)
    df = filters.keyword_filter(posts_stream, list(terms))
    rows = plan.emoji_rows(df).withColumn("_key", aggregates.arrival_order_key("arrival_ts", id_col))
    panes = (rows.withWatermark("arrival_ts", f"{watermark_seconds} seconds")
             .groupBy(F.window("arrival_ts", f"{pane_s} seconds").alias("pane"), "hour_ts", "hashtag")
             .agg(F.min("_key").alias("_key"), F.min_by("count_smiles", "_key").alias("count_smiles")))
    if pane_s == length_s:
        return panes.select(F.col("pane.end").alias("window_end"), "hour_ts", "hashtag", "count_smiles")
    # Closed panes carry their event time forward into the windows that contain them.
    return (panes.groupBy(F.window(F.window_time("pane"), f"{length_s} seconds", f"{slide_s} seconds"),
                          "hour_ts", "hashtag")
            .agg(F.min_by("count_smiles", "_key").alias("count_smiles"))
            .select(F.col("window.end").alias("window_end"), "hour_ts", "hashtag", "count_smiles"))


def report_closed_windows(out_dir: str, n: int = plan.TOP_N):
    """``foreachBatch`` function: rank each closed window and write its report."""
    def each(batch: DataFrame, batch_id: int) -> None:
        ranked = plan.rank_windows(batch, n).persist()
        try:
            if ranked.isEmpty():
                return
            files.write_batch_table(ranked, f"{out_dir}/results", batch_id)
            # A window's leaders share one partition after the ranking exchange,
            # so sorting within partitions writes each report best first.
            report = (ranked.sortWithinPartitions("window_end", "rank")
                      .select(F.concat(time.utc_seconds_text("window_end"), F.lit(" | "),
                                       tags.report_line("hour_ts", "hashtag", "count_smiles")).alias("line")))
            files.write_batch_lines(report, f"{out_dir}/report", batch_id, known_non_empty=True)
        finally:
            ranked.unpersist()
    return each


def sliding_stream(posts_stream: DataFrame, out_dir: str, checkpoint: str, n: int = plan.TOP_N,
                   length_s: int = plan.WINDOW_SECONDS, slide_s: int = plan.SLIDE_SECONDS,
                   watermark_seconds: int = 600, terms=SLIDING_TERMS, id_col: str = "post_id"):
    """A stream writer for the sliding job; start it with the trigger of choice."""
    keys = closed_window_keys(posts_stream, length_s, slide_s, watermark_seconds, terms, id_col)
    files.create_batch_table(posts_stream.sparkSession, RESULTS, f"{out_dir}/results")
    return (keys.writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(report_closed_windows(out_dir, n)))


def read_results(spark, out_dir: str) -> DataFrame:
    """The ranked window leaders written so far."""
    return spark.read.schema(RESULTS).parquet(f"{out_dir}/results").drop("batch")
