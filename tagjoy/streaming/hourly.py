"""The hourly job as a Structured Streaming query.

Posts are filtered on the tracked terms, judged fresh against the end of
their 3600 s arrival batch, exploded and scored - all stateless.  The
distinct candidates of each arrival batch are kept in the state store,
keyed by the batch's arrival window, and emitted once the arrival
watermark closes it, so the result does not depend on how files were cut
into micro-batches.  Each closed batch is ranked in ``foreachBatch`` and
written twice: as a Parquet result table and as text lines, both under a
per-micro-batch folder that a retry overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.operators import filters, windows
from tagjoy.plans import hourly as plan
from tagjoy.sinks import files

RESULTS = "batch_end timestamp, hour_ts timestamp, hashtag string, count_smiles long, line string"
HOURLY_TERMS = ("#", ":)")


def closed_batch_candidates(posts_stream: DataFrame, trigger_seconds: int = plan.TRIGGER_SECONDS,
                            horizon_seconds: int = plan.HORIZON_SECONDS, watermark_seconds: int = 600,
                            terms=HOURLY_TERMS) -> DataFrame:
    """Distinct ``(batch_end, hour_ts, hashtag, count_smiles)`` per arrival batch, in append mode."""
    df = filters.keyword_filter(posts_stream, list(terms))
    cands = plan.smile_candidates(windows.with_batch_end(df, trigger_seconds), "batch_end", horizon_seconds)
    return (cands.withWatermark("arrival_ts", f"{watermark_seconds} seconds")
            .groupBy(F.window("arrival_ts", f"{trigger_seconds} seconds"), "hour_ts", "hashtag", "count_smiles")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("window.end").alias("batch_end"), "hour_ts", "hashtag", "count_smiles"))


def rank_closed_batches(out_dir: str, n: int = plan.TOP_N):
    """``foreachBatch`` function: rank closed batches and write results and lines."""
    def each(batch: DataFrame, batch_id: int) -> None:
        ranked = plan.with_line(plan.rank_distinct_scores(batch, ("batch_end", "hour_ts"), n))
        ranked = ranked.select("batch_end", "hour_ts", "hashtag", "count_smiles", "line").persist()
        try:
            if ranked.isEmpty():
                return
            files.write_batch_table(ranked, f"{out_dir}/results", batch_id)
            # Each (batch, hour) group sits in one partition after the ranking
            # exchange, so sorting within partitions orders every group's lines.
            lines = ranked.sortWithinPartitions("batch_end", "hour_ts", F.desc("count_smiles"), "hashtag")
            files.write_batch_lines(lines, f"{out_dir}/lines", batch_id, known_non_empty=True)
        finally:
            ranked.unpersist()
    return each


def hourly_stream(posts_stream: DataFrame, out_dir: str, checkpoint: str, n: int = plan.TOP_N,
                  trigger_seconds: int = plan.TRIGGER_SECONDS, watermark_seconds: int = 600,
                  terms=HOURLY_TERMS):
    """A stream writer for the hourly job; start it with the trigger of choice."""
    closed = closed_batch_candidates(posts_stream, trigger_seconds, watermark_seconds=watermark_seconds, terms=terms)
    files.create_batch_table(posts_stream.sparkSession, RESULTS, f"{out_dir}/results")
    return (closed.writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(rank_closed_batches(out_dir, n)))


def read_results(spark, out_dir: str) -> DataFrame:
    """The ranked rows written so far."""
    return spark.read.schema(RESULTS).parquet(f"{out_dir}/results").drop("batch")
