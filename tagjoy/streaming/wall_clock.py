"""Both jobs as deployed: on processing time rather than arrival time.

The hourly job ranks each micro-batch on its own and judges freshness
against the batch's clock.  Inside a stream ``current_timestamp()`` is the
batch's start time, recorded in the offset log, so a retried batch sees the
same clock and writes the same output.  The sliding job reports at every
trigger, new posts or not: a ticking source keeps its batches coming, and scored
posts are kept in a table by processing minute, of which each report reads only
the last window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.operators import aggregates, filters
from tagjoy.plans import hourly as hourly_plan
from tagjoy.plans import sliding as sliding_plan
from tagjoy.sinks import files
from tagjoy.streaming.hourly import HOURLY_TERMS
from tagjoy.streaming.sliding import RESULTS, SLIDING_TERMS, report_closed_windows

HOURLY_RESULTS = "hour_ts timestamp, hashtag string, count_smiles long, line string"
SCORED = "hour_ts timestamp, hashtag string, count_smiles long, post_id long, processed_ts timestamp"
MINUTE_US = 60_000_000


def hourly_wall_clock_stream(posts_stream: DataFrame, out_dir: str, checkpoint: str,
                             n: int = hourly_plan.TOP_N, horizon_seconds: int = hourly_plan.HORIZON_SECONDS,
                             terms=HOURLY_TERMS):
    """Writer for the hourly job on processing time; start it with a processing-time trigger."""
    stamped = filters.keyword_filter(posts_stream, list(terms)).withColumn("batch_clock", F.current_timestamp())

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        cands = hourly_plan.smile_candidates(batch, "batch_clock", horizon_seconds)
        ranked = hourly_plan.with_line(hourly_plan.rank_distinct_scores(cands, ("hour_ts",), n))
        ranked = ranked.select("hour_ts", "hashtag", "count_smiles", "line").persist()
        try:
            files.write_batch_table(ranked, f"{out_dir}/results", batch_id)
            files.write_batch_lines(ranked, f"{out_dir}/lines", batch_id)
        finally:
            ranked.unpersist()

    files.create_batch_table(posts_stream.sparkSession, HOURLY_RESULTS, f"{out_dir}/results")
    return stamped.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)


def read_hourly_results(spark, out_dir: str) -> DataFrame:
    """The hourly job's ranked rows written so far."""
    return spark.read.schema(HOURLY_RESULTS).parquet(f"{out_dir}/results").drop("batch")


def sliding_wall_clock_stream(posts_stream: DataFrame, out_dir: str, checkpoint: str,
                              n: int = sliding_plan.TOP_N, length_s: int = sliding_plan.WINDOW_SECONDS,
                              terms=SLIDING_TERMS):
    """Writer that reports, at every trigger, the leaders of the last ``length_s`` seconds.

    The trigger interval is the window's slide.  Scored posts stay under
    ``out_dir/scored``; minutes older than a window are not read again and can be expired.
    """
    spark = posts_stream.sparkSession
    rows = sliding_plan.emoji_rows(filters.keyword_filter(posts_stream, list(terms)))
    rows = rows.select("hour_ts", "hashtag", "count_smiles", "post_id")
    ticks = spark.readStream.format("rate").load().select(*(F.lit(None).cast(kind).alias(x) for x, kind in rows.dtypes))
    scored = f"{out_dir}/scored"

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            clock = batch.agg(F.max(F.unix_micros("processed_ts"))).first()[0]
            if clock is None:
                return
            (batch.where("hashtag IS NOT NULL")
             .withColumn("minute", F.lit(clock // MINUTE_US)).withColumn("batch", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("minute", "batch").parquet(scored))
        finally:
            batch.unpersist()
        start = clock - length_s * 1_000_000
        window = (batch.sparkSession.read.schema(f"{SCORED}, minute long, batch long").parquet(scored)
                  .where((F.col("minute") >= start // MINUTE_US) & (F.unix_micros("processed_ts") > start)
                         & (F.col("batch") <= batch_id)))
        keys = (window.groupBy("hour_ts", "hashtag")
                .agg(F.min_by("count_smiles", aggregates.arrival_order_key("processed_ts")).alias("count_smiles"))
                .select(F.timestamp_micros(F.lit(clock)).alias("window_end"), "hour_ts", "hashtag", "count_smiles"))
        report_closed_windows(out_dir, n)(keys, batch_id)

    files.create_batch_table(spark, RESULTS, f"{out_dir}/results")
    return (rows.unionByName(ticks).withColumn("processed_ts", F.current_timestamp())
            .writeStream.option("checkpointLocation", checkpoint).foreachBatch(each))
