"""The hourly job with monitoring: what came in, what was reported, and whether it was done in time.

Arrivals are counted in the same stateful aggregate as the ranking's candidates, so each
hourly batch's metrics are written together with its results, once it closes, and a restart
neither loses nor repeats them.
"""

from __future__ import annotations

import logging
import time as clock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.operators import filters, windows
from tagjoy.plans import hourly as plan
from tagjoy.sinks import files
from tagjoy.streaming import hourly

METRICS = "batch_end timestamp, input_rows long, ranked_rows long, duration_s double, overrun boolean"
log = logging.getLogger(__name__)


def _closed_batches(posts: DataFrame, trigger_seconds: int, watermark_seconds: int, terms) -> DataFrame:
    """Distinct candidates per arrival batch, and one row without an hour that counts all its arrivals."""
    wanted = windows.with_batch_end(filters.keyword_filter(posts, list(terms)), trigger_seconds)
    keys = ["hour_ts", "hashtag", "count_smiles"]
    candidates = plan.smile_candidates(wanted, "batch_end").select("arrival_ts", *keys)
    arrivals = posts.select("arrival_ts", *(F.lit(None).cast(candidates.schema[key].dataType).alias(key) for key in keys))
    return (candidates.unionByName(arrivals).withWatermark("arrival_ts", f"{watermark_seconds} seconds")
            .groupBy(F.window("arrival_ts", f"{trigger_seconds} seconds"), *keys)
            .agg(F.count(F.lit(1)).alias("rows")).select(F.col("window.end").alias("batch_end"), *keys, "rows"))


def monitored_hourly_stream(posts: DataFrame, out_dir: str, checkpoint: str, n: int = plan.TOP_N,
                            trigger_seconds: int = plan.TRIGGER_SECONDS, watermark_seconds: int = 600,
                            terms=hourly.HOURLY_TERMS, limit_seconds: float | None = None):
    """A writer for the hourly job that also records metrics per batch.

    Batches that take longer than ``limit_seconds`` (the trigger interval unless given)
    are overruns: each is logged as a warning and written to ``out_dir/alerts``.
    """
    spark = posts.sparkSession
    limit = trigger_seconds if limit_seconds is None else limit_seconds
    rank = hourly.rank_closed_batches(out_dir, n)

    def each(batch: DataFrame, batch_id: int) -> None:
        started = clock.monotonic()
        batch = batch.persist()
        rank(batch.where("hour_ts IS NOT NULL").drop("rows"), batch_id)
        results = spark.read.schema(f"{hourly.RESULTS}, batch long").parquet(f"{out_dir}/results").where(F.col("batch") == batch_id)
        ranked = results.groupBy("batch_end").agg(F.count(F.lit(1)).alias("ranked_rows"))
        counts = batch.where("hour_ts IS NULL").join(ranked, "batch_end", "left").select(
            "batch_end", F.col("rows").alias("input_rows"), F.coalesce("ranked_rows", F.lit(0)).alias("ranked_rows")).persist()
        if not counts.isEmpty():
            seconds = clock.monotonic() - started
            metrics = counts.withColumn("duration_s", F.lit(seconds)).withColumn("overrun", F.lit(seconds > limit))
            files.write_batch_table(metrics, f"{out_dir}/metrics", batch_id)
            if seconds > limit:
                log.warning("batch %d took %.1f s of %.1f s", batch_id, seconds, limit)
                files.write_batch_table(metrics, f"{out_dir}/alerts", batch_id)
        counts.unpersist()
        batch.unpersist()

    files.create_batch_table(spark, hourly.RESULTS, f"{out_dir}/results")
    for table in ("metrics", "alerts"):
        files.create_batch_table(spark, METRICS, f"{out_dir}/{table}")
    return (_closed_batches(posts, trigger_seconds, watermark_seconds, terms).writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint).foreachBatch(each))


def read_metrics(spark: SparkSession, out_dir: str, table: str = "metrics") -> DataFrame:
    """Metrics of all closed batches, or with ``table="alerts"`` of the overruns."""
    return spark.read.schema(METRICS).parquet(f"{out_dir}/{table}").drop("batch")
