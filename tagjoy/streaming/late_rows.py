"""Counting the rows that an arrival watermark would drop as late, to size its delay.

A row is late when its arrival hour had closed before its hourly batch began: the hour's
end is at or before the latest arrival of all earlier batches less the delay.  Each
micro-batch is reduced to one row per hourly batch and arrival hour.  These few rows are
all that is needed to judge any batch, however files fall into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagjoy.functions import time
from tagjoy.sinks import files

HOUR = 3600
SUMMARY = "batch_end timestamp, hour_end timestamp, arrivals long, latest timestamp"
REPORT = "batch_end timestamp, arrivals long, late_rows long, short_by_s long"


def summarise(landings: DataFrame) -> DataFrame:
    """Rows and latest arrival per hourly batch (by landing time) and arrival hour."""
    return landings.groupBy(
        time.interval_end("landed_at", HOUR).alias("batch_end"), time.interval_end("arrival_ts", HOUR).alias("hour_end")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.max("arrival_ts").alias("latest"))


def late_report(summary: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Per hourly batch: its rows, the late ones, and by how many seconds the delay was short at most."""
    # One row per batch, so a single task can go through them in order.
    earlier = Window.orderBy("batch_end").rowsBetween(Window.unboundedPreceding, -1)
    marks = summary.groupBy("batch_end").agg(F.max("latest").alias("latest")).select(
        "batch_end", (F.unix_micros(F.max("latest").over(earlier)) - delay_seconds * 1_000_000).alias("watermark"))
    over = F.col("watermark") - F.unix_micros("hour_end")
    return summary.join(marks, "batch_end").groupBy("batch_end").agg(
        F.sum("arrivals").alias("arrivals"), F.coalesce(F.sum(F.when(over >= 0, F.col("arrivals"))), F.lit(0)).alias("late_rows"),
        F.floor(F.max(F.when(over >= 0, over)) / 1_000_000).alias("short_by_s"))


def late_rows_stream(landings: DataFrame, out_dir: str, checkpoint: str, delay_seconds: int = 600):
    """Writer that reports on each hourly batch as its rows land; a batch's latest report counts."""
    spark = landings.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        files.write_batch_table(summarise(batch), f"{out_dir}/summary", batch_id)
        known = spark.read.schema(f"{SUMMARY}, batch long").parquet(f"{out_dir}/summary").where(F.col("batch") <= batch_id)
        touched = known.where(F.col("batch") == batch_id).agg(F.min("batch_end").alias("since"))
        report = late_report(known, delay_seconds).join(F.broadcast(touched), F.col("batch_end") >= F.col("since")).drop("since")
        files.write_batch_table(report, f"{out_dir}/report", batch_id)

    files.create_batch_table(spark, REPORT, f"{out_dir}/report")
    return landings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest report on every hourly batch."""
    rows = spark.read.schema(f"{REPORT}, batch long").parquet(f"{out_dir}/report")
    latest = F.max_by(F.struct("arrivals", "late_rows", "short_by_s"), "batch").alias("row")
    return rows.groupBy("batch_end").agg(latest).select("batch_end", "row.*")
