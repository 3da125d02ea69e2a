"""Result outputs: the hourly ranking written as CSV and as per-batch text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.functions import time
from tagjoy.plans import hourly
from tagjoy.session import new_run_dir
from tagjoy.sinks import files

#: A tag may hold line breaks; the record separator before the line feed marks the end of a line.
LINE_END = "\x1e\n"
HOURLY_CSV_SCHEMA = "batch_end string, hour_ts string, hashtag string, count_smiles bigint"


def write_batch_lines_by_end(lines: DataFrame, folder: str) -> None:
    """Append lines to ``folder``, one output per ``batch_end``.

    Each batch is a partition ``batch=<epoch seconds>``; with dynamic
    partition overwrite, writing a batch again replaces only its own output.
    The folder is created when missing.
    """
    (lines.select(F.unix_seconds("batch_end").alias("batch"), F.col("line").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").text(folder, lineSep=LINE_END))


def read_batch_lines_by_end(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a folder written by ``write_batch_lines_by_end`` with their batch end."""
    lines = spark.read.text(folder, lineSep=LINE_END)
    batch = F.col("batch") if "batch" in lines.columns else F.lit(None)  # nothing written yet
    return lines.select(F.timestamp_seconds(batch.cast("long")).alias("batch_end"), F.col("value").alias("line"))


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly replay as CSV (overwrite, twice) and read it back."""
    out = f"{new_run_dir(spark, 'csv_sink')}/hourly"
    table = hourly.hourly_smile_replay(spark, folder).drop("line")
    files.write_csv(table, out, "overwrite")
    files.write_csv(table, out, "overwrite")
    return files.read_csv(spark, out, HOURLY_CSV_SCHEMA)


def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Append the hourly replay's lines per batch to a text folder and read them back.

    The first day's batches are written twice, to show that a retried batch
    replaces its own output rather than adding to it.
    """
    out = f"{new_run_dir(spark, 'text_sink')}/lines"
    lines = hourly.hourly_smile_replay(spark, folder).select("batch_end", "line")
    write_batch_lines_by_end(lines, out)
    first_day = lines.where(time.utc_date("batch_end") == lines.select(F.min(time.utc_date("batch_end"))).scalar())
    write_batch_lines_by_end(first_day, out)
    return read_batch_lines_by_end(spark, out)


# --- DuckDB check SQL (over the stored tables) --------------------------------

CSV_SINK_SQL = f"""
SELECT strftime(batch_end, '%Y-%m-%d %H:%M:%S') AS batch_end, strftime(hour_ts, '%Y-%m-%d %H:%M:%S') AS hour_ts,
       hashtag, count_smiles
FROM ({hourly.HOURLY_SMILE_REPLAY_SQL})
"""

TEXT_SINK_SQL = f"SELECT batch_end, line FROM ({hourly.HOURLY_SMILE_REPLAY_SQL})"
