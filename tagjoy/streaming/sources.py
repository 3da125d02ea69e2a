"""Landed files read as unbounded streams.

Schemas are declared, never inferred; each trigger takes a bounded number
of files, oldest first; the query's checkpoint records the files consumed,
so a restart neither skips nor rereads one and picks up files landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy import schemas
from tagjoy.operators.posts import status_to_post
from tagjoy.sources import json_lines


def read_status_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 8,
                       file_format: str = "parquet") -> DataFrame:
    """Statuses landed as files under ``landing`` (Parquet or JSON lines)."""
    return (spark.readStream.format(file_format).schema(schemas.STATUS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .load(landing))


def read_post_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Posts landed as Parquet files under ``landing``, already narrowed to a ranking's fields."""
    return (spark.readStream.format("parquet").schema(schemas.FULL_POST)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .load(landing))


def read_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Raw stream lines landed as Parquet files of ``(line_id, file_name, landed_at, value)``."""
    return (spark.readStream.format("parquet").schema(schemas.STATUS_LINE)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .load(landing))


def read_landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Landing records of statuses, as Parquet files of ``(status_id, arrival_ts, landed_at)``."""
    return (spark.readStream.format("parquet").schema(schemas.LANDING)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .load(landing))


def read_raw_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Raw stream messages as landed: JSON-lines text files under ``landing``.

    One row per line with the file it came from; the landing time is the
    file's modification time.  Files carry no line numbers, so ``line_id`` is
    null and jobs order posts of equal arrival by status id instead.
    """
    return (spark.readStream.format("text")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .load(landing)
            .select(F.lit(None).cast("long").alias("line_id"),
                    F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_modification_time").alias("landed_at"),
                    "value"))


def status_posts(statuses: DataFrame) -> DataFrame:
    """Landed statuses narrowed to posts (works on streams and tables)."""
    return status_to_post(statuses)


def line_posts(lines: DataFrame) -> DataFrame:
    """Raw lines parsed to posts; lines that are not statuses are dropped.

    ``post_id`` is the status id and ``line_id`` is kept for ordering.
    """
    return json_lines.lines_to_posts(json_lines.classify_lines(lines))


def run_to_completion(query_writer, timeout_seconds: int | None = None):
    """Start a writer with an ``availableNow`` trigger and wait until it has
    consumed everything landed so far."""
    query = query_writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query


def quarantine_stream(lines: DataFrame, out_dir: str, checkpoint: str):
    """Writer that sets aside every raw line that is not a status, with its reason.

    A file sink in append mode: its own log makes each micro-batch's files
    appear exactly once, also after a retry.
    """
    rejected = json_lines.quarantine(json_lines.classify_lines(lines))
    return (rejected.select("line_id", "file_name", "landed_at", "value", "reason")
            .writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).outputMode("append"))
