"""Reading the stored tables of a folder.

Each table is one Parquet dataset named ``<name>.parquet`` in the folder.
Reads are lazy, so the columns and predicates of the query that follows are
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.operators.posts import status_to_post


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed statuses, one row per delivery."""
    return read_table(spark, folder, "statuses")


def status_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw stream messages, one JSON text per row."""
    return read_table(spark, folder, "status_lines")


def tagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts already narrowed to the fields a ranking needs."""
    return read_table(spark, folder, "tagged_posts")


def posts_from_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses narrowed to posts (``status_id`` becomes ``post_id``)."""
    return status_to_post(statuses(spark, folder))


def track_terms(spark: SparkSession, folder: str, job: str | None = None) -> list[str]:
    """The keywords a job's stream subscription tracks.

    The subscription is configuration of the job, so it is read on the driver.
    """
    df = read_table(spark, folder, "track_terms")
    if job is not None:
        df = df.where(F.col("job") == job)
    return sorted(r.term for r in df.select("term").distinct().collect() if r.term is not None)
