"""Audience of hashtags: how many different authors used one in any range of days.

Authors that are active on several days must count once, so daily counts cannot be added.
Each hashtag and day keeps a sketch of its authors instead: a few kilobytes at most that
merge with those of other days.  A day is summarised once, and no later question reads its
posts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagjoy.functions import tags, time
from tagjoy.session import new_run_dir
from tagjoy.sources import tables

#: Base-2 logarithm of a sketch's registers; 14 gives a standard error of 0.8 %.
PRECISION = 14
SUMMARY = "hashtag string, authors binary, day date"


def summarise_days(statuses: DataFrame) -> DataFrame:
    """A sketch of the distinct authors per ``hashtag`` and ``day`` of arrival; rows without an author are left out."""
    used = statuses.where("user.id IS NOT NULL AND arrival_ts IS NOT NULL").select(
        F.explode(tags.hashtag_texts("entities")).alias("hashtag"), time.utc_date("arrival_ts").alias("day"), F.col("user.id").alias("author"))
    return used.where("hashtag IS NOT NULL").groupBy("hashtag", "day").agg(F.hll_sketch_agg("author", PRECISION).alias("authors"))


def write_summaries(statuses: DataFrame, folder: str) -> None:
    """Write the summaries of all days in ``statuses``, replacing those days only.

    ``statuses`` must hold whole days.
    """
    (summarise_days(statuses).repartition("day", F.pmod(F.hash("hashtag"), F.lit(16))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder))


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries written so far."""
    return spark.read.schema(SUMMARY).parquet(folder)


def audience(summaries: DataFrame, from_day, to_day) -> DataFrame:
    """Estimated distinct authors of every hashtag used from ``from_day`` to ``to_day``, both included."""
    return summaries.where(F.col("day").between(from_day, to_day)).groupBy("hashtag").agg(
        F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors"))


def all_ranges(summaries: DataFrame) -> DataFrame:
    """The audience of every hashtag between any two of its days of use.

    For each first day the sketches are merged day by day, and every step answers one range.
    """
    first = summaries.select("hashtag", F.col("day").alias("from_day"))
    steps = Window.partitionBy("hashtag", "from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return summaries.join(first, "hashtag").where("from_day <= day").select(
        "hashtag", "from_day", F.col("day").alias("to_day"),
        F.hll_sketch_estimate(F.hll_union_agg("authors").over(steps)).cast("double").alias("authors"))


def tag_audience_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the stored statuses by day, then answer every range of days from the summaries."""
    out = new_run_dir(spark, "tag_audience_by_range")
    write_summaries(tables.statuses(spark, folder), out)
    return all_ranges(read_summaries(spark, out))
