"""A table of posts kept in line with the feed's delete notices.

Every micro-batch of raw lines adds its new posts and removes the posts that its notices
name, whichever of the two lands first.  The table is partitioned by landing day.  A batch
writes a new version of the days it changes and then names them in a list of versions;
readers take each day's latest listed version.  So a batch that fails half-way changes
nothing, and running it again gives the same table.  Ids named by notices are kept as well,
as their posts may still land.  Files of versions that are no longer listed as a day's
latest hold removed posts until housekeeping purges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.functions import time
from tagjoy.sinks import files
from tagjoy.sources import json_lines

STORED = "post_id long, text string, hashtags array<string>, created_at string, lang string, arrival_ts timestamp, line_id long"
NOTICE = "delete struct<status: struct<id: long>>"
#: A post's first line decides.
FIRST = ("arrival_ts", "line_id")


def deleted_ids(classified: DataFrame) -> DataFrame:
    """The distinct ``post_id`` that delete notices name by an integer id."""
    found = F.from_json("value", NOTICE)["delete"]["status"]["id"]
    return classified.where("reason = 'delete'").select(found.alias("post_id")).where("post_id IS NOT NULL").distinct()


def first_lines(posts: DataFrame) -> DataFrame:
    """One row per post: that of its first line."""
    others = [name for name in posts.columns if name != "post_id"]
    row = F.struct(*FIRST, *(name for name in others if name not in FIRST))
    return posts.groupBy("post_id").agg(F.min(row).alias("row")).select("post_id", *(F.col(f"row.{name}").alias(name) for name in others))


def read_posts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The posts that stand, with their ``day``; with ``before`` as they were before that micro-batch."""
    versions = spark.read.schema("day date, batch long").parquet(f"{out_dir}/versions")
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    # One row per day, so that only the current files are read.
    latest = [f"day = DATE'{r.day}' AND batch = {r.batch}" for r in versions.groupBy("day").agg(F.max("batch").alias("batch")).collect()]
    posts = spark.read.schema(f"{STORED}, batch long, day date").parquet(f"{out_dir}/posts")
    return posts.where(" OR ".join(f"({x})" for x in latest) or "false").drop("batch")


def apply_lines(out_dir: str):
    """``foreachBatch`` function: bring the table in line with one micro-batch of classified lines."""
    def each(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines = lines.persist()
        files.write_batch_table(deleted_ids(lines), f"{out_dir}/deleted", batch_id)
        deleted = spark.read.schema("post_id long, batch long").parquet(f"{out_dir}/deleted").where(F.col("batch") <= batch_id)
        stored = read_posts(spark, out_dir, batch_id)
        landed = first_lines(json_lines.lines_to_posts(lines)).join(deleted, "post_id", "left_anti")
        known = stored.select("post_id", F.struct(*FIRST).alias("since"), F.col("day").alias("old_day"))
        matched = landed.join(known, "post_id", "left").where(F.col("since").isNull() | (F.struct(*FIRST) < F.col("since")))
        added = matched.withColumn("day", time.utc_date("arrival_ts")).persist()
        gone = known.join(deleted.where(F.col("batch") == batch_id), "post_id", "left_semi").select("post_id", "old_day")
        gone = gone.unionByName(added.where("old_day IS NOT NULL").select("post_id", "old_day")).persist()
        days = added.select("day").union(gone.select("old_day")).distinct()
        changed = [r.day for r in days.collect()]
        kept = stored.where(F.col("day").isin(changed)).join(gone, "post_id", "left_anti")
        (kept.unionByName(added.select(kept.columns)).repartition("day", F.pmod(F.xxhash64("post_id"), F.lit(16)))
         .write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/posts/batch={batch_id}"))
        files.write_batch_table(days, f"{out_dir}/versions", batch_id)
        for frame in (lines, added, gone):
            frame.unpersist()
    return each


def standing_posts_stream(lines: DataFrame, out_dir: str, checkpoint: str):
    """Writer that keeps ``out_dir`` in line with a stream of raw lines."""
    spark = lines.sparkSession
    files.create_batch_table(spark, "post_id long", f"{out_dir}/deleted")
    files.create_batch_table(spark, "day date", f"{out_dir}/versions")
    spark.createDataFrame([], f"{STORED}, batch long, day date").write.mode("append").partitionBy("batch", "day").parquet(f"{out_dir}/posts")
    return (json_lines.classify_lines(lines).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(apply_lines(out_dir)))
