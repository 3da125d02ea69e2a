"""Landing raw stream lines continuously as typed posts.

Two file-sink queries over the same line stream: status lines become posts
partitioned by arrival date, every other line goes to the quarantine with
its reason.  File sinks commit each micro-batch through their own log, so a
restarted query neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagjoy.functions import time
from tagjoy.streaming import sources


def posts_stream_writer(lines: DataFrame, posts_out: str, checkpoint: str):
    """Writer of typed posts, partitioned by UTC arrival date."""
    posts = sources.line_posts(lines).drop("line_id").withColumn("arrival_date", time.utc_date("arrival_ts"))
    return (posts.writeStream.format("parquet").option("path", posts_out)
            .option("checkpointLocation", checkpoint).partitionBy("arrival_date").outputMode("append"))


def ingest_writers(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> list:
    """The posts and quarantine writers for one line stream; start both."""
    return [posts_stream_writer(lines, f"{out_dir}/posts", f"{checkpoint_dir}/posts"),
            sources.quarantine_stream(lines, f"{out_dir}/quarantine", f"{checkpoint_dir}/quarantine")]
