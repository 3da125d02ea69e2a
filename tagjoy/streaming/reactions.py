"""Reposts paired with their originals as both arrive, in either order.

Deliveries repeat and may overtake each other, so the first arrival of a status is known for
certain only in hindsight.  Each micro-batch therefore records what it adds: statuses that
are new or turn out to have arrived earlier, and reposts that are new.  Only pairs touched by
these are reported.  A pair is reported again only if one of its times is corrected, and its latest
report counts.  All records are written under the batch's number: a batch that is run again
replaces its own, and a restart goes on from the others.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.functions import time
from tagjoy.sinks import files

DAY = 86_400
ARRIVALS = "status_id long, arrival_ts timestamp"
LINKS = "original_id long, repost_id long, arrival_ts timestamp"
PAIRS = "original_id long, repost_id long, original_at timestamp, repost_at timestamp, within boolean"


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The first arrival of each status."""
    return rows.groupBy("status_id").agg(F.min("arrival_ts").alias("arrival_ts"))


def new_arrivals(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Statuses of ``batch`` that ``known`` lacks or dates later."""
    before = first_arrivals(known).withColumnRenamed("arrival_ts", "before")
    return first_arrivals(batch).join(before, "status_id", "left").where("before IS NULL OR arrival_ts < before").drop("before")


def new_links(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Reposts of ``batch`` with the status they name, without those in ``known``."""
    links = batch.where("repost_of_id != status_id").groupBy(
        F.col("repost_of_id").alias("original_id"), F.col("status_id").alias("repost_id")).agg(F.min("arrival_ts").alias("arrival_ts"))
    return links.join(known, ["original_id", "repost_id"], "left_anti")


def touched_pairs(links: DataFrame, added: DataFrame, arrivals: DataFrame, changed: DataFrame, bound_seconds: int) -> DataFrame:
    """Pairs of ``links`` that are ``added`` or have a ``changed`` arrival, with both arrivals, where both are known."""
    ends = changed.select("status_id")
    pairs = added.select("original_id", "repost_id")
    for end in ("original_id", "repost_id"):
        pairs = pairs.unionByName(links.select("original_id", "repost_id").join(ends.withColumnRenamed("status_id", end), end, "left_semi"))
    pairs = pairs.distinct()
    first = first_arrivals(arrivals)
    for end in ("original", "repost"):
        pairs = pairs.join(first.select(F.col("status_id").alias(f"{end}_id"), F.col("arrival_ts").alias(f"{end}_at")), f"{end}_id")
    apart = F.abs(time.lag_seconds(F.col("repost_at"), F.col("original_at")))
    return pairs.select("original_id", "repost_id", "original_at", "repost_at", (apart <= bound_seconds).alias("within"))


def reaction_stream(statuses: DataFrame, out_dir: str, checkpoint: str, bound_seconds: int = DAY, repeat_seconds: int = 30 * DAY):
    """Writer that reports reposts and originals that arrive at most ``bound_seconds`` apart.

    Statuses are remembered for ``repeat_seconds`` beyond the bound: one that is delivered again after a
    longer time counts as a new one.  Rows without an id or an arrival are left out.
    """
    spark = statuses.sparkSession
    rows = statuses.where("status_id IS NOT NULL AND arrival_ts IS NOT NULL").select("status_id", "repost_of_id", "arrival_ts")

    def read(table: str, schema: str, oldest: int, condition) -> DataFrame:
        since = F.timestamp_micros(F.lit(oldest - (bound_seconds + repeat_seconds) * 1_000_000))
        return spark.read.schema(f"{schema}, batch long").parquet(f"{out_dir}/{table}").where(condition).where(F.col("arrival_ts") >= since)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            oldest = batch.agg(F.min(F.unix_micros("arrival_ts"))).first()[0]
            if oldest is None:
                return
            earlier, present = F.col("batch") < batch_id, F.col("batch") == batch_id
            arrivals, links = partial(read, "arrivals", ARRIVALS, oldest), partial(read, "links", LINKS, oldest)
            files.write_batch_table(new_arrivals(batch, arrivals(earlier)), f"{out_dir}/arrivals", batch_id)
            files.write_batch_table(new_links(batch, links(earlier)), f"{out_dir}/links", batch_id)
            pairs = touched_pairs(links(earlier), links(present), arrivals(earlier | present), arrivals(present), bound_seconds)
            files.write_batch_table(pairs, f"{out_dir}/pairs", batch_id)
        finally:
            batch.unpersist()

    for table, schema in (("arrivals", ARRIVALS), ("links", LINKS), ("pairs", PAIRS)):
        files.create_batch_table(spark, schema, f"{out_dir}/{table}")
    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)


def read_reactions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every pair reported so far, once, by its latest report."""
    reports = spark.read.schema(f"{PAIRS}, batch long").parquet(f"{out_dir}/pairs")
    latest = F.max_by(F.struct("original_at", "repost_at", "within"), "batch").alias("pair")
    return reports.groupBy("original_id", "repost_id").agg(latest).where("pair.within").select(
        "original_id", "repost_id", "pair.original_at", "pair.repost_at")
