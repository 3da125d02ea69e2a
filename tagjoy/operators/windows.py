"""Trigger batches and sliding windows over arrival time.

A sliding window of ``length`` seconds that advances by ``slide`` seconds
holds arrivals in ``[end - length, end)`` for every ``end`` that is a
multiple of ``slide`` since the epoch.  A row belongs to ``length / slide``
windows, so assigning rows to windows directly multiplies the input.
Instead rows are first reduced per *pane* - the slices of ``gcd(length,
slide)`` seconds that all windows are unions of - and only the reduced pane
results are fanned out to their windows and merged.  This needs an
associative reduction: the least packed ``(arrival, id)`` key and the score
that goes with it.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.functions.time import MICROS_PER_SECOND, epoch_micros, interval_end
from tagjoy.operators.aggregates import arrival_order_key, id_of_order_key


def with_batch_end(df: DataFrame, seconds: int = 3600, time_col: str = "arrival_ts",
                   out_col: str = "batch_end") -> DataFrame:
    """Add the end of the ``seconds``-long trigger batch each row arrives in."""
    return df.withColumn(out_col, interval_end(time_col, seconds))


def check_window(length_s: int, slide_s: int) -> None:
    """Reject windows that are empty or slide further than their length."""
    if length_s <= 0 or slide_s <= 0 or slide_s > length_s:
        raise ValueError("window needs 0 < slide <= length")


def _pane_windows(pane_start_us, pane_us: int, length_us: int, slide_us: int):
    """Ends of all windows containing the pane starting at ``pane_start_us``."""
    first = pane_start_us + F.lit(pane_us)
    first_end = first + F.pmod(F.lit(slide_us) - F.pmod(first, F.lit(slide_us)), F.lit(slide_us))
    last_cap = pane_start_us + F.lit(length_us)
    last_end = last_cap - F.pmod(last_cap, F.lit(slide_us))
    return F.sequence(first_end, last_end, F.lit(slide_us))


def sliding_first_score(rows: DataFrame, length_s: int, slide_s: int,
                        keys=("hour_ts", "hashtag"), time_col: str = "arrival_ts",
                        id_col: str = "post_id") -> DataFrame:
    """Per window and key, the score and id of the key's earliest row in the window.

    ``rows`` carry ``time_col``, ``id_col``, ``count_smiles`` and ``keys``.
    Returns ``window_end``, the keys, ``count_smiles`` and ``first_post_id``.
    """
    check_window(length_s, slide_s)
    pane_us = gcd(length_s, slide_s) * MICROS_PER_SECOND
    length_us, slide_us = length_s * MICROS_PER_SECOND, slide_s * MICROS_PER_SECOND
    us = epoch_micros(time_col)
    pane_start = us - F.pmod(us, F.lit(pane_us))
    panes = (rows.withColumn("_pane", pane_start).withColumn("_key", arrival_order_key(time_col, id_col))
             .groupBy("_pane", *keys)
             .agg(F.min("_key").alias("_key"), F.min_by("count_smiles", "_key").alias("count_smiles")))
    if length_s == slide_s:
        merged = panes.withColumn("_end", F.col("_pane") + F.lit(slide_us)).drop("_pane")
    else:
        merged = (panes
                  .withColumn("_end", F.explode(_pane_windows(F.col("_pane"), pane_us, length_us, slide_us)))
                  .groupBy("_end", *keys)
                  .agg(F.min_by("count_smiles", "_key").alias("count_smiles"), F.min("_key").alias("_key")))
    return merged.select(F.timestamp_micros("_end").alias("window_end"), *keys, "count_smiles",
                         id_of_order_key("_key").alias("first_post_id"))


def sliding_counts(rows: DataFrame, length_s: int, slide_s: int, keys=("hashtag",),
                   time_col: str = "arrival_ts") -> DataFrame:
    """Per window and key, the number of rows, reduced per pane first."""
    check_window(length_s, slide_s)
    pane_us = gcd(length_s, slide_s) * MICROS_PER_SECOND
    length_us, slide_us = length_s * MICROS_PER_SECOND, slide_s * MICROS_PER_SECOND
    us = epoch_micros(time_col)
    panes = (rows.withColumn("_pane", us - F.pmod(us, F.lit(pane_us)))
             .groupBy("_pane", *keys).agg(F.count(F.lit(1)).alias("_n")))
    merged = (panes
              .withColumn("_end", F.explode(_pane_windows(F.col("_pane"), pane_us, length_us, slide_us)))
              .groupBy("_end", *keys).agg(F.sum("_n").alias("n")))
    return merged.select(F.timestamp_micros("_end").alias("window_end"), *keys, "n")
