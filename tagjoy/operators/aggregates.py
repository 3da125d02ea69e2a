"""Distinct candidates and the first score per key.

Neither ranking sums smiles: the hourly job ranks *distinct* scores and the
sliding job keeps the score of each key's *earliest* post.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_posts(tagged: DataFrame) -> DataFrame:
    """Distinct ``(text, hashtag, hour_ts)``: identical texts under a tag and hour count once."""
    return tagged.select("text", "hashtag", "hour_ts").distinct()


def distinct_scores(tagged: DataFrame, keys=("hour_ts",)) -> DataFrame:
    """Distinct ``(*keys, hashtag, count_smiles)``; a tag may keep several scores."""
    return tagged.select(*keys, "hashtag", "count_smiles").distinct()


# Packing of ``(arrival, id)`` into one decimal(38,0) that sorts the same way:
# arrival microseconds times 10^20, plus the id shifted by 2^63 into [0, 10^20).
ORDER_SCALE = 10**20
ID_OFFSET = 2**63


def arrival_order_key(arrival_col: str = "arrival_ts", id_col: str = "post_id") -> Column:
    """``(arrival, id)`` as one fixed-width decimal with the same order.

    A minimum over it, and ``min_by`` of a score by it, run as hash
    aggregates with a map-side partial step, where a minimum over a struct
    would need a sort-based aggregate.  Spark timestamps span years 1-9999,
    so the packed value stays within 38 digits.
    """
    micros = F.unix_micros(F.col(arrival_col)).cast("decimal(20,0)")
    shifted = F.col(id_col).cast("decimal(20,0)") + F.lit(Decimal(ID_OFFSET)).cast("decimal(20,0)")
    return micros * F.lit(Decimal(ORDER_SCALE)).cast("decimal(21,0)") + shifted


def id_of_order_key(key) -> Column:
    """The id packed in an ``arrival_order_key``."""
    key = F.col(key) if isinstance(key, str) else key
    return (F.pmod(key, F.lit(Decimal(ORDER_SCALE)).cast("decimal(21,0)")) - F.lit(Decimal(ID_OFFSET)).cast("decimal(20,0)")).cast("long")


def first_score_per_key(rows: DataFrame, keys=("hour_ts", "hashtag"), id_col: str = "post_id") -> DataFrame:
    """Per key, the score and id of the row with the least ``(arrival_ts, id)``.

    Also counts the key's rows (``n_posts``), repeats included.
    """
    key = arrival_order_key("arrival_ts", id_col)
    return (rows.withColumn("_key", key).groupBy(*keys)
            .agg(F.min("_key").alias("_first"), F.min_by("count_smiles", "_key").alias("count_smiles"),
                 F.count(F.lit(1)).alias("n_posts"))
            .select(*keys, "count_smiles", id_of_order_key("_first").alias("first_post_id"), "n_posts"))
