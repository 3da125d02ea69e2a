"""Collapsing redelivered statuses.

A stream may deliver a status more than once - as an exact copy, or later
with only the arrival time changed - and one status's copies may make up a
large share of all rows.  So nothing here gathers a status's deliveries in
one task: the earliest arrival per id is a hash aggregate with a map-side
partial step (each task ships one row per id), and picking the rows that
match it is an equi-join that adaptive execution splits when one id is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrivals(statuses: DataFrame, id_col: str = "status_id", time_col: str = "arrival_ts") -> DataFrame:
    """``(id, first arrival)`` per id."""
    return statuses.groupBy(id_col).agg(F.min(time_col).alias(time_col))


def first_deliveries(statuses: DataFrame, id_col: str = "status_id", time_col: str = "arrival_ts") -> DataFrame:
    """Keep, per id, only the rows with the least arrival time (exact copies of it stay)."""
    return statuses.join(first_arrivals(statuses, id_col, time_col), [id_col, time_col], "left_semi")


def one_row_per_id(statuses: DataFrame, id_col: str = "status_id", time_col: str = "arrival_ts") -> DataFrame:
    """Keep exactly one row per id: one of its earliest deliveries.

    The row is the least whole record among the earliest ones, chosen by an
    aggregate that combines map-side, so a hot id costs one row per task.
    """
    others = [c for c in statuses.columns if c not in (id_col, time_col)]
    picked = (statuses.groupBy(id_col)
              .agg(F.min(F.struct(F.col(time_col).alias("_t"), *[F.col(c) for c in others])).alias("_row")))
    return picked.select(id_col, *[F.col(f"_row.{c}").alias(c) for c in others],
                         F.col("_row._t").alias(time_col)).select(*statuses.columns)


def delivery_summary(statuses: DataFrame, id_col: str = "status_id", time_col: str = "arrival_ts") -> DataFrame:
    """Per id: first and last arrival and the number of deliveries."""
    return statuses.groupBy(id_col).agg(
        F.min(time_col).alias("first_arrival"),
        F.max(time_col).alias("last_arrival"),
        F.count(F.lit(1)).alias("deliveries"))


def merge_changes(existing: DataFrame, incoming: DataFrame, id_col: str = "status_id",
                  time_col: str = "arrival_ts") -> tuple[DataFrame, DataFrame]:
    """What merging ``incoming`` into a deduplicated table changes.

    Returns ``(added, earlier)``: the first delivery of each new id, and the
    deliveries that arrived before the stored row of a known id (landed out
    of order) and so replace it.  Later redeliveries change nothing.  Only
    the incoming deliveries are aggregated; the table is read through its id
    and arrival columns.
    """
    candidates = one_row_per_id(incoming, id_col, time_col)
    stored = existing.select(id_col, F.col(time_col).alias("_stored"))
    matched = candidates.join(stored, id_col, "left")
    added = matched.where(F.col("_stored").isNull()).drop("_stored")
    earlier = matched.where(F.col(time_col) < F.col("_stored")).drop("_stored")
    return added, earlier


def merge_deliveries(existing: DataFrame, incoming: DataFrame, id_col: str = "status_id",
                     time_col: str = "arrival_ts") -> DataFrame:
    """The deduplicated table with ``incoming`` merged in; known ids never add rows."""
    added, earlier = merge_changes(existing, incoming, id_col, time_col)
    kept = existing.join(earlier.select(id_col), id_col, "left_anti")
    return kept.unionByName(added).unionByName(earlier)


def merge_into_table(existing: DataFrame, incoming: DataFrame, table_path: str, next_version_path: str,
                     id_col: str = "status_id", time_col: str = "arrival_ts") -> str:
    """Merge ``incoming`` into the table stored at ``table_path``; return where the table now is.

    In the common case only new ids arrive and their rows are appended to
    the table in place.  When an out-of-order delivery replaces a stored row,
    the merged table is written whole to ``next_version_path``.
    """
    added, earlier = merge_changes(existing, incoming, id_col, time_col)
    if earlier.isEmpty():
        added.write.mode("append").parquet(table_path)
        return table_path
    merge_deliveries(existing, incoming, id_col, time_col).write.mode("overwrite").parquet(next_version_path)
    return next_version_path
