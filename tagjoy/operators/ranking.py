"""Ranking: top-n within groups, and a rank over a whole table.

``top_n_per_group`` filters ``row_number() <= n`` directly over the window so
Spark plans a ``WindowGroupLimit`` on both sides of the shuffle: each map task
ships at most ``n`` rows per group, so a hot group costs no more than a cold
one.  ``global_rank`` numbers a whole table without funnelling it through a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols, order_cols, n: int, rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order_cols``.

    Ties beyond the cut are not kept.  With ``rank_col`` the 1-based position
    is kept as an int column of that name.
    """
    if n < 1:
        raise ValueError("n must be a positive integer")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def number_within_group(df: DataFrame, group_cols, order_cols, rank_col: str = "rn",
                        num_partitions: int | None = None) -> DataFrame:
    """Number every row of each group from 1 by ``order_cols`` (unique within a group).

    A window partitioned by the group would sort a hot group in one task;
    this is ``global_rank`` per group instead: rows are range-partitioned by
    group and order, so a hot group spans several partitions, and each
    partition's slice of a group is offset by the rows of that group in the
    partitions before it.
    """
    return _ranked(df, list(group_cols), list(order_cols), rank_col, num_partitions)


def global_top_n(df: DataFrame, order_cols: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole table with their 1-based rank.

    Planned as a distributed top-k (``TakeOrderedAndProject``); only the
    ``n`` survivors are numbered, in one small partition.
    """
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def global_rank(df: DataFrame, order_cols: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Number every row of ``df`` from 1 by ``order_cols`` (unique, gap-free).

    The order must be total (unique keys).  Rows are range-partitioned and
    sorted within partitions; each partition's offset is the row count of the
    partitions before it.  Only one row per partition reaches the broadcast
    of offsets, so the size of what is broadcast is bounded by the partition
    count, not by the data.
    """
    return _ranked(df, [], list(order_cols), rank_col, num_partitions)


def _reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Row positions come from the partition a row lands in; both the offsets
    and the rows must see the same placement, and a recomputation after a
    lost executor must not re-sample the range bounds.  A reliable checkpoint
    fixes both.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        from tagjoy.session import checkpoint_root
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def _ranked(df: DataFrame, group_cols: list, order_cols: list, rank_col: str,
            num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in group_cols] + order_cols
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id().cast("long")
    tagged = _reliable_checkpoint(ordered
                                  .withColumn("_pid", pid)
                                  .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(pid, 33)))
    names = [c if isinstance(c, str) else None for c in group_cols]
    if any(name is None for name in names):
        raise ValueError("group columns must be given by name")
    # One row per (partition, group): its row count and first row position.
    slices = tagged.groupBy("_pid", *names).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_start"))
    before = Window.partitionBy(*names).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(F.col("_pid").alias("_o_pid"), *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(names)],
                       "_offset", "_start"))
    if not names:
        offsets = F.broadcast(offsets)
    # Null-safe on the group columns, so a null group is numbered like any other.
    cond = tagged["_pid"] == offsets["_o_pid"]
    for i, c in enumerate(names):
        cond = cond & tagged[c].eqNullSafe(offsets[f"_o_{i}"])
    joined = tagged.join(offsets, cond)
    return (joined.withColumn(rank_col, F.col("_offset") + F.col("_row") - F.col("_start") + F.lit(1))
            .drop("_pid", "_row", "_offset", "_start", "_o_pid", *[f"_o_{i}" for i in range(len(names))]))
