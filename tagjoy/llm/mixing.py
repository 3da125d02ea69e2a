"""Mix documents of several sources to target shares of the words.

Every source's documents are shuffled and cut into blocks of equal word count.  The mix
is a sequence of slots, each filled by one block.  Sources own as many slots as their
target needs, side by side on one line; the van der Corput sequence visits that line, so
every stretch of the mix holds all sources in about their target shares.  A source's
slots are ranked in the order of the visits and take its blocks in turn, from the first
again when all are used up.

Documents without words take no part.  A null source is a source like any other.  Rows
that repeat a doc_id count as documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagjoy.operators.ranking import global_rank, number_within_group

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that one task adds up one after another.
CELL = 5_000
#: A source's target in whole words.
WANTED = "cast(round(target) AS bigint)"


def running_total(rows: DataFrame, value: str, name: str, groups: list[str], cell: str, order: list[str]) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the group, by ``cell``, then ``order``.

    Cells are summed on their own and then shifted by the cells before them, so a large
    group is spread over many tasks.  Group and cell columns must not be null.
    """
    before = lambda window: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = rows.groupBy(*groups, cell).agg(F.sum(value).alias(value)).select(
        *groups, cell, before(Window.partitionBy(*groups).orderBy(cell)).alias("shift"))
    inside = rows.withColumn(name, before(Window.partitionBy(*groups, cell).orderBy(*order)))
    return inside.join(shifts, [*groups, cell]).withColumn(name, F.col(name) + F.col("shift")).drop("shift")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``source_no`` and ``target`` to ``sizes (source, source_size)``.

    Sources in code point order, null last, take the weights in turn.  Together they get
    ``share`` times all words by weight, but none more than ``most`` times its own; what
    is above goes to the others by weight.
    """
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()], "source_no").checkpoint()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") - 1).cast("int") % len(weights) + 1)
    level, last = 0.0, None
    # Words per weight rise until no further source reaches its limit.
    while level != last:
        full, last = F.col("source_size") * most < weight * level, level
        words, taken, free = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("source_size") * most)), F.sum(F.when(~full, weight))).first()
        level = (share * words - (taken or 0.0)) / free if free else last
    return ranked.withColumn("target", F.least(F.col("source_size") * float(most), weight * level))


def lay_out(docs: DataFrame, weights: tuple[float, ...] = (1.0,), share: float = 1.0, most: float = 1.0) -> DataFrame:
    """Each document's ``size`` in words, its source's size and target, and where it begins in its shuffled source."""
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id", F.lit("order")).alias("order")).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    named = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    cells = sized.count() // CELL + 1
    return running_total(named.withColumn("cell", F.pmod("order", F.lit(cells))), "size", "begin",
                         ["source_no"], "cell", ["order", "doc_id", "size"]).drop("order", "cell").checkpoint()


def _reversed_bits(number: Column, bits: int) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long")


def schedule(laid: DataFrame, block: int) -> DataFrame:
    """The slots of the mix: ``slot`` gives their order, with gaps; ``turn`` counts those of a source from 0."""
    sources = laid.where("size > 0").groupBy("source_no").agg(F.first("source_size").alias("words"), F.first("target").alias("target"))
    slots = sources.select("source_no", F.expr(
        f"{WANTED} div words * ceil(words / {block}) + ceil({WANTED} % words / {block})").cast("long").alias("slots"))
    placed = running_total(slots.withColumn("cell", F.expr(f"source_no div {CELL}")), "slots", "low", [], "cell", ["source_no"])
    total = slots.agg(F.sum("slots")).first()[0] or 0
    # Long stretches are cut before their slots are listed, so that all tasks share the work.
    part = F.explode(F.expr(f"sequence(low div {CELL}, (low + slots - 1) div {CELL})")).alias("part")
    parts = placed.where("slots > 0").select("source_no", "low", "slots", part).repartition("part")
    places = parts.select("source_no", F.explode(F.expr(
        f"sequence(greatest(low, part * {CELL}), least(low + slots, (part + 1) * {CELL}) - 1)")).alias("place"))
    visits = places.select("source_no", _reversed_bits(F.col("place"), max(1, (total - 1).bit_length())).alias("slot"))
    return number_within_group(visits, ["source_no"], [F.col("slot")], "turn").withColumn("turn", F.col("turn") - 1)


def mix(laid: DataFrame, block: int = 1024) -> DataFrame:
    """The words of the mix, in the order of ``slot``, then ``begin``: words ``first`` to before ``end`` of each document.

    A source's last block is cut where its target is reached.
    """
    pieces = laid.where("size > 0").withColumn("block", F.explode(F.expr(f"sequence(begin div {block}, (begin + size - 1) div {block})")))
    blocks = F.expr(f"ceil(source_size / {block})")
    # How often each block is taken follows from its source's target; joining by block and round keeps keys small.
    rounds = pieces.withColumn("round", F.explode(F.expr(f"sequence(0L, {WANTED} div source_size)")))
    turns = rounds.withColumn("turn", (F.col("round") * blocks + F.col("block")).cast("long"))
    limit = F.expr(f"if(round < {WANTED} div source_size, source_size, {WANTED} % source_size)")
    taken = turns.join(schedule(laid, block), ["source_no", "turn"]).withColumn("limit", limit)
    words = taken.select(
        "slot", "source_no", "source", "begin", "doc_id", F.greatest(F.lit(0), F.col("block") * block - F.col("begin")).alias("first"),
        F.least(F.col("size"), (F.col("block") + 1) * block - F.col("begin"), F.col("limit") - F.col("begin")).alias("end"))
    return words.where("first < end")


def words_taken(laid: DataFrame, mixed: DataFrame) -> DataFrame:
    """Add to each document how many of its words the mix takes, repeats counted."""
    taken = mixed.groupBy("source_no", "begin").agg(F.sum(F.col("end") - F.col("first")).alias("taken"))
    # Documents without words begin where another does, but nothing is taken from them.
    return laid.join(taken, ["source_no", "begin"], "left").withColumn(
        "taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long"))
