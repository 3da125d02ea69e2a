"""Repair conversations: the cheapest edits that leave turns of user and assistant in alternation.

A repaired conversation is empty, or an optional system turn followed by one or more pairs
of a user and an assistant turn.  Keeping a turn is free, changing its role costs 3, adding
an empty turn 3 and deleting a turn 4.  Blank and repeated turns must be deleted, and a turn
that breaks off costs 3 more if it stays.

The least cost from any place to the end depends only on what the repaired part ends with,
so it is a vector of four numbers.  Less its smallest number, it takes few different values.
Tables give the vector before every block of four turns from the one after it, so costs are
found by one lookup a block, from the end.  The edits are then read from the beginning, where
each block is expanded again from its end; of equally cheap edits the first in ASCII order
win at every step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.operators.ranking import number_within_group

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK = 4
#: Turns whose marks are joined in one task before whole conversations are.
CHUNK = 4096

#: What a repaired part ends with: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may follow, and the letters for adding it and for changing a turn into it.
NEXT = [USER, USER, ASSISTANT, USER]
ADDED, CHANGED = {USER: "u", ASSISTANT: "a"}, {USER: "U", ASSISTANT: "A"}
FINAL = (0, 6, 3, 0)
#: Kinds of turns: role (system, user, assistant, other), each whole or broken off; the last must be deleted.
DELETED = 8


def _options(after: tuple, before: tuple, kind: int, ends: int) -> Iterator[tuple[int, str, int, bool]]:
    """Every next edit in ASCII order of D, I, K, R: its cost to the end, letter, new ending, and whether the turn is done."""
    yield 4 + after[ends], "D", ends, True
    yield 3 + before[NEXT[ends]], ADDED[NEXT[ends]], NEXT[ends], False
    if kind != DELETED:
        role, broken = (SYSTEM, USER, ASSISTANT, None)[kind // 2], 3 * (kind % 2)
        if role == NEXT[ends] or role == SYSTEM and ends == NOTHING:
            yield broken + after[role], "K", role, True
        yield 3 + broken + after[NEXT[ends]], CHANGED[NEXT[ends]], NEXT[ends], True


@cache
def _tables() -> tuple[list, dict, np.ndarray, np.ndarray]:
    """All cost vectors, their numbers, and the vector and cost before each block by the vector after it."""
    vectors, numbers, steps = [FINAL], {FINAL: 0}, []
    for after in vectors:
        row = []
        for kind in range(DELETED + 1):
            before = (99,) * 4
            for _ in range(3):  # Two added turns lead from any ending to any other that can follow.
                before = tuple(min(cost for cost, *_ in _options(after, before, kind, ends)) for ends in range(4))
            low = min(before)
            found = tuple(x - low for x in before)
            if found not in numbers:
                numbers[found] = len(vectors)
                vectors.append(found)
            row.append((numbers[found], low))
        steps.append(row)
    step = np.array(steps)
    vector, cost = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), np.int64)
    for _ in range(BLOCK):  # Each pass puts one more turn in front; the first turn is the highest digit.
        cost = np.concatenate([cost + step[vector, kind, 1] for kind in range(DELETED + 1)], axis=1)
        vector = np.concatenate([step[vector, kind, 0] for kind in range(DELETED + 1)], axis=1)
    return vectors, step, vector, cost


@lru_cache(1 << 18)
def _expanded(after: int, kinds: bytes, ends: int) -> tuple[tuple[str, ...], int]:
    """The edits of each turn of a block, and what the repaired part then ends with."""
    vectors, step, *_ = _tables()
    path = [after]
    for kind in reversed(kinds):
        path.append(int(step[path[-1], kind, 0]))
    edits = []
    for kind, behind, ahead in zip(kinds, path[-2::-1], path[:0:-1]):
        low, letters, done = int(step[behind, kind, 1]), "", False
        before = tuple(x + low for x in vectors[ahead])
        while not done:
            _, letter, ends, done = next(o for o in _options(vectors[behind], before, kind, ends) if o[0] == before[ends])
            letters += letter
        edits.append(letters)
    return tuple(edits), ends


def cheapest_edits(kinds: bytes) -> tuple[int, list[str]]:
    """The least cost of repairing turns of these kinds, and the edits of each turn.

    Letters: D deletes, K keeps, U and A change the role to user and assistant, u and a
    add such a turn before it, or after the last.
    """
    vectors, step, block_vector, block_cost = _tables()
    first = len(kinds) % BLOCK
    digits = np.frombuffer(kinds, np.uint8)[first:].reshape(-1, BLOCK) @ (DELETED + 1) ** np.arange(BLOCK)[::-1]
    cost, path = 0, [0]
    for digit in digits[::-1].tolist():
        cost += int(block_cost[path[-1], digit])
        path.append(int(block_vector[path[-1], digit]))
    vector = path[-1]
    for kind in reversed(kinds[:first]):
        cost, vector = cost + int(step[vector, kind, 1]), int(step[vector, kind, 0])
    edits, ends = _expanded(path.pop(), kinds[:first], NOTHING)
    edits = list(edits)
    for at in range(first, len(kinds), BLOCK):
        some, ends = _expanded(path.pop(), kinds[at:at + BLOCK], ends)
        edits += some
    while edits and FINAL[ends]:
        ends = NEXT[ends]
        edits[-1] += ADDED[ends]
    return cost + vectors[vector][NOTHING], edits


def mark_turns(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and find their faults, without their texts.

    Order is by turn (null first), then role and text.  ``mark`` is a letter from A on:
    four times the role (system, user, assistant, other; by initial) plus the first fault
    of none, truncated, blank, duplicate.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.substring(F.rtrim(text, F.lit(WHITE_SPACE)), -1, 1)
    known = F.instr(F.lit("sua"), F.substring(role, 1, 1))
    narrow = turns.select(
        "conv_id", "turn", role.alias("role"), F.unhex(F.md5(text.cast("binary"))).alias("said"),
        F.when((known == 0) | (role == ""), 3).otherwise(known - 1).alias("speaker"),
        F.when(end == "", 2).when(end.isin(".", "!", "?"), 0).otherwise(1).alias("fault"))
    placed = number_within_group(narrow, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("said")], "place")
    first = placed.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("said").alias("s")).agg(F.min("place").alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("said") == F.col("s"))
    fault = F.when((F.col("fault") != 2) & (F.col("place") > F.col("first")), 3).otherwise(F.col("fault"))
    return placed.join(first, same).select(
        "conv_id", "turn", "role", "said", (F.col("place") - 1).alias("place"), F.char(65 + 4 * F.col("speaker") + fault).alias("mark"))


def _repair(marks: pd.Series) -> pd.DataFrame:
    kinds = np.array([[2 * r, 2 * r + 1, DELETED, DELETED] for r in range(4)], np.uint8).ravel()
    legal = np.zeros((4, 4), bool)
    legal[[0, 1, 2], [1, 2, 1]] = True
    rows = []
    for text in marks:
        codes = np.frombuffer(text.encode(), np.uint8) - 65
        faults, roles = np.bincount(codes % 4, minlength=4), codes // 4
        cost, edits = cheapest_edits(kinds[codes].tobytes())
        parts = [",".join(edits[i:i + CHUNK]) for i in range(0, len(edits), CHUNK)]
        rows.append((faults[2], faults[3], faults[1], (~legal[roles[:-1], roles[1:]]).sum(), cost, parts))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "edits"])


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps`` in its turn numbers, turns by fault, ``illegal`` neighbours, and the edits with their cost.

    Marks are joined in chunks first, so what a task holds of a conversation is one byte
    a turn.  ``edits`` has one text per chunk, with the turns' edits separated by commas.
    """
    joined = lambda key, value: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda x: x[value]), "").alias(value)
    repair = F.pandas_udf(_repair, "blank long, duplicate long, truncated long, illegal long, cost long, edits array<string>")
    chunks = marked.groupBy("conv_id", F.floor(F.col("place") / CHUNK).alias("chunk")).agg(joined("place", "mark"))
    repaired = chunks.groupBy("conv_id").agg(joined("chunk", "mark")).select("conv_id", repair("mark").alias("x")).select("conv_id", "x.*")
    numbers = marked.groupBy(F.col("conv_id").alias("c"), "turn").agg(F.lit(1)).groupBy("c").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    return repaired.join(numbers, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c")


def audit(edits: str = "edits"):
    """The edits of a conversation in one text: K keep, R change the role, D delete, I add."""
    return F.translate(F.array_join(edits, ""), "UAua,", "RRII")


def repaired_turns(turns: DataFrame, marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, place, step, role, text``, in the order of place and step."""
    parts = plans.select(F.col("conv_id").alias("c"), F.posexplode("edits").alias("chunk", "part"))
    edits = parts.select("c", "chunk", F.posexplode(F.split("part", ",")).alias("at", "edit")).select(
        "c", (F.col("chunk").cast("long") * CHUNK + F.col("at")).alias("p"), "edit")
    planned = marked.join(edits, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("place") == F.col("p"))).where("edit != 'D'")
    # At most one of several equal turns is kept, so their text is needed once.
    text = F.coalesce("text", F.lit(""))
    texts = turns.groupBy(F.col("conv_id").alias("tc"), F.coalesce("role", F.lit("")).alias("tr"), F.unhex(F.md5(text.cast("binary"))).alias("ts")).agg(
        F.first(text).alias("text"))
    same = F.col("conv_id").eqNullSafe(F.col("tc")) & (F.col("role") == F.col("tr")) & (F.col("said") == F.col("ts"))
    steps = planned.join(texts, same).select("conv_id", "place", "role", "text", F.posexplode(F.split("edit", "")).alias("step", "letter"))
    role = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant").otherwise(F.col("role"))
    return steps.where("letter NOT IN ('', 'D')").select(
        "conv_id", "place", "step", role.alias("role"), F.when(F.col("letter").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each repaired conversation's lines ``role:text``.

    A conversation is read in order by one task, as its digest needs, but never held as a whole.
    """
    kind = dict(repaired.dtypes)["conv_id"]
    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return lines.select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(_digest, f"conv_id {kind}, sha256 string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    current, digest = None, None
    for batch in batches:
        schema, done = pa.schema([batch.schema.field("conv_id"), ("sha256", pa.string())]), []
        for conv, lines in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[0]):
            text = "\n".join(line for _, line in lines).encode()
            if digest is not None and conv == current:
                digest.update(b"\n" + text)
                continue
            if digest is not None:
                done.append((current, digest.hexdigest()))
            current, digest = conv, hashlib.sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else ([], []), schema)], schema=schema)
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], schema.field(0).type), pa.array([digest.hexdigest()])], schema=schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation that has turns: its faults, its cheapest repair and a digest of the result.

    A null role or text counts as empty, and turns without a conv_id make one conversation.
    Of equal rows all but the first are duplicates.  Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    marked = mark_turns(turns).checkpoint()
    plans = plan_repairs(marked).checkpoint()
    found = digests(repaired_turns(turns, marked, plans)).withColumnRenamed("conv_id", "c")
    empty = hashlib.sha256(b"").hexdigest()
    return plans.join(found, F.col("conv_id").eqNullSafe(F.col("c")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit().alias("audit"),
        F.coalesce("sha256", F.lit(empty)).alias("repaired_sha256"))
