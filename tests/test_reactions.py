"""Reposts paired on the stream against a plain Python join, on posts made up for the test."""

import datetime as dt
import random

from tagjoy import schemas
from tagjoy.streaming import reactions, sources

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def by_joining(rows):
    first = {}
    for row in rows:
        first[row[0]] = min(row[8], first.get(row[0], row[8]))
    links = {(row[7], row[0]) for row in rows if row[7] in first and row[7] != row[0]}
    return sorted((a, b, first[a].replace(tzinfo=None), first[b].replace(tzinfo=None)) for a, b in links
                  if abs(first[a] - first[b]) <= dt.timedelta(hours=24))


def test_each_pair_once_whatever_comes_first(spark, scratch):
    rng, rows = random.Random(8), []
    for i in range(600):
        at = START + dt.timedelta(minutes=10 * i + rng.randrange(-300, 300))
        source = rng.choice([None, rng.randrange(max(0, i - 160), i + 30), i, 9999])
        rows.append((i, None, None, None, None, None, "", source, at))
    # Delivered again, earlier or later, also as a repost of another status.
    rows += [(*r[:7], rng.choice([r[7], r[7], None, 5]), r[8] + dt.timedelta(minutes=rng.choice([-2000, -5, 0, 7, 3000]))) for r in rng.sample(rows, 200)]
    rows += [(700, None, None, None, None, None, "", None, START), (701, None, None, None, None, None, "", 700, START + dt.timedelta(hours=24)),
             (702, None, None, None, None, None, "", 700, START + dt.timedelta(hours=24, microseconds=1))]
    rng.shuffle(rows)
    for begin, end in ((0, 250), (250, 251), (251, len(rows))):  # Each run goes on from the checkpoint of the one before.
        spark.createDataFrame(rows[begin:end], schemas.STATUS).coalesce(2).write.mode("append").parquet(f"{scratch}/landing")
        sources.run_to_completion(reactions.reaction_stream(
            sources.read_status_stream(spark, f"{scratch}/landing", 1), f"{scratch}/out", f"{scratch}/checkpoint"))
        assert sorted(map(tuple, reactions.read_reactions(spark, f"{scratch}/out").collect())) == by_joining(rows[:end])
    assert len(by_joining(rows)) > 100
    # A pair is reported again only where one of its times changed.
    reports = spark.read.parquet(f"{scratch}/out/pairs").drop("batch")
    assert reports.count() == reports.distinct().count()
