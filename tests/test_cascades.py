"""Cascades on posts made up for the test."""

import datetime as dt
import random

from tagjoy.plans.cascades import cascades

SCHEMA = "status_id long, repost_of_id long, arrival_ts timestamp, at long, steps int"
START = dt.datetime(2026, 3, 2)


def by_walking(rows):
    first = {}
    for i, source, time, *_ in sorted(rows, key=lambda r: (r[0], r[2], r[1] is None, r[1])):
        first.setdefault(i, (source, time))
    found = {}
    for i, (source, time) in first.items():
        at, steps = i, 0
        while at in first and first[at][0] is not None and steps <= len(first):
            at, steps = first[at][0], steps + 1
        if 0 < steps <= len(first):
            count, depth, last = found.get(at, (0, 0, time))
            found[at] = (count + 1, max(depth, steps), max(last, time))
    return sorted((root, *rest) for root, rest in found.items())


def test_chains_circles_and_missing_roots(spark):
    rng = random.Random(3)
    time = lambda: START + dt.timedelta(seconds=rng.randint(0, 10**5))
    rows = [(i, i - 1 if i else None, time()) for i in range(1001)]  # A chain of 1,000 reposts.
    rows += [(2001, 2002, time()), (2002, 2003, time()), (2003, 2001, time()), (2004, 2001, time())]  # A circle and a way into it.
    rows += [(2010, 2010, time()), (2020, 9999, time()), (2021, 2020, time())]  # A post of itself; an original that never landed.
    rows += [(3000 + i, rng.choice([None, 3000 + rng.randrange(300), 1000, 2020]), time()) for i in range(300)]
    rows += [(i, rng.choice([None, s, 5]), rng.choice([t, time()])) for i, s, t in rng.sample(rows, 80)] + rows[:50]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, cascades(docs).collect())) == by_walking(rows)
    assert cascades(docs.limit(0)).collect() == []
