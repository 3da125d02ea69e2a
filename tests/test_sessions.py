"""Hashtag sessions against a plain Python version, on posts made up for the test."""

import datetime as dt
import random
from collections import defaultdict

from tagjoy import schemas
from tagjoy.streaming import sessions, sources

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
TAGS = ["a", "A", "hot", "b", None]


def made_up_rows():
    rng, rows, now = random.Random(4), [], START
    for i in range(900):
        now += dt.timedelta(seconds=rng.choice([5, 60, 300, 599, 600, 601]), microseconds=rng.choice([0, 0, 999_999]))
        tags = rng.choice([None, [(rng.choice(TAGS), None) for _ in range(rng.randrange(3))]])
        rows.append((rng.randrange(700), None, rng.choice([None, "", "x :)", "y"]), "en", rng.choice([None, (tags,), (tags,)]),
                     None, "", None, now))
    return rows + rows[:30] + rows[-30:]


def by_walking(rows, gap=600):
    uses, found = defaultdict(list), []
    for row in rows:
        for tag, _ in (row[4] and row[4][0]) or []:
            if tag is not None:
                uses[tag].append((row[8], row[0], ":)" in (row[2] or "")))
    for tag, used in uses.items():
        runs = []
        for use in sorted(used):
            if not runs or use[0] - runs[-1][-1][0] >= dt.timedelta(seconds=gap):
                runs.append([])
            runs[-1].append(use)
        for run in runs:
            found.append((tag, run[0][0].replace(tzinfo=None), run[-1][0].replace(tzinfo=None),
                          len({i for _, i, _ in run}), len({i for _, i, smile in run if smile})))
    return sorted(found)


def land(spark, rows, folder):
    spark.createDataFrame(rows, schemas.STATUS).write.mode("append").parquet(folder)


def test_sessions_equal_walking_the_posts_across_restarts(spark, scratch):
    rows = sorted(made_up_rows(), key=lambda r: r[8])
    for begin, end in ((0, 300), (300, 301), (301, 700), (700, len(rows))):
        land(spark, rows[begin:end], f"{scratch}/landing")
        sources.run_to_completion(sessions.tag_session_stream(
            sources.read_status_stream(spark, f"{scratch}/landing", 100), f"{scratch}/out", f"{scratch}/checkpoint"))
        found = sorted(map(tuple, sessions.read_sessions(spark, f"{scratch}/out", with_open=True).collect()))
        assert found == by_walking(rows[:end])
    ended = sorted(map(tuple, sessions.read_sessions(spark, f"{scratch}/out").collect()))
    assert set(ended) < set(found) and len(ended) > 0.9 * len(found)


def test_the_last_sessions_end_without_a_later_post(spark, scratch):
    rows = sorted(made_up_rows(), key=lambda r: r[8])[:100]
    land(spark, rows, f"{scratch}/landing")
    query = sessions.tag_session_stream(sources.read_status_stream(spark, f"{scratch}/landing", 100), f"{scratch}/out",
                                        f"{scratch}/checkpoint", gap_seconds=2, delay_seconds=1).trigger(processingTime="1 second").start()
    try:
        for _ in range(60):
            query.awaitTermination(1)
            found = sorted(map(tuple, sessions.read_sessions(spark, f"{scratch}/out").collect()))
            if len(found) == len(by_walking(rows, 2)):
                break
        assert found == by_walking(rows, 2)
    finally:
        query.stop()
