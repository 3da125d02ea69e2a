"""The last windows of a silent feed are reported, on posts made up for the test."""

import datetime as dt

from tagjoy.plans import sliding as plan
from tagjoy.streaming import idle, sliding, sources
from tests.test_streaming import START, made_up_statuses


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_last_windows_are_reported_without_a_later_post(spark, scratch):
    statuses = made_up_statuses(spark, 300)
    middle = START + dt.timedelta(hours=3)
    posts = lambda df: sources.status_posts(df)
    start = lambda **options: idle.idle_sliding_stream(
        posts(sources.read_status_stream(spark, f"{scratch}/landing", 100)), f"{scratch}/out", f"{scratch}/checkpoint", **options)
    read = lambda: rows(sliding.read_results(spark, f"{scratch}/out"))
    everything = rows(plan.sliding_ranking(posts(statuses)))
    statuses.where(statuses.arrival_ts < middle).write.parquet(f"{scratch}/landing")
    sources.run_to_completion(start())
    first = read()
    assert first and set(first) < set(everything)  # Windows that later posts may still join stay open.
    statuses.where(statuses.arrival_ts >= middle).write.mode("append").parquet(f"{scratch}/landing")
    query = start(idle_seconds=3).trigger(processingTime="1 second").start()
    try:
        for _ in range(60):
            query.awaitTermination(1)
            if len(read()) >= len(everything):
                break
        query.awaitTermination(3)  # Further silence reports nothing again.
    finally:
        query.stop()
    assert read() == everything
