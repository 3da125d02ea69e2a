"""Late-row counts and batch metrics against plain Python counts, on rows made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict

from tagjoy import schemas
from tagjoy.streaming import hourly, late_rows, metrics, sources
from tests.test_streaming import made_up_statuses, sentinel

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def hour_end(time):
    return START + (time - START) // HOUR * HOUR + HOUR


def naive(time):
    return time.replace(tzinfo=None)


def counted(rows):
    batches = defaultdict(list)
    for _, arrival, landed in rows:
        batches[hour_end(landed)].append(arrival)
    latest, result = None, []
    for end, arrivals in sorted(batches.items()):
        late = []
        if latest is not None:
            late = [latest - dt.timedelta(seconds=600) - hour_end(a) for a in arrivals if hour_end(a) <= latest - dt.timedelta(seconds=600)]
        result.append((naive(end), len(arrivals), len(late), max(late) // dt.timedelta(seconds=1) if late else None))
        latest = max(arrivals + ([latest] if latest else []))
    return result


def test_late_rows_equal_a_plain_count(spark, scratch):
    rng, rows = random.Random(2), []
    for i in range(900):
        arrival = START + dt.timedelta(seconds=rng.randrange(12 * 3600), microseconds=rng.randrange(10**6))
        if i % 10 == 0:
            arrival = START + rng.randrange(12) * HOUR
        delay = rng.choice([5, 60, 600, 4000, 20000]) if i % 4 == 0 else 3
        rows.append((i, arrival, arrival + dt.timedelta(seconds=delay)))
    rows = sorted(rows + rows[:40], key=lambda r: r[2])
    for part in (rows[:300], rows[300:301], rows[301:]):  # Cut within an hourly batch.
        spark.createDataFrame(part, schemas.LANDING).write.mode("append").parquet(f"{scratch}/landing")
        sources.run_to_completion(late_rows.late_rows_stream(
            sources.read_landing_stream(spark, f"{scratch}/landing", 100), f"{scratch}/out", f"{scratch}/checkpoint"))
    found = sorted(map(tuple, late_rows.read_report(spark, f"{scratch}/out").collect()))
    assert found == counted(rows) and any(r[2] for r in found)


def test_metrics_add_up_across_a_restart(spark, scratch):
    statuses = made_up_statuses(spark)
    middle = START + 4 * HOUR
    def run(name, limit=None):
        posts = sources.status_posts(sources.read_status_stream(spark, f"{scratch}/landing", 100))
        sources.run_to_completion(metrics.monitored_hourly_stream(posts, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", limit_seconds=limit))
    statuses.where(statuses.arrival_ts < middle).write.parquet(f"{scratch}/landing")
    run("out")
    statuses.where(statuses.arrival_ts >= middle).unionByName(sentinel(spark)).write.mode("append").parquet(f"{scratch}/landing")
    run("out")
    rows = metrics.read_metrics(spark, f"{scratch}/out").collect()
    arrivals = Counter(naive(hour_end(START + (r.arrival_ts - naive(START)))) for r in statuses.select("arrival_ts").collect())
    assert {r.batch_end: r.input_rows for r in rows} == arrivals and len(rows) == len(arrivals)
    ranked = Counter(r.batch_end for r in hourly.read_results(spark, f"{scratch}/out").collect())
    assert {r.batch_end: r.ranked_rows for r in rows if r.ranked_rows} == ranked
    assert all(r.duration_s > 0 and not r.overrun for r in rows)
    assert metrics.read_metrics(spark, f"{scratch}/out", "alerts").isEmpty()
    run("slow", limit=0.0)
    assert metrics.read_metrics(spark, f"{scratch}/slow", "alerts").count() == len(arrivals)
