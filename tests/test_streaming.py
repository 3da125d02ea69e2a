"""Streams equal the batch plans on small landed files, across a restart."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tagjoy import schemas
from tagjoy.plans import hourly, sliding, watermark
from tagjoy.streaming import hourly as hourly_stream
from tagjoy.streaming import sliding as sliding_stream
from tagjoy.streaming import sources
from tagjoy.streaming import watermark as watermark_stream

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)
E1 = "\U0001F600"


def made_up_statuses(spark, n=400):
    """Statuses spread over eight hours, some late, some repeated - made up for the test."""
    rows = []
    for i in range(n):
        arrival = START + dt.timedelta(seconds=71 * i)
        late = dt.timedelta(minutes=90 if i % 13 == 0 else (20 if i % 7 == 0 else 0))
        created = (arrival - late).strftime("%Y-%m-%dT%H:%M:%SZ")
        text = f"post {i} " + " :)" * (i % 4) + E1 * (i % 3) + f" #t{i % 5} #T{i % 2}"
        tags = [{"text": f"t{i % 5}", "indices": None}, {"text": f"T{i % 2}", "indices": None}]
        lang = "en" if i % 4 else "es"
        rows.append((i, created, text, lang, {"hashtags": tags}, None, "", None, arrival))
        if i % 17 == 0:
            rows.append((i, created, text, lang, {"hashtags": tags}, None, "", None, arrival))
    return spark.createDataFrame(rows, schemas.STATUS)


def sentinel(spark):
    t = dt.datetime(2200, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(10**12, "2200-01-01T00:00:00Z", "end #s :) " + E1, "en",
                                   {"hashtags": [{"text": "s", "indices": None}]}, None, "", None, t)], schemas.STATUS)


def land(df, folder, seconds, start_index=0):
    """Write one Parquet file per arrival interval, in arrival order."""
    step = seconds * 10**6
    slots = sorted(r[0] for r in df.select((F.unix_micros("arrival_ts") / step).cast("long")).distinct().collect())
    os.makedirs(folder, exist_ok=True)
    index = start_index
    for slot in slots:
        part = df.where((F.unix_micros("arrival_ts") / step).cast("long") == slot).coalesce(1)
        out = f"{folder}-staging/{index}"
        part.write.parquet(out)
        for name in sorted(os.listdir(out)):
            if name.endswith(".parquet"):
                dest = os.path.join(folder, f"{index:05d}.parquet")
                os.link(os.path.join(out, name), dest)
                os.utime(dest, (10**9 + index, 10**9 + index))
        index += 1
    return index


def split_at(df, when):
    return df.where(F.col("arrival_ts") < F.lit(when)), df.where(F.col("arrival_ts") >= F.lit(when))


def test_hourly_stream_equals_replay_across_restart(spark, scratch):
    statuses = made_up_statuses(spark)
    first, second = split_at(statuses, START + dt.timedelta(hours=4))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        posts = sources.status_posts(sources.read_status_stream(spark, landing, 2))
        sources.run_to_completion(hourly_stream.hourly_stream(posts, out, ckpt))

    index = land(first, landing, 3600)
    run()
    land(second.unionByName(sentinel(spark)), landing, 3600, index)
    run()
    got = hourly_stream.read_results(spark, out)
    want = hourly.hourly_replay(sources.status_posts(statuses))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    lines = spark.read.text(f"{out}/lines").count()
    assert lines == want.count()


def test_sliding_stream_equals_batch(spark, scratch):
    statuses = made_up_statuses(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(statuses.unionByName(sentinel(spark)), landing, 3600)
    posts = sources.status_posts(sources.read_status_stream(spark, landing, 3))
    sources.run_to_completion(sliding_stream.sliding_stream(posts, out, ckpt))
    got = sliding_stream.read_results(spark, out)
    want = sliding.sliding_ranking(sources.status_posts(statuses))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_watermark_stream_equals_batch_emulation(spark, scratch):
    statuses = made_up_statuses(spark, 300)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    first, second = split_at(statuses, START + dt.timedelta(hours=3))
    index = land(first, landing, 600)

    def run():
        posts = sources.status_posts(sources.read_status_stream(spark, landing, 1))
        with watermark_stream.current_batch_watermark(spark):
            sources.run_to_completion(watermark_stream.score_updates_stream(posts, out, ckpt))

    run()
    land(second, landing, 600, index)
    run()
    got = watermark_stream.latest_scores(spark, out)
    want = watermark.watermarked_first_scores(sliding.emoji_rows(sources.status_posts(statuses)))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_closed_hours_ranked_once(spark, scratch):
    statuses = made_up_statuses(spark, 300)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(statuses.unionByName(sentinel(spark)), landing, 600)
    posts = sources.status_posts(sources.read_status_stream(spark, landing, 1))
    with watermark_stream.current_batch_watermark(spark):
        sources.run_to_completion(watermark_stream.closed_hour_top_stream(posts, out, ckpt))
    got = spark.read.parquet(f"{out}/closed")
    assert got.groupBy("hour_ts", "hashtag").count().where("count > 1").count() == 0
    got = got.drop("batch")
    want = watermark.rank_hours(watermark.watermarked_first_scores(sliding.emoji_rows(sources.status_posts(statuses))))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_each_batch_appends_its_own_lines(spark, scratch):
    """Two one-minute batches of made-up posts, each ranked alone with two places."""
    start = dt.datetime(2025, 6, 14, 9, 0, tzinfo=UTC)
    # Second of arrival, hours between creation and arrival, smiles, tag.
    posts = [(10, 0, 1, "fern"), (11, 0, 2, "reed"), (12, 0, 2, "moss"), (65, 0, 3, "fern"), (66, 3, 9, "moss"), (67, 0, 1, "fern")]
    rows = []
    for i, (second, late, n, tag) in enumerate(posts):
        arrival = start + dt.timedelta(seconds=second)
        created = (arrival - dt.timedelta(hours=late)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((i, created, "post" + " :)" * n, "en", {"hashtags": [{"text": tag, "indices": None}]}, None, "", None, arrival))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark.createDataFrame(rows, schemas.STATUS).unionByName(sentinel(spark)), landing, 60)
    stream = sources.status_posts(sources.read_status_stream(spark, landing, 1))
    sources.run_to_completion(hourly_stream.hourly_stream(stream, out, ckpt, n=2, trigger_seconds=60))
    lines = sorted(r.value for r in spark.read.text(f"{out}/lines").collect())
    assert lines == [f"2025-06-14 09:00:00, {x}" for x in ("fern, 1", "fern, 3", "moss, 2", "reed, 2")]


def test_stream_without_smiles_has_an_empty_result(spark, scratch):
    statuses = made_up_statuses(spark, 20).withColumn("text", F.lit("no smile #x"))
    landing = f"{scratch}/landing"
    land(statuses.unionByName(sentinel(spark)), landing, 3600)
    posts = sources.status_posts(sources.read_status_stream(spark, landing, 9))
    for job in (hourly_stream, sliding_stream):
        start = job.hourly_stream if job is hourly_stream else job.sliding_stream
        out = f"{scratch}/{job.__name__}"
        sources.run_to_completion(start(posts, out, f"{out}-checkpoint"))
        assert job.read_results(spark, out).collect() == []


def test_wall_clock_hourly_judges_freshness_by_the_batch_clock(spark, scratch):
    from tagjoy.streaming import wall_clock
    now = dt.datetime.now(UTC).replace(microsecond=0)
    rows = []
    # Made-up posts: fresh ones created a minute ago, stale ones two hours ago.
    for i, (minutes, n, tag) in enumerate([(1, 2, "fresh2"), (1, 1, "fresh1"), (120, 5, "stale")]):
        created = (now - dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((i, created, "p" + " :)" * n + " #x", "en", {"hashtags": [{"text": tag, "indices": None}]},
                     None, "", None, now))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark.createDataFrame(rows, schemas.STATUS), landing, 3600)
    posts = sources.status_posts(sources.read_status_stream(spark, landing, 1))
    sources.run_to_completion(wall_clock.hourly_wall_clock_stream(posts, out, ckpt))
    got = sorted((r.hashtag, r.count_smiles) for r in spark.read.parquet(f"{out}/results").collect())
    assert got == [("fresh1", 1), ("fresh2", 2)]


def test_wall_clock_sliding_reports_without_new_posts(spark, scratch):
    from tagjoy.streaming import wall_clock
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(made_up_statuses(spark, 30), landing, 3600)
    posts = sources.status_posts(sources.read_status_stream(spark, landing, 9))
    for _ in range(2):
        sources.run_to_completion(wall_clock.sliding_wall_clock_stream(posts, out, ckpt))
        time.sleep(1.1)
    ticks = {}
    for r in sliding_stream.read_results(spark, out).collect():
        ticks.setdefault(r.window_end, []).append((r.rank, r.hour_ts, r.hashtag, r.count_smiles))
    first, *later = (sorted(rows) for _, rows in sorted(ticks.items()))
    assert first and later and all(rows == first for rows in later)


def test_retried_batch_replaces_its_own_output(spark, scratch):
    t = dt.datetime(2026, 3, 2, 1, tzinfo=UTC)
    closed = spark.createDataFrame([(t, t, "a", 2), (t, t, "b", 1)],
                                   "batch_end timestamp, hour_ts timestamp, hashtag string, count_smiles bigint")
    write = hourly_stream.rank_closed_batches(f"{scratch}/out", n=10)
    write(closed, 5)
    write(closed, 6)
    write(closed, 5)
    results = spark.read.parquet(f"{scratch}/out/results")
    assert results.count() == 4
    assert sorted(r.batch for r in results.select("batch").distinct().collect()) == [5, 6]
    assert spark.read.text(f"{scratch}/out/lines").count() == 4


def test_a_micro_batch_of_many_hours_drops_the_same_stragglers(spark, scratch):
    posts = sources.status_posts(made_up_statuses(spark))
    for part in split_at(posts, START + dt.timedelta(hours=5)):
        part.write.mode("append").parquet(f"{scratch}/landing")
        with watermark_stream.current_batch_watermark(spark):
            landed = sources.read_post_stream(spark, f"{scratch}/landing", 1000)
            sources.run_to_completion(watermark_stream.timely_posts_stream(landed, f"{scratch}/timely", f"{scratch}/ckpt-timely"))
            timely = watermark_stream.read_timely_posts(spark, f"{scratch}/timely")
            sources.run_to_completion(watermark_stream.score_updates_stream(timely, f"{scratch}/out", f"{scratch}/ckpt"))
    got, rows = watermark_stream.latest_scores(spark, f"{scratch}/out"), sliding.emoji_rows(posts)
    want = watermark.watermarked_first_scores(rows)
    assert watermark.with_watermark(rows).where("straggler").count() > 0
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
