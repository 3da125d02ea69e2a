"""The launcher parses the jobs' options and runs a batch query end to end."""

import os

from tagjoy import cli


def test_options_have_the_job_defaults():
    args = cli.parser().parse_args(["sliding-stream", "--landing", "l", "--out", "o", "--checkpoint", "c"])
    assert (args.top_n, args.trigger_seconds, args.window_seconds, args.slide_seconds) == (10, 10, 600, None)
    args = cli.parser().parse_args(["hourly-stream", "--landing", "l", "--out", "o", "--checkpoint", "c"])
    assert (args.top_n, args.batch_seconds) == (10, 3600)


def test_batch_query_writes_its_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "replay")
    cli.main(["batch", "hourly_smile_replay", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_hourly_stream_over_raw_json_lines(spark, scratch):
    import json
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up stream messages: two statuses, a deletion notice, a cut-off line and a blank line.
    now = "2026-03-02T12:00:00Z"
    lines = [json.dumps({"id": 1, "text": "one :) #a", "created_at": now, "lang": "en",
                         "entities": {"hashtags": [{"text": "a"}]}}),
             json.dumps({"id": 2, "text": "two :):) #a #b", "created_at": now, "lang": "en",
                         "entities": {"hashtags": [{"text": "a"}, {"text": "b"}]}}),
             json.dumps({"delete": {"status": {"id": 3}}}), '{"id": 4, "text": "cut', ""]
    with open(os.path.join(landing, "feed-000.jsonl"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    cli.main(["hourly-stream", "--landing", landing, "--format", "lines", "--out", out, "--checkpoint", ckpt,
              "--available-now"])
    reasons = sorted(r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect())
    assert reasons == ["blank", "delete", "malformed"]


def test_closed_hours_stream_ranks_an_hour_once_it_is_over(spark, scratch):
    from tagjoy.streaming.watermark import read_closed_hours
    landing = os.path.join(scratch, "landing")
    # Made-up posts: two in one hour, and one three hours later that closes it.
    made = [(1, "\U0001F600", "a", "2026-03-02T10:05:00Z"), (2, "\U0001F600 \U0001F642", "b", "2026-03-02T10:40:00Z"),
            (3, "\U0001F600", "a", "2026-03-02T13:30:00Z")]
    spark.createDataFrame([(i, at, text, "en", ([(tag, [0, 1])],), at) for i, text, tag, at in made],
                          "status_id long, created_at string, text string, lang string, "
                          "entities struct<hashtags: array<struct<text: string, indices: array<int>>>>, at string"
                          ).selectExpr("*", "to_timestamp(at) AS arrival_ts").drop("at").write.parquet(landing)
    out = os.path.join(scratch, "out")
    cli.main(["closed-hours-stream", "--landing", landing, "--out", out, "--checkpoint", os.path.join(scratch, "ckpt"),
              "--available-now"])
    rows = read_closed_hours(spark, out).orderBy("rank").collect()
    assert [(r.hour_ts.hour, r["rank"], r.hashtag, r.count_smiles) for r in rows] == [(10, 1, "b", 2), (10, 2, "a", 1)]


def test_sliding_stream_that_closes_when_idle(spark, scratch):
    from tagjoy.streaming.sliding import read_results
    from tests.test_streaming import made_up_statuses
    made_up_statuses(spark, 100).write.parquet(os.path.join(scratch, "landing"))
    out = os.path.join(scratch, "out")
    cli.main(["sliding-stream", "--landing", os.path.join(scratch, "landing"), "--out", out, "--checkpoint",
              os.path.join(scratch, "ckpt"), "--close-when-idle", "--available-now"])
    assert not read_results(spark, out).isEmpty()


def test_ingest_stream_lands_posts_and_quarantine(spark, scratch):
    import json
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up stream messages: one status with an escaped emoji, one limit notice.
    with open(os.path.join(landing, "feed-000.jsonl"), "w") as fh:
        fh.write(json.dumps({"id": 7, "text": "hi \U0001F600", "created_at": "2026-03-02T12:00:00Z", "lang": "en",
                             "entities": {"hashtags": [{"text": "t"}, {"text": None}]}}) + "\n")
        fh.write(json.dumps({"limit": {"track": 5}}) + "\n")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    cli.main(["ingest-stream", "--landing", landing, "--out", out, "--checkpoint", ckpt, "--available-now"])
    posts = spark.read.parquet(os.path.join(out, "posts")).collect()
    assert [(p.post_id, p.text, p.hashtags) for p in posts] == [(7, "hi \U0001F600", ["t", None])]
    assert [r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["limit"]
