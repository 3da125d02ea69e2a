"""Small hand-built posts through the hourly and the sliding ranking, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tagjoy import schemas
from tagjoy.operators import ranking
from tagjoy.plans import hourly, sliding, watermark

UTC = dt.timezone.utc
CLOCK = dt.datetime(2025, 6, 14, 9, 20, tzinfo=UTC)
E1 = "\U0001F600"


def iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def hourly_posts(spark):
    """Made-up posts: minutes before the clock, smiles and tags."""
    posts = [(5, 2, ["harbor"]), (10, 4, ["harbor", "lantern"]), (59, 1, ["lantern"]), (61, 7, ["lantern"]),
             (0, 4, ["harbor"]), (3, 3, ["violet"]), (2, 0, ["quiet"]), (60, 2, ["edge"])]
    return spark.createDataFrame([
        (i, "post" + " :)" * n, tags, iso(CLOCK - dt.timedelta(minutes=age)), "en", CLOCK)
        for i, (age, n, tags) in enumerate(posts)], schemas.FULL_POST)


def test_hourly_ranking_cuts_each_hour_and_breaks_ties_by_tag(spark):
    got = hourly.hourly_ranking(hourly_posts(spark), clock=CLOCK, n=2)
    assert sorted(r.line for r in got.collect()) == [
        "2025-06-14 08:00:00, edge, 2", "2025-06-14 08:00:00, lantern, 1",
        "2025-06-14 09:00:00, harbor, 4", "2025-06-14 09:00:00, lantern, 4"]


def test_hourly_candidates_keep_distinct_scores_and_drop_late_posts(spark):
    cands = hourly.rank_distinct_scores(hourly.smile_candidates(hourly_posts(spark), CLOCK), n=100)
    assert sorted((r.hour_ts.hour, r.hashtag, r.count_smiles) for r in cands.collect()) == [
        (8, "edge", 2), (8, "lantern", 1), (9, "harbor", 2), (9, "harbor", 4), (9, "lantern", 4), (9, "violet", 3)]


def test_hourly_replay_judges_each_batch_by_its_own_end(spark):
    def at(hour, minute):
        return dt.datetime(2025, 6, 14, hour, minute, tzinfo=UTC)
    # The same post is fresh in the batch that ends at 10:00 and stale an hour later.
    rows = [(1, ":)", ["harbor"], iso(at(9, 5)), "en", at(9, 10)), (2, ":)", ["harbor"], iso(at(9, 5)), "en", at(10, 10)),
            (3, ":) :)", ["violet"], iso(at(10, 20)), "en", at(10, 21))]
    got = hourly.hourly_replay(spark.createDataFrame(rows, schemas.FULL_POST), 3600, 4).collect()
    assert sorted((r.batch_end.hour, r.hashtag, r.count_smiles) for r in got) == [(10, "harbor", 1), (11, "violet", 2)]


def test_first_score_holds_until_its_post_slides_out(spark):
    def at(second):
        return dt.datetime(2025, 6, 14, 9, 0, second, tzinfo=UTC)
    rows = [(1, E1 * 2, ["river"], iso(at(0)), "en", at(5)), (2, E1 * 5, ["river"], iso(at(0)), "en", at(25)),
            (3, E1 * 3, ["stone"], iso(at(0)), "en", at(26)), (4, E1 * 9, ["otro"], iso(at(0)), "es", at(26))]
    keys = sliding.sliding_keys(spark.createDataFrame(rows, schemas.FULL_POST), 40, 20)
    got = sorted((r.window_end.minute * 60 + r.window_end.second, r.rank, r.hashtag, r.count_smiles)
                 for r in sliding.rank_windows(keys, 10).collect())
    assert got == [(20, 1, "river", 2), (40, 1, "stone", 3), (40, 2, "river", 2), (60, 1, "river", 5), (60, 2, "stone", 3)]


def test_zero_score_never_wins(spark):
    t = dt.datetime(2024, 1, 1, 12, 0, 1, tzinfo=UTC)
    rows = [(1, "no smile", ["k"], iso(t), "en", t), (2, "smile " + E1, ["k"], iso(t), "en", t + dt.timedelta(seconds=1))]
    keys = sliding.sliding_keys(spark.createDataFrame(rows, schemas.FULL_POST), 600, 600).collect()
    assert [(k.hashtag, k.count_smiles, k.first_post_id) for k in keys] == [("k", 1, 2)]


def test_arrival_at_window_end_is_outside(spark):
    t = dt.datetime(2024, 1, 1, 12, 10, tzinfo=UTC)
    rows = [(1, E1, ["k"], iso(t), "en", t)]
    ends = sorted(r.window_end.replace(tzinfo=UTC) for r in
                  sliding.sliding_keys(spark.createDataFrame(rows, schemas.FULL_POST), 3600, 600).collect())
    assert ends[0] == dt.datetime(2024, 1, 1, 12, 20, tzinfo=UTC)
    assert len(ends) == 6


def test_global_rank_matches_sorting(spark):
    # Keys with many ties on the first sort column and a hot value.
    rows = [(i % 7 if i % 3 else 1, f"t{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "score long, tag string")
    ranked = ranking.global_rank(df, [F.desc("score"), F.asc("tag")], num_partitions=5).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    got = sorted(((r.score, r.tag), r.rank) for r in ranked)
    assert sorted(r for _, r in got) == list(range(1, 2001))
    assert [k for k, _ in sorted(got, key=lambda x: x[1])] == want


def test_top_n_plan_uses_group_limit_and_no_python(spark):
    plan = hourly.hourly_ranking(hourly_posts(spark), clock=CLOCK)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_watermark_drops_stragglers(spark):
    def at(minutes):
        return dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=minutes)
    # Batch 0 sees creation up to 03:00, so batch 1's watermark is 02:00: hour 00 and 01 are closed.
    rows = [(1, E1, ["a"], iso(at(180)), "en", at(1)), (2, E1 * 2, ["b"], iso(at(30)), "en", at(11)),
            (3, E1 * 3, ["c"], iso(at(150)), "en", at(12)), (4, E1, ["c"], iso(at(200)), "en", at(13))]
    posts = spark.createDataFrame(rows, schemas.FULL_POST)
    got = {(r.hour_ts.hour, r.hashtag): (r.count_smiles, r.first_post_id) for r in
           watermark.watermarked_first_scores(sliding.emoji_rows(posts)).collect()}
    assert got == {(3, "a"): (1, 1), (2, "c"): (3, 3), (3, "c"): (1, 4)}


def test_hot_copies_and_hot_hour_stay_spread(spark):
    # Made-up input where one status's copies are a third of all rows and one hour holds most keys.
    t = dt.datetime(2026, 3, 2, 12, 0, tzinfo=UTC)
    hot = [(7, "hot :) #h", ["h"], iso(t), "en", t)] * 300
    rest = [(i, f"p{i} :)" + " :)" * (i % 5), [f"t{i % 97}"], iso(t), "en", t + dt.timedelta(seconds=i))
            for i in range(100, 700)]
    posts = spark.createDataFrame(hot + rest, schemas.FULL_POST)
    statuses = posts.select(F.col("post_id").alias("status_id"), "text", "arrival_ts")
    from tagjoy.operators import dedup
    firsts = dedup.first_deliveries(statuses)
    plan = firsts._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert firsts.where("status_id = 7").count() == 300
    assert dedup.one_row_per_id(statuses).count() == 601
    distinct = hourly.smile_candidates(posts).select("hour_ts", "hashtag", "count_smiles").distinct()
    numbered = ranking.number_within_group(distinct, ["hour_ts"], [F.desc("count_smiles"), F.asc("hashtag")],
                                           "rn", num_partitions=4).collect()
    want = sorted(((r.count_smiles, r.hashtag) for r in distinct.collect()), key=lambda x: (-x[0], x[1]))
    got = sorted(numbered, key=lambda r: r.rn)
    assert [r.rn for r in got] == list(range(1, len(want) + 1))
    assert [(r.count_smiles, r.hashtag) for r in got] == want


def test_numbering_keeps_a_null_group(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("g", 2), ("g", 5), (None, 2)], "grp string, v long")
    rows = ranking.number_within_group(df, ["grp"], [F.asc("v")], "rn", num_partitions=3).collect()
    got = sorted(((r.grp or "", r.grp is None, r.v, r.rn) for r in rows))
    assert got == sorted([("", True, 1, 1), ("", True, 2, 2), ("", True, 3, 3), ("g", False, 2, 1), ("g", False, 5, 2)])
