"""Properties over random small posts (made up for the test): at most N rows per
group, and results that do not depend on row order or partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagjoy import schemas
from tagjoy.plans import hourly, sliding

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)
TAGS = ["a", "A", "b", "", "c ", "ü", "ü"]
TEXTS = ["x :)", ":):)", "\U0001F600 :) #t", "\U0001F642\U0001F642", ":-)", "", None, "\U0001F6C1 :)) :)"]

post = st.tuples(
    st.integers(0, 40),                                   # post id (repeats allowed)
    st.sampled_from(TEXTS),
    st.lists(st.one_of(st.none(), st.sampled_from(TAGS)), max_size=4),
    st.integers(-200, 20_000),                            # creation, seconds after base
    st.sampled_from(["en", "es", None, "EN"]),
    st.integers(0, 20_000),                               # arrival, seconds after base
)


def frame(spark, rows):
    data = [(pid, text, tags, (BASE + dt.timedelta(seconds=c)).strftime("%Y-%m-%dT%H:%M:%SZ"), lang,
             BASE + dt.timedelta(seconds=a)) for pid, text, tags, c, lang, a in rows]
    return spark.createDataFrame(data, schemas.FULL_POST)


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(post, min_size=1, max_size=60), st.integers(1, 5))
def test_hourly_replay_properties(spark, rows, n):
    df = frame(spark, rows)
    got = hourly.hourly_replay(df, 3600, n)
    per_group = got.groupBy("batch_end", "hour_ts").count().collect()
    assert all(r["count"] <= n for r in per_group)
    shuffled = frame(spark, list(reversed(rows))).repartition(5)
    assert as_set(got) == as_set(hourly.hourly_replay(shuffled, 3600, n))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(post, min_size=1, max_size=60))
def test_sliding_ranking_properties(spark, rows):
    df = frame(spark, rows)
    got = sliding.sliding_ranking(df, 3600, 600, 3)
    assert all(r["count"] <= 3 for r in got.groupBy("window_end").count().collect())
    shuffled = frame(spark, list(reversed(rows))).repartition(7)
    assert as_set(got) == as_set(sliding.sliding_ranking(shuffled, 3600, 600, 3))
    # Without ranking, the pane-based windows equal assigning each row to its windows directly.
    keys = as_set(sliding.sliding_keys(df, 3600, 600))
    direct = {}
    for pid, text, tags, c, lang, a in rows:
        score = 0 if text is None else sum(text.count(chr(cp)) for cp in (0x1F600, 0x1F605, 0x1F606, 0x1F607,
                                                                            0x1F60E, 0x1F642, 0x1F6C1))
        if lang != "en" or score == 0:
            continue
        created = BASE + dt.timedelta(seconds=c)
        hour = created.replace(minute=0, second=0, microsecond=0)
        arrival = a
        first_end = (arrival // 600 + 1) * 600
        for k in range(6):
            end = BASE + dt.timedelta(seconds=first_end + 600 * k)
            for tag in tags:
                if tag is None:
                    continue
                key = (end, hour, tag)
                cand = (arrival, pid, score)
                direct[key] = min(direct.get(key, cand), cand)
    want = sorted((end.replace(tzinfo=None), hour.replace(tzinfo=None), tag, v[2], v[1])
                  for (end, hour, tag), v in direct.items())
    assert [(r[0], r[1], r[2], r[3], r[4]) for r in keys] == want
