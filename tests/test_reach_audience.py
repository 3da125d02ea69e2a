"""Reach and audience of hashtags against plain Python counts, on posts made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tagjoy import schemas
from tagjoy.plans import audience, reach

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
TAGS = ["a", "Ab", "ab", "ÉTÉ", "été", "sunset", "Sunsets", "😀", "x y", " ", "", "İz", "long" * 90, "never", None]


def made_up_statuses(spark, count=400):
    rng, rows = random.Random(9), []
    for i in range(count):
        tags = rng.choice([None, [], [(rng.choice(TAGS), None) for _ in range(rng.randrange(4))]])
        text = rng.choice([None, "", " ".join(str(rng.choice(TAGS[:-2])) for _ in range(rng.randrange(6))), "b" * rng.randrange(250, 260) + "#SUNSETS"])
        author = rng.choice([None, (None, "x", 1, False), (rng.randrange(60), "x", 1, False)])
        rows.append((rng.randrange(250), None, text, "en", rng.choice([None, (tags,)]), author, "", None,
                     START + dt.timedelta(hours=rng.randrange(24 * 9))))
    rows.append((999, None, "é" * 3000 + "long" * 90 + "never"[:4], "en", ([("never", None)],), None, "", None, START))
    rows += rows[:50]
    return rows, spark.createDataFrame(rows, schemas.STATUS)


def tags_of(row):
    return [tag for tag, _ in (row[4][0] or [])] if row[4] else []


@pytest.mark.parametrize("broadcast_bytes", [reach.BROADCAST_BYTES, 0])
def test_reach_equals_trying_every_term(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(reach, "BROADCAST_BYTES", broadcast_bytes)
    rows, statuses = made_up_statuses(spark)
    tagged, expected = defaultdict(set), {}
    for row in rows:
        for tag in tags_of(row):
            if tag:
                tagged[tag.lower()].add(row[0])
    for term, posts in tagged.items():
        expected[term] = (len({r[0] for r in rows if r[2] is not None and term in r[2].lower()}), len(posts))
    found = {r.term: (r.n_matching, r.n_tagged) for r in reach.term_reach(statuses).collect()}
    assert found == expected and expected["never"][0] == 0 and expected["long" * 90][0] > 0
    assert reach.term_reach(statuses.limit(0)).collect() == []


def test_terms_that_begin_alike_or_span_words(spark):
    terms = ["ab" * n + end for n in range(1, 12) for end in ("", "a", "c")] + ["b a", "a", " ", "b\u00a0a", "abab abab"]
    texts = ["ab" * n + gap + "abab" * n for n in range(7) for gap in ("", " ", "c", "\u00a0")] * 2
    index = reach.index_of(terms)
    assert all(reach.terms_within(text, index, frozenset(index)) == {t for t in terms if t in text} for text in texts)
    found = reach.matching_posts(spark.createDataFrame([(i, [text, "b a"]) for i, text in enumerate(texts)], "id long, texts array<string>"),
                                 spark.createDataFrame([(t,) for t in terms], "term string"))
    expected = {t: sum(t in text or t in "b a" for text in texts) for t in terms}
    assert {r.term: r.n_matching for r in found.collect()} == {t: n for t, n in expected.items() if n}


def test_every_range_of_days(spark, scratch):
    rows, statuses = made_up_statuses(spark, 3000)
    authors = defaultdict(lambda: defaultdict(set))
    for row in rows:
        for tag in tags_of(row):
            if tag is not None and row[5] and row[5][0] is not None:
                authors[tag][row[8].date()].add(row[5][0])
    audience.write_summaries(statuses, scratch + "/days")
    day = START.date() + dt.timedelta(days=4)
    # A day that is summarised again replaces itself.
    audience.write_summaries(statuses.where(f"to_date(arrival_ts) = '{day}'"), scratch + "/days")
    summaries = audience.read_summaries(spark, scratch + "/days")
    exact = {(tag, a, b): len(set().union(*(used for d, used in days.items() if a <= d <= b)))
             for tag, days in authors.items() for a in days for b in days if a <= b}
    found = {(r.hashtag, r.from_day, r.to_day): r.authors for r in audience.all_ranges(summaries).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - exact[key]) <= 0.05 * exact[key] for key in exact)
    one = {r.hashtag: r.authors for r in audience.audience(summaries, START.date(), day).collect()}
    assert one["sunset"] == found["sunset", START.date(), day]
