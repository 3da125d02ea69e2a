"""Tables whose values or emptiness are easy to get wrong; all made up for the test."""

import datetime as dt

from tagjoy import schemas
from tagjoy.plans import  outputs, posts
from tagjoy.sinks import files

T = dt.datetime(2025, 6, 14, 9, tzinfo=dt.timezone.utc)


def status(i, text, hashtags=()):
    return (i, "2025-06-14T09:00:00Z", text, "en", {"hashtags": list(hashtags)}, None, "", None, T)


def test_lines_keep_line_breaks_and_may_be_none(spark, scratch):
    lines = spark.createDataFrame([(T, "a\r\nb, 1"), (T, "c\n, 2"), (T, "\r, 3")], "batch_end timestamp, line string")
    outputs.write_batch_lines_by_end(lines, f"{scratch}/lines")
    assert sorted(r.line for r in outputs.read_batch_lines_by_end(spark, f"{scratch}/lines").collect()) == ["\r, 3", "a\r\nb, 1", "c\n, 2"]
    outputs.write_batch_lines_by_end(lines.limit(0), f"{scratch}/none")
    assert outputs.read_batch_lines_by_end(spark, f"{scratch}/none").collect() == []


def test_csv_keeps_a_tag_that_looks_like_a_null_marker(spark, scratch):
    table = spark.createDataFrame([("\\N", 1), (None, 2), ("", 3), ("null", 4)], "hashtag string, n int")
    files.write_csv(table, f"{scratch}/csv", "overwrite")
    got = files.read_csv(spark, f"{scratch}/csv", "hashtag string, n int")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [("\\N", 1), (None, 2), ("", 3), ("null", 4)]


def test_any_number_of_jobs_and_terms(spark):
    statuses = spark.createDataFrame([status(1, "Harbor TERM7 x"), status(2, None), status(3, "none")], schemas.STATUS)
    terms = [(f"job{i}", f"Term{i}") for i in range(1001)] + [("many", f"harbor{'' if i == 9 else i}") for i in range(10_001)]
    got = posts.keyword_matches(statuses, spark.createDataFrame(terms, "job string, term string"))
    assert sorted((r.job, r.status_id) for r in got.collect()) == [("job7", 1), ("many", 1)]
