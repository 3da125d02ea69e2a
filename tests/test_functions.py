"""Column expressions on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tagjoy.functions import smiles, tags, time

UTC = dt.timezone.utc


def values(spark, col, rows, schema="v string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(col).collect()]


def test_text_smiles(spark):
    rows = [":)", ":):)", "a :))", ":-)", "", None, ":)))", ": )", "(:", "\U0001F600"]
    assert values(spark, smiles.count_text_smiles("v"), rows) == [1, 2, 1, 0, 0, None, 1, 0, 0, 0]


def test_text_smiles_equal_split_count(spark):
    rows = ["x:)y:)z", ":):):)", "no smile", ":)" * 50]
    got = values(spark, smiles.count_text_smiles("v"), rows)
    assert got == [len(r.split(":)")) - 1 for r in rows]


def test_emoji_smiles(spark):
    rows = ["\U0001F6C1", "\U0001F601", "☺", "☺️", "\U0001F600\U0001F600\U0001F600",
            "\U0001F642\U0001F3FD", "\U0001F60E‍\U0001F4BB", "", None, "\U0001F605 \U0001F606 \U0001F607"]
    assert values(spark, smiles.count_emoji_smiles("v"), rows) == [1, 0, 0, 0, 3, 1, 1, 0, None, 3]


def test_parse_created_at(spark):
    rows = ["2024-01-01T10:15:00.123Z", "2026-03-02T12:30:00+05:30", "2026-13-02T00:00:00Z",
            "2026-03-02T00:00:00Zjunk", "bad", None, "", " 2026-03-02T00:00:00Z", "2026-03-02 00:00:00Z",
            "Mon Mar 02 12:30:00 +0000 2026", "2026-02-30T00:00:00Z", "2026-03-02T00:00:00.1234567Z",
            "2026-03-02T00:00:00.123456-01:00"]
    got = values(spark, time.parse_created_at("v"), rows)
    expect = [dt.datetime(2024, 1, 1, 10, 15, 0, 123000, UTC), dt.datetime(2026, 3, 2, 7, 0, tzinfo=UTC),
              None, None, None, None, None, None, None, None, None, None,
              dt.datetime(2026, 3, 2, 1, 0, 0, 123456, UTC)]
    assert [g.replace(tzinfo=UTC) if g else None for g in got] == expect


def test_hour_bucket_and_label_ignore_session_zone(spark):
    rows = ["2026-03-02T12:30:00+05:30", "2026-03-02T23:59:59Z"]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        labels = values(spark, time.hour_label(time.parse_created_at("v")), rows)
        micros = values(spark, F.unix_micros(time.utc_hour_start(time.parse_created_at("v"))), rows)
        lines = values(spark, tags.hourly_result_line(time.utc_hour_start(time.parse_created_at("v")),
                                                      F.lit("t"), F.lit(1)), rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert labels == ["2026-03-02 07", "2026-03-02 23"]
    assert micros == [int(dt.datetime(2026, 3, 2, 7, tzinfo=UTC).timestamp()) * 10**6,
                      int(dt.datetime(2026, 3, 2, 23, tzinfo=UTC).timestamp()) * 10**6]
    assert lines == ["2026-03-02 07:00:00, t, 1", "2026-03-02 23:00:00, t, 1"]


def test_format_created_at(spark):
    rows = ["2026-03-02T00:00:09Z", "2026-03-02T00:00:09.5Z", "2026-03-02T00:00:09.123456Z",
            "2026-03-02T05:30:00+05:30", "2026-03-02T00:00:09.120Z", "bad", None]
    assert values(spark, time.format_created_at("v"), rows) == [
        "2026-03-02T00:00:09Z", "2026-03-02T00:00:09.500Z", "2026-03-02T00:00:09.123456Z",
        "2026-03-02T00:00:00Z", "2026-03-02T00:00:09.120Z", None, None]


def test_created_at_form(spark):
    rows = [None, "2026-03-02T00:00:09+01:00", "2026-03-02T00:00:09.5Z", "2026-03-02T00:00:09Z",
            "Mon Mar 02 12:30:00 +0000 2026", "Xyz Mar 02 12:30:00 +0000 2026", "Mon Mar 32 12:30:00 +0000 2026",
            "", " 2026-03-02T00:00:09Z", "2026-13-02T00:00:09Z"]
    assert values(spark, time.created_at_form("v"), rows) == [
        "null", "offset", "fraction", "utc", "legacy", "invalid", "invalid", "invalid", "invalid", "invalid"]


def test_batch_end_is_strictly_after(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 1, 0, tzinfo=UTC),),
                                (dt.datetime(2026, 3, 2, 1, 59, 59, 999999, tzinfo=UTC),)], "t timestamp")
    got = [r[0].replace(tzinfo=UTC) for r in df.select(time.interval_end("t", 3600)).collect()]
    assert got == [dt.datetime(2026, 3, 2, 2, tzinfo=UTC)] * 2


def test_hashtag_texts(spark):
    schema = "e struct<hashtags: array<struct<text: string, indices: array<int>>>>"
    df = spark.createDataFrame([({"hashtags": [{"text": "A", "indices": None}, {"text": None, "indices": None}]},),
                                ({"hashtags": None},), (None,)], schema)
    assert [r[0] for r in df.select(tags.hashtag_texts("e")).collect()] == [["A", None], [], []]


def test_labels_on_a_skipped_local_hour(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = values(spark, time.hour_label(time.parse_created_at("v")), ["2026-03-08T02:30:00Z"])
        iso = values(spark, time.format_created_at("v"), ["2026-03-08T02:30:00.5Z"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2026-03-08 02"]
    assert iso == ["2026-03-08T02:30:00.500Z"]


def test_keyword_predicate_ignores_case(spark):
    from tagjoy.operators.filters import keyword_predicate
    rows = ["Hello #Tag", "HELLO", "no match", None, "smile :) here", "İstanbul #x"]
    got = values(spark, keyword_predicate(F.col("v"), ["hello", "#", ":)"]), rows)
    assert got == [True, True, False, None, True, True]
    assert values(spark, keyword_predicate(F.col("v"), ["İSTANBUL"]), rows) == [False, False, False, None, False, True]
