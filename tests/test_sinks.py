"""Sinks write what they are given and read it back unchanged."""

import datetime as dt

from tagjoy.plans import outputs
from tagjoy.sinks import files

UTC = dt.timezone.utc


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    t = dt.datetime(2026, 3, 2, 1, 0, tzinfo=UTC)
    rows = [(t, t, "plain", 1), (t, t, "comma, inside", 2), (t, t, 'quote "q"', 3), (t, t, "  blanks  ", 4),
            (t, t, "line\nbreak", 5), (t, t, "", 6)]
    df = spark.createDataFrame(rows, "batch_end timestamp, hour_ts timestamp, hashtag string, count_smiles bigint")
    files.write_csv(df, f"{scratch}/csv", "overwrite")
    files.write_csv(df, f"{scratch}/csv", "overwrite")
    back = files.read_csv(spark, f"{scratch}/csv", outputs.HOURLY_CSV_SCHEMA).collect()
    assert sorted((r.hashtag, r.count_smiles) for r in back) == sorted((r[2], r[3]) for r in rows)
    assert {r.batch_end for r in back} == {"2026-03-02 01:00:00"}


def test_text_lines_per_batch_replace_only_their_batch(spark, scratch):
    t1, t2 = dt.datetime(2026, 3, 2, 1, tzinfo=UTC), dt.datetime(2026, 3, 2, 2, tzinfo=UTC)
    df = spark.createDataFrame([(t1, "a, b, 1"), (t2, "c, d, 2")], "batch_end timestamp, line string")
    folder = f"{scratch}/new/lines"
    outputs.write_batch_lines_by_end(df, folder)
    outputs.write_batch_lines_by_end(df.where("line = 'a, b, 1'"), folder)
    back = sorted((r.batch_end.replace(tzinfo=UTC), r.line) for r in outputs.read_batch_lines_by_end(spark, folder).collect())
    assert back == [(t1, "a, b, 1"), (t2, "c, d, 2")]


def test_empty_batch_writes_nothing(spark, scratch):
    import os
    df = spark.createDataFrame([], "line string")
    files.write_batch_lines(df, f"{scratch}/lines", 7)
    assert not os.path.exists(f"{scratch}/lines/batch=7")


def test_window_reports_are_written_best_first(spark, scratch):
    import glob
    import os
    t1, t2 = dt.datetime(2026, 3, 2, 1, tzinfo=UTC), dt.datetime(2026, 3, 2, 1, 10, tzinfo=UTC)
    rows = [(t2, 1, "2026-03-02 01, c, 2"), (t1, 2, "2026-03-02 00, b, 1"), (t1, 1, "2026-03-02 00, a, 3")]
    df = spark.createDataFrame(rows, "window_end timestamp, rank int, line string").repartition(3)
    folder = f"{scratch}/reports"
    files.write_window_reports(df, folder)
    reports = {os.path.basename(os.path.dirname(path)): open(path).read().splitlines() for path in glob.glob(f"{folder}/day=2026-03-02/*/part-*")}
    assert reports == {"window=010000": ["2026-03-02 01:00:00 | 2026-03-02 00, a, 3", "2026-03-02 01:00:00 | 2026-03-02 00, b, 1"],
                       "window=011000": ["2026-03-02 01:10:00 | 2026-03-02 01, c, 2"]}
    back = sorted((r.window_end.replace(tzinfo=UTC), r.line) for r in files.read_window_reports(spark, folder).collect())
    assert back == sorted((r[0], r[2]) for r in rows)
