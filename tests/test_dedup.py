"""De-duplication keeps first deliveries and merging adds no rows."""

import datetime as dt

from tagjoy import schemas
from tagjoy.operators import dedup

UTC = dt.timezone.utc


def test_merge_keeps_first_delivery_without_new_rows(spark):
    t = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    later = t + dt.timedelta(minutes=5)
    # Made-up deliveries: status 1 twice at the same instant, then redelivered; status 2 once.
    rows = [(1, None, "a", "en", None, None, "", None, t), (1, None, "a", "en", None, None, "", None, t),
            (1, None, "a", "en", None, None, "", None, later), (2, None, "b", "en", None, None, "", None, later)]
    statuses = spark.createDataFrame(rows, schemas.STATUS)
    first = dedup.first_deliveries(statuses)
    assert sorted((r.status_id, r.arrival_ts.replace(tzinfo=UTC)) for r in first.collect()) == [
        (1, t), (1, t), (2, later)]
    table = dedup.one_row_per_id(first)
    merged = dedup.merge_deliveries(table, statuses.where("arrival_ts > timestamp'2026-03-02 12:00:00'"))
    assert sorted((r.status_id, r.arrival_ts.replace(tzinfo=UTC)) for r in merged.collect()) == [(1, t), (2, later)]
    summary = {r.status_id: (r.deliveries, r.last_arrival.replace(tzinfo=UTC)) for r in
               dedup.delivery_summary(statuses).collect()}
    assert summary == {1: (3, later), 2: (1, later)}


def test_incremental_merge_equals_full_dedup(spark):
    # Made-up deliveries: redeliveries across the merge, one landed out of order, new ids.
    t0 = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    at = [t0 + dt.timedelta(minutes=m) for m in range(10)]
    rows = [(1, None, "a", "en", None, None, "", None, at[0]), (2, None, "b", "en", None, None, "", None, at[1]),
            (1, None, "a", "en", None, None, "", None, at[5]), (3, None, "c", "en", None, None, "", None, at[6]),
            (2, None, "b", "en", None, None, "", None, at[0]), (3, None, "c", "en", None, None, "", None, at[6])]
    df = spark.createDataFrame(rows, schemas.STATUS)
    first, rest = spark.createDataFrame(rows[:2], schemas.STATUS), spark.createDataFrame(rows[2:], schemas.STATUS)
    merged = dedup.merge_deliveries(dedup.one_row_per_id(first), rest)
    want = sorted((r.status_id, r.arrival_ts) for r in dedup.one_row_per_id(df).collect())
    assert sorted((r.status_id, r.arrival_ts) for r in merged.collect()) == want
    assert merged.count() == 3


def test_merge_into_table_appends_new_ids_only(spark, scratch):
    t0 = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    # Made-up deliveries: status 1 is redelivered later, status 2 is new.
    first = spark.createDataFrame([(1, None, "a", "en", None, None, "", None, t0)], schemas.STATUS)
    rest = spark.createDataFrame([(1, None, "a", "en", None, None, "", None, t0 + dt.timedelta(minutes=3)),
                                  (2, None, "b", "en", None, None, "", None, t0 + dt.timedelta(minutes=4))],
                                 schemas.STATUS)
    table = f"{scratch}/table"
    first.write.parquet(table)
    where = dedup.merge_into_table(spark.read.parquet(table), rest, table, f"{scratch}/v2")
    assert where == table
    assert sorted(r.status_id for r in spark.read.parquet(table).collect()) == [1, 2]
    late = spark.createDataFrame([(2, None, "b", "en", None, None, "", None, t0)], schemas.STATUS)
    where = dedup.merge_into_table(spark.read.parquet(table), late, table, f"{scratch}/v2")
    assert where == f"{scratch}/v2"
    got = sorted((r.status_id, r.arrival_ts.replace(tzinfo=UTC)) for r in spark.read.parquet(where).collect())
    assert got == [(1, t0), (2, t0)]
