"""Which arrival batches a watermarked stream must take on their own, on posts made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tagjoy.plans import watermark

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_one_batch_for_each_hour_that_closes(spark):
    minutes = lambda m: START + dt.timedelta(minutes=m)
    # One post in time every ten minutes, and from the third hour on one of the first hour with each.
    posts = [(minutes(m), minutes(m)) for m in range(0, 360, 10)] + [(minutes(m), minutes(5)) for m in range(180, 360, 10)]
    # These are of the third hour, which closes later.
    posts += [(minutes(m), minutes(125)) for m in (310, 320)]
    rows = spark.createDataFrame(posts, "arrival_ts timestamp, created_ts timestamp").withColumn("hour_ts", F.date_trunc("hour", "created_ts"))
    slot = lambda m: int(minutes(m).timestamp()) // watermark.BATCH_SECONDS
    assert watermark.with_watermark(rows).where("straggler").select("batch").distinct().count() == 18
    assert watermark.deciding_batches(rows) == [slot(180), slot(310)]
    assert watermark.deciding_batches(rows.limit(0)) == []
