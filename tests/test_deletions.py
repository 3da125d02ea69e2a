"""Delete notices before and after their posts, on lines made up for the test."""

import datetime as dt
import json
import random

from tagjoy import schemas
from tagjoy.streaming import deletions, sources

START = dt.datetime(2026, 3, 2, 20, tzinfo=dt.timezone.utc)


def standing(lines):
    """What a dictionary holds after all lines."""
    posts, gone = {}, set()
    for line_id, _, landed, value in sorted(lines, key=lambda r: (r[2], r[0])):
        try:
            message = json.loads(value)
        except ValueError:
            continue
        if "delete" in message:
            gone.add(message["delete"].get("status", {}).get("id"))
        elif isinstance(message.get("id"), int) and "limit" not in message:
            posts.setdefault(message["id"], (message["text"], landed.astimezone(dt.timezone.utc).replace(tzinfo=None)))
    return {i: row for i, row in posts.items() if i not in gone}


def test_notices_and_posts_in_any_order(spark, scratch):
    rng, lines = random.Random(5), []
    for i in range(600):
        post = rng.randrange(150)
        value = rng.choice([{"id": post, "text": f"é {i}"}] * 4 + [{"delete": {"status": {"id": post}}}, {"id": str(post), "text": "x"}, {"limit": {"track": 1}}])
        value = json.dumps(value) if rng.random() < 0.95 else rng.choice(["", '{"id": 7', json.dumps({"delete": {"status": {}}})])
        lines.append((i, "f", START + dt.timedelta(minutes=i), value))
    read = lambda: {r.post_id: (r.text, r.arrival_ts) for r in deletions.read_posts(spark, f"{scratch}/out").collect()}
    start = lambda: sources.run_to_completion(deletions.standing_posts_stream(
        sources.read_line_stream(spark, f"{scratch}/landing", 100), f"{scratch}/out", f"{scratch}/checkpoint"))
    for begin in range(0, 600, 150):  # Each run goes on from the checkpoint of the one before.
        spark.createDataFrame(lines[begin:begin + 150], schemas.STATUS_LINE).coalesce(2).write.mode("append").parquet(f"{scratch}/landing")
        start()
        assert read() == standing(lines[:begin + 150])
    start()
    expected = read()
    # A batch that is run again, as after a failure, changes nothing.
    last = max(r.batch for r in spark.read.parquet(f"{scratch}/out/versions").select("batch").distinct().collect())
    again = deletions.json_lines.classify_lines(spark.createDataFrame(lines[450:], schemas.STATUS_LINE))
    deletions.apply_lines(f"{scratch}/out")(again, last)
    assert read() == expected
