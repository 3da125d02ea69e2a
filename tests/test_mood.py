"""The mood model on stored posts and on a few made up for the test."""

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import functions as F

from tagjoy.functions.runs import hashed_runs
from tagjoy.plans import mood

SCHEMA = "status_id long, text string, arrival_ts timestamp"


def better_pairs(rows):
    """Share of pairs of a smiling and an unsmiling post in which the smiling one has the higher mood."""
    happy, other = ([r.mood for r in rows if r.smiles == s] for s in (True, False))
    return sum((a > b) + (a == b) / 2 for a in happy for b in other) / (len(happy) * len(other))


def test_held_out_posts(spark, data_dir):
    rows = mood.post_mood(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len(rows) == len({r.status_id for r in rows}) and all(0 <= r.mood <= 1 for r in rows)
    assert all(r.held_out == (r.status_id % 5 == 0) for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert len(held_out) > 1000 and better_pairs(held_out) > 0.57


def test_wording_alone_decides_and_a_loaded_model_agrees(spark, scratch):
    texts = ["what a lovely day :)", "what a lovely day", "what alovely(\n\tday", "rain again", "rain  again ::", "", ":)", None, "ok"]
    posts = mood.first_texts(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)] + [(0, "later", None)], SCHEMA))
    model = mood.learn_mood(posts)
    found = {r.status_id: r for r in mood.add_mood(posts, model).collect()}
    assert found.keys() == {0, 1, 2, 3, 4, 5, 6, 8} and found[0].text == "later"
    assert found[1].mood == found[2].mood != found[3].mood == found[4].mood and found[5].mood == found[6].mood
    model.save(f"{scratch}/model")
    again = mood.add_mood(posts, PipelineModel.load(f"{scratch}/model"))
    assert {r.status_id: r.mood for r in again.collect()} == {i: r.mood for i, r in found.items()}
    assert mood.learn_mood(posts.limit(0)) is None
    assert mood.add_mood(posts, None).where(F.col("mood") != 0.5).isEmpty()


def test_runs_are_those_of_sparks_own_features(spark):
    texts = ["", "abc", "    ", "    what a day", "aaaaaaaaaaaa", "日本語とemoji \U0001F600\U0001F601é", "é" * 9, None, "x" * 600_000 + "yz"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").coalesce(1)
    rows = rows.withColumn("found", hashed_runs(F.col("text"), 5, 1 << 18))
    runs = NGram(n=5, inputCol="characters", outputCol="runs").transform(rows.withColumn("characters", F.split(F.coalesce("text", F.lit("")), "")))
    both = HashingTF(numFeatures=1 << 18, binary=True, inputCol="runs", outputCol="wanted").transform(runs).select("found", "wanted").collect()
    assert len(both) == len(texts) and all(r.found == r.wanted for r in both) and any(r.found.numNonzeros() > 9 for r in both)


def test_features_are_not_made_run_by_run(spark):
    """Objects for single runs take most of the time, so the saved model has no stage that makes them."""
    posts = spark.createDataFrame([("a good day", True), ("rain", False)], "text string, smiles boolean")
    assert [type(stage).__name__ for stage in mood.learn_mood(posts).stages] == ["LogisticRegressionModel"]
