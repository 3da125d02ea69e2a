"""Mood of posts: which wording goes with a smile, learned from the posts that have one.

The smile itself must not decide, so colons, parentheses and white space are taken out
first.  What is left is read as overlapping runs of five characters, which also tell words
apart in languages without blanks, hashed into a fixed number of features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.functions.runs import hashed_runs
from tagjoy.session import new_run_dir
from tagjoy.sources import tables

DISREGARDED = r"[\s\p{Z}\x{85}:()]"
RUN = 5
FEATURES = 1 << 18


def first_texts(statuses: DataFrame) -> DataFrame:
    """``status_id, text, smiles`` of every status with a text: that of its first delivery, on a tie the least."""
    landed = statuses.where("status_id IS NOT NULL AND text IS NOT NULL")
    first = landed.groupBy("status_id").agg(F.min(F.struct("arrival_ts", "text")).alias("first"))
    return first.select("status_id", F.col("first.text").alias("text"), F.contains("first.text", F.lit(":)")).alias("smiles"))


def _worded(posts: DataFrame) -> DataFrame:
    """Add the runs of characters that count, after enough blanks that every word has one."""
    characters = F.concat(F.lit(" " * (RUN - 1)), F.regexp_replace("text", DISREGARDED, ""))
    return posts.withColumn("wording", hashed_runs(characters, RUN, FEATURES))


def learn_mood(posts: DataFrame) -> PipelineModel | None:
    """A model of how likely a wording is to smile, from ``text, smiles``; without any post there is none.

    The model can be saved with ``model.save(path)`` and loaded with ``PipelineModel.load(path)``.
    """
    if posts.isEmpty():
        return None
    rows = _worded(posts.select("text", F.col("smiles").cast("double").alias("label"))).select("label", "wording")
    regression = LogisticRegression(featuresCol="wording", maxIter=20, regParam=0.02, rawPredictionCol="margin",
                                    probabilityCol="chances", predictionCol="guess")
    return Pipeline(stages=[regression]).fit(rows)


def add_mood(posts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``mood``, the chance from 0 to 1 that a post with such a text smiles; without a model it is even."""
    if model is None:
        return posts.withColumn("mood", F.lit(0.5))
    scored = model.transform(_worded(posts)).withColumn("mood", vector_to_array("chances")[1])
    return scored.select(*posts.columns, "mood")


def post_mood(spark: SparkSession, folder: str) -> DataFrame:
    """The mood of every stored post; one in five is held out from learning, to judge the model by.

    The model is saved and loaded again, as for posts that arrive later.
    """
    posts = first_texts(tables.statuses(spark, folder)).checkpoint()
    posts = posts.withColumn("held_out", F.col("status_id") % 5 == 0)
    model = learn_mood(posts.where("NOT held_out"))
    if model is not None:
        path = f"{new_run_dir(spark, 'post_mood')}/model"
        model.save(path)
        model = PipelineModel.load(path)
    return add_mood(posts, model).select("status_id", "smiles", "held_out", "mood")
