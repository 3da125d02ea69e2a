import random

import numpy as np

from tagjoy.llm.quality import learn_ranking, measure, quality_score
from tests.llm.corpus import ODD_TEXTS, frame


def texts(count, rng):
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9)))
    good = [" ".join(word() for _ in range(rng.randint(8, 200))) + "." for _ in range(count)]
    poor = [rng.choice([str.upper, lambda t: t.replace(" ", "### "), lambda t: (t.split()[0] + " ") * 60])(t) for t in good]
    return good, poor


def scores(spark, ranking, rows):
    measured = measure(frame(spark, rows)).select("doc_id", quality_score(ranking).alias("score"))
    return [r.score for r in sorted(measured.collect())]


def test_held_out_texts(spark):
    rng = random.Random(9)
    good, poor = texts(150, rng)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    ranking = learn_ranking(measure(frame(spark, good + poor)), labels)
    good, poor = texts(60, rng)
    found = scores(spark, ranking, good + poor + ODD_TEXTS)
    assert sum(s >= 0.3 for s in found[:60]) >= 57 and sum(s < 0.3 for s in found[60:120]) >= 57
    assert all(0 <= s <= 1 for s in found)


def test_the_level_covers_all_labelled_texts(spark):
    rng = random.Random(5)
    good, _ = texts(400, rng)
    labels = [(i, int(rng.random() < 0.6)) for i in range(400)]
    measured = measure(frame(spark, good)).checkpoint()
    ranking = learn_ranking(measured, spark.createDataFrame(labels, "doc_id long, quality int"), sample=60)
    below = sum(ranking.raw(np.array([r.features for r in measured.collect()])) < ranking.level)
    assert below == sum(label == 0 for _, label in labels)


def test_one_label_only_and_empty_tables(spark):
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")
    ranking = learn_ranking(measure(frame(spark, ["a b", "c"])), labels)
    assert min(scores(spark, ranking, ODD_TEXTS)) >= 0.3
    assert scores(spark, learn_ranking(measure(frame(spark, [])), labels.limit(0)), []) == []
