"""Small corpora, made up for the tests."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    # Columns whose names operators also use inside.
    T.StructField("chunk", T.StringType()), T.StructField("fingerprint", T.StringType()),
])

ODD_TEXTS = [None, "", " \n\t ", "one", "Ünï çödé   日本語 テスト", "a b c", "x" * 5000, "a " * 3000, "\x00 \x01 \x7f"]


def frame(spark, texts, first=0):
    rows = [(first + i, t, "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def shared_passages(seed=1, count=120, vocabulary=400):
    """Texts that copy stretches of each other, some exactly and some with a word changed."""
    rng = random.Random(seed)
    words = [f"w{i}" if i % 7 else f"Wörd{i}," for i in range(vocabulary)]
    texts = []
    for _ in range(count):
        text = [rng.choice(words) for _ in range(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 3)) if texts else ():
            other = rng.choice(texts).split()
            start = rng.randint(0, max(0, len(other) - 5))
            at = rng.randint(0, len(text))
            text[at:at] = other[start:start + rng.randint(5, 40)]
        if texts and rng.random() < 0.2:
            text = rng.choice(texts).split()
            if text and rng.random() < 0.5:
                text[rng.randrange(len(text))] = "changed"
        texts.append(rng.choice([" ", "  ", "\n"]).join(text))
    return texts + ODD_TEXTS + ODD_TEXTS
