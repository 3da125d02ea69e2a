import random

import numpy as np
import pyarrow as pa

from tagjoy.llm import fingerprints
from tagjoy.llm.fingerprints import LEVELS, NEVER, WINDOW, _filters, _levels, add_fingerprints, learn_ranks, likeness
from tests.llm.corpus import ODD_TEXTS, frame


def prose(rng, words):
    return " ".join("".join(rng.choice("aeiourstlnmd") for _ in range(rng.randint(1, 9))) for _ in range(words))


def test_sliding_entropy():
    data = np.frombuffer((prose(random.Random(1), 90) + "a" * 90 + "ö" * 40).encode(), np.uint8)
    levels = _levels(data, np.array([0, 200, 230, len(data)]))
    for start in range(len(data)):
        end = next(x for x in (200, 230, len(data)) if start < x)
        if start + WINDOW > end:
            assert levels[start] == -1
        else:
            share = np.unique(data[start:start + WINDOW], return_counts=True)[1] / WINDOW
            assert abs(levels[start] - LEVELS * -(share * np.log(share)).sum() / np.log(WINDOW)) <= 1.001


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(8)
    one, other, long = prose(rng, 900), prose(rng, 900), prose(rng, 9000)
    texts = [one, one, one[:3000] + other[3000:], other, "short", "short", "shorter", long, long[:-200], *ODD_TEXTS]
    docs = frame(spark, texts).drop("fingerprint")
    marked = add_fingerprints(docs, learn_ranks(docs), {"fingerprint": "text"})
    assert marked.columns == ["doc_id", "chunk", "fingerprint"]
    prints = [r.fingerprint for r in sorted(marked.collect())]
    assert prints[0] == prints[1] != "" and prints[4] == prints[5] != prints[6]
    assert likeness(prints[0], prints[1]) == likeness(prints[4], prints[5]) == likeness(None, "") == 1
    assert 0.3 < likeness(prints[0], prints[2]) < 0.9
    assert likeness(prints[7], prints[8]) > 0.9
    assert likeness(prints[0], prints[3]) < 0.15 and likeness(prints[0], "") == 0
    again = add_fingerprints(docs, learn_ranks(docs), {"a": "text", "chunk": "text"}, keep_texts=True, likenesses={"x": ("a", "chunk")})
    assert again.columns == ["doc_id", "text", "a", "chunk", "x"]
    assert [r.x for r in again.select("x").distinct().collect()] == [1.0]


def test_a_text_has_one_fingerprint_wherever_it_stands():
    rng = random.Random(3)
    texts = [prose(rng, rng.choice([1, 20, 60, 300])) for _ in range(40)]
    ranks = np.arange(LEVELS + 1)
    together = _filters(ranks, pa.array(texts))
    assert together == [_filters(ranks, pa.array([t]))[0] for t in texts]


def test_a_text_longer_than_a_strip_has_the_same_windows(monkeypatch):
    rng = random.Random(5)
    texts = pa.array([prose(rng, 30), prose(rng, 900), None, "-" * 500, prose(rng, 400)])
    ranks = np.arange(LEVELS + 1)
    whole = _filters(ranks, texts)
    monkeypatch.setattr(fingerprints, "STRIP", 700)
    assert _filters(ranks, texts) == whole


def test_different_texts_of_few_bytes_are_not_alike():
    one, same, other = _filters(np.arange(LEVELS + 1) + (np.arange(LEVELS + 1) < 150) * NEVER, pa.array(["-" * 900, "-" * 900, "=" * 900]))
    assert likeness(one, same) == 1 and likeness(one, other) < 0.5


def test_empty_table(spark):
    docs = frame(spark, []).drop("fingerprint")
    assert add_fingerprints(docs, learn_ranks(docs), {"fingerprint": "text"}).collect() == []
