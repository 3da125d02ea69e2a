import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tagjoy.llm import collocations as co

SCHEMA = "doc_id long, lang string, text string, phrase string, key string, a string"


def corpus(seed=3, count=400):
    rng = random.Random(seed)
    words = ["the", "of", "in", "New", "york", "CITY", "ünd", "日本", "a", "x y", "b'c"] + [f"w{i}" for i in range(30)]
    texts = []
    for _ in range(count):
        parts = [rng.choice(["new york city", "New\tYork  city", "of the", "in the", rng.choice(words), rng.choice(words)]) for _ in range(rng.randint(0, 40))]
        texts.append("".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", ": "]) for p in parts))
    texts += [None, "", " . ", "the", "of the " * 3000]
    return [(i, rng.choice(["en", "de", None, "und"]), t, "clash", "clash", "clash") for i, t in enumerate(texts)]


def brute_force(rows, longest, least, top, inside):
    counts, totals = {}, Counter()
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        totals[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    result = []
    for lang, found in counts.items():
        some = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in some.items():
            if any(100 * b >= inside * a for q, b in some.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))):
                continue
            score, _, l, r = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def test_equals_counting_every_phrase(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for longest, least, top in ((3, 10, 60), (4, 5, 2000)):
        found = sorted(map(tuple, co.collocations(docs, longest, least, top).collect()))
        assert found == brute_force(rows, longest, least, top, 50)
    # So it is when tasks have other texts on each reading.
    shuffled = docs.withColumn("at", F.rand()).repartition(7, "at").drop("at")
    assert sorted(map(tuple, co.collocations(shuffled, longest, least, top).collect())) == found
    # Several tries, each for a part of the phrases, give the same.
    monkeypatch.setattr(co, "TRIE_KEYS", 300)
    assert sorted(map(tuple, co.collocations(docs, longest, least, top).collect())) == found


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame(corpus(count=0), SCHEMA)
    assert co.collocations(docs.limit(0)).collect() == []
    assert co.collocations(docs.where("coalesce(trim(text), '') IN ('', '.')")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 3 * 10**11 + 7
    rows = [("en", "a b", big), ("en", "a", big + 1), ("en", "b", big + 5)]
    monkeypatch.setattr(co, "count_phrases", lambda docs, *_: spark.createDataFrame(rows, "lang string, phrase string, count long"))
    row = co.collocations(spark.createDataFrame([(0, "en", "a b", "", "", "")], SCHEMA)).first()
    assert row.score == 10**6 * big**2 // ((big + 1) * (big + 5))


def test_trie_leads_to_every_phrase_and_to_no_other():
    rng = np.random.default_rng(6)
    words = np.unique(rng.integers(1, 2**63, 3000).astype(np.uint64))
    phrases = {tuple(words[rng.zipf(1.3, size) % len(words)]) for size in rng.integers(1, 4, 20000).tolist()}
    phrases = sorted(phrases, key=len)
    trie = co.Trie(np.concatenate([np.array(p, np.uint64) for p in phrases]), np.array([len(p) for p in phrases]),
                   np.arange(1, len(phrases) + 1, dtype=np.uint64))
    text = np.concatenate([np.array(p, np.uint64) for p in phrases])
    part = co.Slice(None, None, text, np.append(np.ones(len(text) - 1, bool), False), None, None)
    counts = np.zeros(len(trie.base), np.int64)
    trie.count(part, 3, counts)
    expected = Counter(tuple(text[i:i + n]) for n in (1, 2, 3) for i in range(len(text) - n + 1))
    found = {int(k): int(c) for k, c in zip(trie.keys, counts) if k}
    assert found == {i: expected[p] for i, p in enumerate(phrases, 1)}
