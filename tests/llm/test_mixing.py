import random
import re
from collections import Counter, defaultdict

from tagjoy.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, target string"


def reference_targets(sizes, weights, share, most):
    """Reshare what is above a limit, source by source, until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[n] for n in full)
        free = sum(weight[n] for n in names if n not in full)
        target = {n: most * sizes[n] if n in full else left * weight[n] / free for n in names}
        above = {n for n in names if target[n] > most * sizes[n]}
        if not above:
            return target
        full |= above


def corpus(seed=2, count=300):
    rng = random.Random(seed)
    sources = ["a", "b", "B", "é", "", None, "big", "big", "big", "big", "one"]
    rows = [(i, rng.choice(sources[:-1]), rng.choice([" ", "\n", " \t"]).join("w" * rng.randint(1, 5) for _ in range(rng.randint(0, 90))))
            for i in range(count)]
    return [*rows, (count, "one", "word"), (count + 1, "big", None), (count + 2, "none", " \n"), (count + 3, "big", "x " * 3000), (5, "a", "again")]


def test_words_taken_meet_the_targets(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    laid = mixing.lay_out(docs, weights=(5, 2, 1), share=1.5, most=2)
    mixed = mixing.mix(laid, block=16)
    result = mixing.words_taken(laid, mixed).collect()
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets, taken = reference_targets(sizes, (5, 2, 1), 1.5, 2), Counter()
    assert sorted((r.doc_id, r.size) for r in result) == sorted((i, len((t or "").split())) for i, _, t in rows)
    for r in result:
        assert abs(r.target - targets[r.source]) < 1e-6 and r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.5

    pieces = sorted(mixed.collect())
    assert all(p.end - p.first <= 16 for p in pieces)
    assert len({p.slot for p in pieces if p.source == "big"} & {p.slot for p in pieces if p.source != "big"}) == 0
    # Any stretch of the mix has about the shares of the whole.
    for start in range(0, len(pieces) - 400, 200):
        part = defaultdict(int)
        for p in pieces[start:start + 400]:
            part[p.source] += p.end - p.first
        assert abs(part["big"] / sum(part.values()) - targets["big"] / sum(targets.values())) < 0.1


def test_reruns_agree_and_odd_tables(spark):
    run = lambda docs: mixing.words_taken(laid := mixing.lay_out(docs, (5, 2, 1), 1.5, 2), mixing.mix(laid, 16))
    docs = spark.createDataFrame([(*r, None, None) for r in corpus(7, 80)], SCHEMA)
    assert sorted(run(docs).collect(), key=str) == sorted(run(docs.repartition(7)).collect(), key=str)
    assert run(docs.limit(0)).collect() == []
    silent = run(docs.withColumn("text", docs.size)).collect()
    assert len(silent) == docs.count() and all(r.taken == r.size == 0 for r in silent)
