import random
import re

import pytest
import xxhash

from tagjoy.llm.components import connected_components
from tagjoy.llm.simhash import links, near_duplicate_groups
from tests.llm.corpus import frame, shared_passages


def fingerprint(text, shingle):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + shingle]).encode(), 42)
              for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits):
    """Smallest position reachable over pairs at most max_bits apart."""
    root = list(range(len(prints)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits:
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return [top(i) for i in range(len(prints))]


@pytest.mark.parametrize("shingle,max_bits", [(4, 4), (1, 9)])
def test_same_as_comparing_all_pairs(spark, shingle, max_bits):
    texts = shared_passages()
    rows = sorted(near_duplicate_groups(frame(spark, texts), shingle, max_bits).collect())
    prints = [fingerprint(t, shingle) for t in texts]
    assert [r.fingerprint % 2**64 for r in rows] == prints
    assert [r.component_id for r in rows] == groups(prints, max_bits)


@pytest.mark.parametrize("max_bits", [1, 2, 4, 7])
def test_links_connect_dense_and_sparse_fingerprints(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, 2**64 - 1}
    for _ in range(40):
        center = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 40])):
            center ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, max_bits + 1)))
            prints.add(center)
    prints = sorted(prints, key=lambda p: p - (p >> 63 << 64))
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    found = links(table, max_bits)
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= max_bits for r in found.collect())
    roots = {r.node: r.root for r in connected_components(found).collect()}
    signed = [p - (p >> 63 << 64) for p in prints]
    assert [roots.get(p, p) for p in signed] == [signed[i] for i in groups(prints, max_bits)]


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_groups(frame(spark, [])).collect() == []
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (9, "a b"), (9, "a b"), (None, "c d")], "doc_id long, text string")
    rows = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4), (9, 4), (9, 4)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (200, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 260)}}
