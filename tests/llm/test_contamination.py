import random
import re

import pytest

from tagjoy.llm.contamination import build_index, search
from tagjoy.session import new_run_dir
from tests.llm.corpus import frame, shared_passages


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(texts, items, window):
    windows = {}
    for name, text in items:
        own = words(text)
        for i in range(max(1, len(own) - window + 1)) if own else ():
            windows.setdefault(tuple(own[i:i + window]), set()).add(str(name))
    rows = []
    for doc, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if names := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        rows.append((doc, len(own), sorted(hit), sorted(found)))
    return rows


@pytest.mark.parametrize("part_bytes,block_bytes", [(4 << 20, 8 << 20), (3000, 1500)])
def test_same_as_looking_at_every_position(spark, part_bytes, block_bytes):
    texts, rng = shared_passages(), random.Random(3)
    items = [(i, " ".join(t.split()[:rng.choice([3, 12, 30])]).upper()) for i, t in enumerate(texts[:100:9])]
    items += [(100, None), (101, ""), (102, "w1"), (103, "a a a"), (103, "a a a"), (104, "no such words here at all")]
    index = build_index(frame(spark, texts), new_run_dir(spark, "test-index"), part_bytes=part_bytes)
    passages = spark.createDataFrame(items, "item_id long, text string")
    rows = sorted(search(index, passages, block_bytes=block_bytes).collect())
    assert [(r.doc_id, r.n_words, sorted(r.hits), sorted(r["items"])) for r in rows] == expected(texts, items, 10)
    assert all(set(r["items"]) <= set(r.near_items) for r in rows)


def test_words_close_together_are_a_near_match(spark):
    text = "first second third fourth fifth"
    docs = ["fifth x fourth third x second first", "first second " + "far " * 9 + "third fourth fifth", text]
    index = build_index(frame(spark, docs), new_run_dir(spark, "test-index"))
    passages = spark.createDataFrame([("a", text)], "item_id string, text string")
    rows = sorted(search(index, passages, window=5, slack=6).collect())
    assert [(r["items"], r.near_items) for r in rows] == [([], ["a"]), ([], []), (["a"], ["a"])]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    index = build_index(frame(spark, []), new_run_dir(spark, "test-index"))
    assert search(index, none).collect() == []
    index = build_index(frame(spark, ["a", None]), new_run_dir(spark, "test-index"))
    assert [(r.n_words, r.hits) for r in sorted(search(index, none).collect())] == [(1, []), (0, [])]
