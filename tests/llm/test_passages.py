import re

import pytest

from tagjoy.llm.passages import remove_repeated_passages
from tests.llm.corpus import frame, shared_passages


def expected(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for doc, own in enumerate(words):
        for i in range(len(own) - window + 1):
            first.setdefault(tuple(own[i:i + window]), doc)
    rows = []
    for doc, own in enumerate(words):
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < doc:
                gone.update(range(i, i + window))
        rows.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return rows


@pytest.mark.parametrize("window,chunk_bytes", [(13, 2 << 20), (13, 700), (7, 2000), (20, 5000)])
def test_same_as_comparing_every_window(spark, window, chunk_bytes):
    texts = shared_passages()
    kept = remove_repeated_passages(frame(spark, texts), window, chunk_bytes=chunk_bytes)
    rows = sorted(tuple(r) for r in kept.collect())
    assert rows == expected(texts, window)
    assert sum(r[2] for r in rows) > 500


def test_empty_table_and_missing_ids(spark):
    docs = frame(spark, [])
    assert remove_repeated_passages(docs).collect() == []
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (5, text), (None, text), (7, text), (7, text)], "doc_id long, text string")
    rows = remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 20), (0, 20), (5, 0), (7, 20), (7, 20)]


def test_too_short_window_is_refused(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(frame(spark, []), 6)
