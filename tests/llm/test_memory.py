"""Tasks on texts need little memory beside their input, however much text a batch holds."""

import random
import tracemalloc
from functools import partial
from inspect import signature

import pyarrow as pa
import pytest

from tagjoy.llm import contamination, languages, simhash

PART = signature(contamination.build_index).parameters["part_bytes"].default


@pytest.mark.parametrize("task", [languages._profiles, partial(contamination._index, PART), partial(simhash._fingerprints, 4)])
def test_working_memory(task):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(5000)]
    texts = [" ".join(rng.choices(words, k=600)) for _ in range(1500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "lang": ["xx"] * len(texts), "text": texts})
    for _ in task(iter([batch.slice(0, 1)])):
        pass
    tracemalloc.start()
    for _ in task(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 << 20
