"""Every operator on tables that hold no text at all, each in a Python process that has seen none before."""

import subprocess
import sys

import pytest

from tagjoy.llm import contamination, fingerprints, languages, passages, pieces, quality, simhash
from tagjoy.session import new_run_dir
from tests.llm.corpus import frame

RUNS = {
    "passages": lambda docs: passages.remove_repeated_passages(docs, window=13),
    "fingerprints": lambda docs: fingerprints.add_fingerprints(docs, fingerprints.learn_ranks(docs), {"print": "text"}),
    "quality": lambda docs: quality.measure(docs),
    "contamination": lambda docs: contamination.search(
        contamination.build_index(docs, new_run_dir(docs.sparkSession, "index")),
        docs.selectExpr("string(doc_id) AS item_id", "text"), window=10),
    "pieces": lambda docs: pieces.encode_texts(docs, pieces.read_model()),
    "simhash": lambda docs: simhash.near_duplicate_groups(docs, shingle=4, max_bits=4),
    "languages": lambda docs: languages.identify_languages(
        docs, languages.learn_profiles(docs.selectExpr("text", "chunk AS lang"))),
}


@pytest.mark.parametrize("name", RUNS)
@pytest.mark.parametrize("texts", [[], [None, "", None]], ids=["no rows", "no text"])
def test_operator(spark, name, texts):
    assert len(RUNS[name](frame(spark, texts)).collect()) == len(texts)


def test_hashes_in_a_fresh_process():
    code = ("import numpy as np, pyarrow as pa\nfrom tagjoy.llm import text as tx\n"
            "data, offsets = tx.utf8(pa.array([None, '']))\nwords = tx.find_words(data, offsets, tx.WHITE_SPACE)\n"
            "assert len(tx.hash_words(data, words)) == 0")
    subprocess.run([sys.executable, "-c", code], check=True)
