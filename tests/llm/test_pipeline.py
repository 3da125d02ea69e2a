import os
import random

import corpus_pipeline
from tagjoy.llm.pieces import decode_texts, read_model

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(6)
    # Made-up prose, a benchmark item and an address.
    prose = lambda: " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(3, 8))) for _ in range(60))
    clean, leak = [prose() for _ in range(6)], prose()
    texts = [*clean, clean[0], clean[1] + ".", "123 456", None, clean[2][:100] + leak + clean[3][:50], clean[4][50:] + " a@b.cc"]
    rows = [(i, t, "xx", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    result = {r.doc_id: r.text for r in decode_texts(corpus_pipeline.run(spark, scratch), read_model()).collect()}
    assert result == {**dict(enumerate(clean)), 11: clean[4][50:] + " [EMAIL]"}


def test_rows_that_repeat_an_id_lose_no_text_of_their_own(spark, scratch):
    # Made-up texts: id 2 has a text of its own and a copy of document 1's, id 3 only a copy.
    one, two = "the quick brown fox jumps over a lazy dog today", "entirely other words stand in this second short text"
    rows = [(1, one), (2, two), (2, one), (3, two), (3, one), (4, "12 34"), (4, two + " indeed it does"), (None, one), (None, "56")]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, scratch)
    assert {r.doc_id for r in kept.collect()} == {1, 2, 4, None}
    assert (2, two) in {(r.doc_id, r.text) for r in kept.collect()}
    assert corpus_pipeline.known_language(spark, docs, scratch).count() == len(rows)


def test_documents_without_any_language_label_stay(spark, scratch):
    # Made-up texts.
    texts = ["the quick brown fox", "日本語", "12 34", "", None]
    docs = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in enumerate(texts)], COLUMNS)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, scratch).collect()} == {0, 1}


def test_stages_accept_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], COLUMNS)
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
