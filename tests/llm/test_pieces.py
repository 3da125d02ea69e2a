import io
import random

import pytest
import sentencepiece

from tagjoy.llm.pieces import Pieces, decode_texts, encode_texts, read_model
from tests.llm.corpus import frame, shared_passages


@pytest.fixture(scope="module")
def model():
    return read_model()


def test_round_trip_and_the_models_own_decoder(spark, model):
    texts = shared_passages() + ["  two  blanks ", " ", "日本" * 3000, "ab" * 2000 + "ö" * 500, "😀👍🏽\ufffe", "x\u0000y"]
    rows = sorted(decode_texts(encode_texts(frame(spark, texts), model), model).collect())
    assert [r.text for r in rows] == [t or "" for t in texts]
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert all(own.decode(r.ids) == r.text for r in rows)
    assert decode_texts(encode_texts(frame(spark, []), model), model).collect() == []
    nothing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert decode_texts(nothing, model).first().text == ""


def test_ids_are_the_models_own(model):
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t or "" for t in shared_passages()] + [
        "der den das und the of and in", "  two  blanks ", " ", "a \n\n b\tc", "日本 " * 30 + "ö" * 500, "ation" * 2000, "😀👍🏽 x\u0000y"]
    ids, offsets = Pieces(model).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [own.encode(t) for t in texts]


def test_unigram_ids_are_the_models_own():
    # Made-up words to learn a small model from.
    rng, file = random.Random(2), io.BytesIO()
    texts = [" ".join("".join(rng.choice(["ka", "to", "mi", "ren", "s"]) for _ in range(rng.randint(1, 5))) for _ in range(20)) for _ in range(300)]
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(texts), model_writer=file, model_type="unigram", vocab_size=60, minloglevel=2)
    own = sentencepiece.SentencePieceProcessor(model_proto=file.getvalue())
    ids, offsets = Pieces(file.getvalue(), merges=False).encode(texts)
    found = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    total = lambda pieces: sum(map(own.get_score, pieces))
    assert [total(x) for x in found] == pytest.approx([total(own.encode(t)) for t in texts])


def test_parts_join_to_the_heaviest_path(model):
    pieces, rng = Pieces(model, merges=False), random.Random(5)
    weight = {}

    def walk(tree, name):
        for char, (i, gain, follow) in tree.items():
            if i >= 0:
                weight[name + char] = (i, gain)
            walk(follow, name + char)

    walk(pieces.tree, "")
    gains = dict(weight.values())
    for _ in range(30):
        run = "".join(rng.choice(["the", "ing", "er", "x", "ß", "ation", "tion", "q"]) for _ in range(300))
        best = [0.0] + [-1e18] * len(run)
        for end in range(1, len(run) + 1):
            best[end] = max(best[start] + weight[run[start:end]][1]
                            for start in range(max(0, end - pieces.longest), end) if run[start:end] in weight)
        parts = list(pieces.search(run))
        assert len(parts) > 5
        assert sum(gains[i] for part in parts for i in part) == pytest.approx(best[-1])


def test_the_search_keeps_a_short_window(model):
    sizes = []

    class Watched(Pieces):
        @staticmethod
        def _agreed(weights, origin, first):
            sizes.append(len(weights))
            return Pieces._agreed(weights, origin, first)

    pieces = Watched(model, merges=False)
    assert sum(map(len, pieces.search("thexationq" * 2000))) > 0
    assert len(sizes) > 100 and max(sizes) <= 2 * pieces.step + pieces.longest + 1
