import os

import pytest
import tiktoken

from tagjoy.llm.tokencounts import LONG, SPLIT, Encoder, count_tokens, read_ranks
from tests.llm.corpus import frame, shared_passages


def expected(encoding, text, rule):
    """Sections as lists of bytes' positions, each token put where its bytes say."""
    lines = [x + "\n" for x in (text or "").split("\n")]
    lines[-1] = lines[-1][:-1]
    lines = [x for x in lines if x]
    place = [i for i, line in enumerate(lines) for _ in line.encode()]
    counts, at = [0] * len(lines), 0
    for token in encoding.encode_ordinary(text or ""):
        size = len(encoding.decode_single_token_bytes(token))
        own = place[at:at + size]
        at += size
        counts[{"first": own[0], "last": own[-1], "most": max(sorted(set(own)), key=own.count)}[rule]] += 1
    ends = [sum(map(len, lines[:i + 1])) for i in range(len(lines))]
    return [(end - len(line), end, count) for line, end, count in zip(lines, ends, counts)]


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_same_as_placing_every_token(spark, rule):
    ranks = read_ranks()
    encoding = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = shared_passages(count=30) + ["\n\n\n  a\n\n b", "\n", "é\n\n\n\nü", "a\n" * 50, "\n" * 40]
    rows = sorted(count_tokens(frame(spark, texts), ranks, rule).collect())
    assert [[tuple(s) for s in r.sections] for r in rows] == [expected(encoding, t, rule) for t in texts]
    assert all(r.n_tokens == sum(s.n_tokens for s in r.sections) for r in rows)


def test_long_white_space():
    encoder = Encoder(read_ranks())
    for space in (" " * LONG, "\n" * (LONG + 1), " \n\u3000" * LONG):
        for text in (space, f"a{space}", f"{space}b", f"a {space}b  c{space}. {space}\x1c", f"a{space}\n1"):
            assert encoder.encode(text) == encoder.usual.encode_ordinary(text)
    tokens = encoder.encode("a" + " " * 1_500_000 + "b")
    assert encoder.usual.decode(tokens) == "a" + " " * 1_500_000 + "b"


def test_empty_table_and_unknown_rule(spark):
    assert count_tokens(frame(spark, []), read_ranks()).collect() == []
    with pytest.raises(ValueError):
        count_tokens(frame(spark, []), {}, "middle")
    assert read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
