import random

import pytest

from tagjoy.llm import personal
from tagjoy.llm.personal import find_personal_data, learn_judge, redacted
from tests.llm.corpus import ODD_TEXTS, frame

# All addresses and numbers here are made up for the test.
CARD = "4111 1111 1111 1111"
CASES = [
    ("mail a.b@c.d_e@f.g x@y @z.w", ["email:5:12", "email:12:18"]),
    ("1.2.3.4.5.6.7.8 256.1.1.1 0255.0.00.1", ["ip:0:7", "ip:8:15", "ip:26:37"]),
    (f"é {CARD}, 4111-1111-1111-1112, {'4' * 25}", ["card:2:21"]),
    ("call +1 (632) 555-4827. or +12 3", ["phone:5:22"]),
    ("+4111 1111 1111 1111", ["card:1:20"]),
    ("+41111111111111111"[:16], ["phone:0:16"]),
    ("a" * 50_000 + "@" + "b." * 20_000, [f"email:0:{50_000 + 1 + 39_999}"]),
    ("1." * 30_000, [f"ip:{8 * i}:{8 * i + 7}" for i in range(7_500)]),
]


def listed(row, base=None):
    return [f"{s.kind}:{s.start}:{s.end}" for s in row.spans if base in (None, s.base)]


@pytest.fixture(scope="module")
def judge(spark):
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    lines = [f"word other {x} more words" for _ in range(150) for x in (
        f"{number(3)}@mail.example", f"10.{rng.randint(0, 255)}.3.7", f"+1 (555) {number(3)}-{number(4)}", CARD,
        f"{number(1)}.{number(1)}", f"v{number(3)}", f"in {rng.randint(1900, 2030)}", f"k{number(9)}x")]
    return learn_judge(frame(spark, lines))


def test_strict_spans(spark, judge):
    texts = [text for text, _ in CASES] + ODD_TEXTS
    rows = sorted(find_personal_data(frame(spark, texts), judge).collect())
    assert [listed(r, True) for r in rows] == [spans for _, spans in CASES] + [[]] * len(ODD_TEXTS)


def test_trees_add_what_only_misses_a_detail(spark, judge):
    texts = ["word other 4111 1111 1111 1112 more words", "word other 7.1 more words", "no numbers at all"]
    rows = sorted(find_personal_data(frame(spark, texts), judge).collect())
    assert [listed(r) for r in rows] == [["card:11:30"], [], []]
    assert not rows[0].spans[0].base


def test_trees_find_what_the_strict_rules_miss(spark, judge):
    missed = {"(555) 123-4567": "phone", "name.427 at mail.example": "email", "4111.1111.1111.1112": "card"}
    others = ["2024-01-02 12:30", "meet at noon.", "in 1999", "7.15", "k123456789x"]
    texts = [f"word other {x} more words" for x in [*missed, *others]]
    rows = sorted(find_personal_data(frame(spark, texts), judge).collect())
    assert [listed(r, False) for r in rows] == [[f"{kind}:11:{11 + len(x)}"] for x, kind in missed.items()] + [[]] * len(others)


def test_look_alikes_are_left_alone(spark, judge):
    others = ["978-3-16-148410-0", "Look at example.com", "12:30:45:10", "10.5 12.5 13.5", "0900-1200 1300-1700"]
    texts = [f"word other {x} more words" for x in others]
    assert [listed(r) for r in sorted(find_personal_data(frame(spark, texts), judge).collect())] == [[]] * len(others)


def test_redaction(spark, judge):
    texts = ["x a@b.cc, +1 555 555 5555!", "+4111 1111 1111 1111 a@b.cc", "nothing", None, "a@b.cc"]
    found = find_personal_data(frame(spark, texts), judge).withColumn("text", redacted("text"))
    assert [r.text for r in sorted(found.select("doc_id", "text").collect())] == [
        "x [EMAIL], [PHONE]!", "+[CARD] [EMAIL]", "nothing", None, "[EMAIL]"]


def test_repeated_rows_missing_ids_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a@b.cc")] * 3 + [(None, "a@b.cc"), (None, "x")], "doc_id long, text string")
    judge = learn_judge(docs)
    rows = find_personal_data(docs, judge).collect()
    assert sorted(len(r.spans) for r in rows) == [0, 1, 1, 1, 1]
    assert find_personal_data(docs.limit(0), learn_judge(docs.limit(0))).collect() == []


def test_every_example_teaches(spark, monkeypatch):
    taught = []

    class Trees(personal.GBTClassifier):
        def fit(self, rows):
            taught.append(rows.selectExpr("sum(weight)").first()[0])
            assert rows.count() <= self.getMaxBins() ** 2
            return super().fit(rows)

    monkeypatch.setattr(personal, "GBTClassifier", Trees)
    # Each number is proposed as an address, a card and a phone: 42,000 examples.  Each half sets the threshold for the other.
    assert learn_judge(frame(spark, ["word 7.1 " * 20] * 700 + ["mail a.b@c.example now"] * 20)).trees
    assert taught[0] + taught[1] == taught[2] and 42_000 < taught[2] < 42_500
