import random

from tagjoy.llm.languages import identify_languages, learn_profiles
from tests.llm.corpus import ODD_TEXTS, frame

# Made-up words with the letter habits of two invented languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "nu"], "bb": ["str", "eng", "sch", "ück", "ort"]}


def sentences(lang, count, rng):
    word = lambda: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3)))
    return [" ".join(word() for _ in range(rng.randint(3, 30))) for _ in range(count)]


def test_held_out_texts(spark):
    rng = random.Random(2)
    known = [(t, lang) for lang in SYLLABLES for t in sentences(lang, 30, rng)]
    known += [(None, "aa"), ("text without a language", None), ("", "aa")]
    profiles = learn_profiles(spark.createDataFrame(known, "text string, lang string"))
    assert profiles.languages == ["aa", "bb"]
    texts = [t.upper() if i % 2 else t for lang in SYLLABLES for i, t in enumerate(sentences(lang, 50, rng))]
    rows = sorted(identify_languages(frame(spark, texts), profiles).collect())
    assert [r.lang_pred for r in rows] == ["aa"] * 50 + ["bb"] * 50
    assert all(0.3 < r.score <= 1 for r in rows)


def test_texts_without_letters_and_empty_tables(spark):
    profiles = learn_profiles(spark.createDataFrame([("kalo", "aa")], "text string, lang string"))
    texts = ODD_TEXTS + ["123 !?", "😀"]
    rows = sorted(identify_languages(frame(spark, texts), profiles).collect())
    letters = [any(c.isalpha() for c in t or "") for t in texts]
    assert [r.lang_pred for r in rows] == ["aa" if x else "und" for x in letters]
    assert all(0 <= r.score <= 1 and (x or r.score == 0) for r, x in zip(rows, letters))
    assert identify_languages(frame(spark, []), profiles).collect() == []
    none = learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert [r.lang_pred for r in identify_languages(frame(spark, ["abc", None]), none).collect()] == ["und"] * 2
