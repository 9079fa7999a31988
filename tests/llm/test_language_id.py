"""Languages of single and mixed texts, with held-out accuracy."""

import random

from ticketlake.llm.language_id import identify_languages, learn_languages

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "er"], "cc": ["ção", "lh", "ou", "ei"]}


def text(rng, lang, words=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_held_out_and_mixed_texts(spark):
    """Languages made up for the test from a few syllables each."""
    rng = random.Random(1)
    train = [(lang, text(rng, lang)) for lang in SYLLABLES for _ in range(40)] + [(None, "zz zz"), ("aa", None)]
    model = learn_languages(spark.createDataFrame(train, "lang string, text string"))
    assert model[0] == ["aa", "bb", "cc"]
    tests = [(lang, text(rng, lang, n)) for lang in SYLLABLES for n in (4, 8, 50, 3000)]
    tests += [("aa+bb", text(rng, "aa", 70) + " " + text(rng, "bb", 30)), ("bb+cc", text(rng, "cc", 50) + "\n" + text(rng, "bb", 52))]
    tests += [("und", None), ("und", ""), ("und", "12 ... ²³ !?"), ("und", "—…")]
    got = identify_languages(spark.createDataFrame(tests, "want string, text string"), model).collect()
    for r in got:
        if "+" in r.want:
            assert set(r.languages) == set(r.want.split("+"))
            assert r.lang_pred == ("aa" if "aa" in r.want else "bb") and 0.45 < r.score < 0.8
        else:
            assert r.lang_pred == r.want, r
            assert r.score == 0 if r.want == "und" else r.score > 0.9


def test_text_of_four_languages(spark, monkeypatch):
    monkeypatch.setitem(SYLLABLES, "dd", ["xu", "vy", "zow", "qe"])
    rng = random.Random(3)
    model = learn_languages(spark.createDataFrame([(x, text(rng, x)) for x in SYLLABLES for _ in range(40)], "lang string, text string"))
    mixed = " ".join(text(rng, lang, 100) for lang in SYLLABLES)
    got = identify_languages(spark.createDataFrame([(mixed,), (text(rng, "dd"),)], "text string"), model).collect()
    assert [set(r.languages) for r in got] == [set(SYLLABLES), {"dd"}]
    assert 0.2 < got[0].score < 0.3


def test_nothing_learned_and_clashing_columns(spark):
    docs = spark.createDataFrame([("x y", 3.5, "aa")], "text string, score double, lang string")
    got = identify_languages(docs, learn_languages(docs.limit(0))).collect()
    assert [(r.text, r.lang, r.lang_pred, r.score) for r in got] == [("x y", "aa", "und", 0.0)]
    assert identify_languages(docs.limit(0), learn_languages(docs)).collect() == []
