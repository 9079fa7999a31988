"""Toxicity of held-out texts.  Words, insults and phrases are made up for the test."""

import random

from ticketlake.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity


def sample(rng, insults, n):
    out = []
    for i in range(n):
        words = [f"w{chr(97 + int(rng.expovariate(0.2)) % 26)}{rng.choice('xyz')}" for _ in range(rng.choice((5, 80, 900)))]
        toxic = rng.random() < 0.3
        for _ in range(rng.randint(1, 3) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(insults)(rng))
        if not toxic and rng.random() < 0.06:
            words.insert(rng.randrange(len(words)), "glorp cake")
        out.append((i, " ".join(words), int(toxic)))
    return out


def test_held_out_accuracy(spark):
    rng = random.Random(9)
    insults = [lambda r: "glorp", lambda r: "snerk", lambda r: "vequ" + r.choice(("ta", "le", "mi", "zz")) + r.choice("abcdefgh")]
    schema = "doc_id long, text string, toxic int"
    lexicon = learn_lexicon(spark.createDataFrame(sample(rng, insults, 1500) + [(0, None, 0), (0, "x", None)], schema).repartition(4))
    assert len(lexicon.terms) < 8 and " vequ" in lexicon.terms
    assert " glorp cake " in lexicon.exceptions
    tests = sample(rng, insults, 600)
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(tests, schema), lexicon, ["doc_id"]).collect()}
    assert sum((got[i] >= 0.5) == bool(toxic) for i, _, toxic in tests) >= 0.97 * len(tests)


def test_folding_exceptions_and_empty(spark):
    lexicon = Lexicon({" glorp ": 4.0, " vequ": 4.0}, 1.0, ["glorp cake"])
    texts = ["you GL0RP!", "glоrp", "glorp cake", "glorp cake, glorp", "vequmi", "xvequ", "", None]
    assert fold("A-b_c") == " a b c "
    df = spark.createDataFrame(list(enumerate(texts)), "score int, text string")
    got = score_toxicity(df.withColumnRenamed("score", "id"), lexicon, ["id"]).orderBy("id").collect()
    assert [r.score >= 0.5 for r in got] == [True, True, False, True, True, False, False, False]
    assert score_toxicity(df.limit(0), Lexicon({}), ["text"]).collect() == []
    assert learn_lexicon(spark.createDataFrame([], "text string, toxic int")).terms == {}
