"""Circulant MinHash against a comparison of all pairs."""

import random

import numpy as np

from tests.llm.test_similarity_join import altered, brute
from ticketlake.llm import minhash


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    """Texts made up for the test: altered copies of a few texts, short and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Überall", "ÉTÉ", "x y"]
    texts = []
    for _ in range(8):
        base = [rng.choice(vocabulary) for _ in range(rng.choice((9, 20, 60, 150, 400)))]
        texts += [altered(rng, base, rng.choice((0, 0, 1, 1, 2, 3, 6, 9))) for _ in range(25)]
    texts += [None, "", "  \n", "one", "ONE", "one two", "One  Two", "a b c d e", "a b c d", "x " * 5000, "x " * 4000]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    want = brute(rows, size=4, percent=80)
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == want
    monkeypatch.setattr(minhash, "HOT_BAND", 5)
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == want


def test_coordinates_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    for same in (50, 200, 900):
        both, a, b = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (same, 100, 100))
        x, y = (minhash.signature(np.concatenate((both, own))) for own in (a, b))
        assert abs((x == y).mean() - same / (same + 200)) < 0.12


def test_empty_table_null_ids_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, n long, band string, doc int")
    assert minhash.near_duplicates(empty).collect() == []
    rows = [(i, "a b c d e", 5, "t", 1) for i in (1, None, 2, 2)] + [(3, None, 5, "t", 1)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, empty.schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 2, 1), (2, 2, 1), (2, 2, 1), (None, 2, None), (3, 0, 3)], key=str)
