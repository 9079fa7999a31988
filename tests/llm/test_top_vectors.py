"""Top inner products against all products."""

import random

from pyspark.sql import functions as F

from ticketlake.llm import top_vectors
from ticketlake.llm.top_vectors import quantised, top_inner_products


def test_matches_all_products(spark, monkeypatch):
    """Vectors made up for the test: many ties, repeats and all-zero ones."""
    monkeypatch.setattr(top_vectors, "BLOCK_ROWS", 50)
    monkeypatch.setattr(top_vectors, "QUERY_ROWS", 9)
    rng = random.Random(2)
    rows = [(i, [rng.choice((-2, -1, 0, 0, 1, 3)) * rng.choice((1, 1, 40)) for _ in range(4)]) for i in range(300)]
    rows += [(1000 + i, [3, 3, 3, 3]) for i in range(80)] + [(2000, [0, 0, 0, 0]), (2050, [1, 2])]
    df = spark.createDataFrame(rows + [(3000, None), (None, [1, 1, 1, 1])], "vec_id long, vector array<long>")
    got = top_inner_products(df, df.where("vec_id % 50 = 0")).collect()
    want = set()
    for q, x in rows:
        if q % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q and len(x) == len(y))
            want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:5])}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_quantised_and_empty(spark):
    df = spark.createDataFrame([(1, [0.5, -0.001]), (2, [float("nan")]), (3, [None]), (4, [float("inf")]), (5, None), (6, [])],
                               "vec_id long, embedding array<float>")
    df = df.withColumn("vector", quantised(F.col("embedding")))
    assert [r.vector for r in df.orderBy("vec_id").collect()] == [[128, -1], None, None, None, None, []]
    assert top_inner_products(df, df).collect() == []
    assert top_inner_products(df.limit(0), df.limit(0)).collect() == []
