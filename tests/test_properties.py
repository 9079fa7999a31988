"""Property tests: generated inputs, compared with the plain-Python rules."""

import json

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from ticketlake.functions import is_json_object, salvage_json, strict_json_valid, validate_category
from ticketlake.operators import reports
from tests import bruteforce
from tests.helpers import assert_same_rows, messages_df

json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6)
    | st.floats(allow_nan=False, allow_infinity=False, width=32) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=8,
)
# Fragments that turn valid JSON into near-misses.
noise = st.sampled_from(["", " ", "\n", "}", "{", "]", "[", ",", "x", "'", '"', "NaN", "```", "0", ":"])


@st.composite
def json_like(draw):
    text = json.dumps(draw(json_values), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    cut = draw(st.integers(0, len(text)))
    if draw(st.booleans()):
        text = text[:cut] + draw(noise) + text[cut:]
    return draw(noise) + text + draw(noise) if draw(st.booleans()) else text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(json_like(), min_size=1, max_size=40))
def test_strict_validity_and_salvage_agree_with_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.orderBy("i").select(strict_json_valid(F.col("t")), salvage_json(F.col("t")),
                                 is_json_object(F.col("t"))).collect()
    want = [(bruteforce.is_valid_json(t), bruteforce.salvage(t),
             bruteforce.is_valid_json(t) and isinstance(bruteforce.strict_loads(t), dict)) for t in texts]
    assert [tuple(r) for r in got] == want


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=12),
                          st.sampled_from(bruteforce.CATEGORIES).map(lambda c: f" \t{c}\n")), min_size=1, max_size=30))
def test_validated_label_is_always_a_category(spark, labels):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(labels)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(validate_category(F.col("t"))).collect()]
    assert all(g in bruteforce.CATEGORIES for g in got)
    assert got == [bruteforce.validate(t) for t in labels]


# Receipts made up for the test.
RECEIPTS = [
    '{"supermarket":"A","date":"2024-3-5","items":[{"name":"pan","total_price":"1.5","category":"Panadería"}],"total":1.5}',
    '{"supermarket":"A","date":"2024-03-06","items":[{"name":"sal","total_price":"2,99"},{"total_price":1}],"total":"4"}',
    '{"supermarket":"B","items":"null","total":"NaN"}',
    '{"supermarket":null,"date":"2024-02-30","items":[{"name":"x","total_price":" 7 ","category":"Otros"}]}',
    'nope', None, '',
]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, len(RECEIPTS) - 1), min_size=1, max_size=25), st.integers(1, 7))
def test_reports_do_not_depend_on_partitioning_or_copies(spark, picks, parts):
    values = [RECEIPTS[p] for p in picks]
    positions = [("t", p % 3, i // 2) for i, p in enumerate(picks)]
    # Rows sharing a position must be copies: keep the first value per position.
    first = {}
    for pos, v in zip(positions, values):
        first.setdefault(pos, v)
    values = [first[pos] for pos in positions]
    df = messages_df(spark, values, positions=positions, keys=[f"k{p}" for p in picks])
    base = [tuple(r) for r in reports.spend_by_supermarket_category(df.coalesce(1)).collect()]
    spread = [tuple(r) for r in reports.spend_by_supermarket_category(df.repartition(parts)).collect()]
    assert_same_rows(spread, base, 2)
    doubled = df.unionByName(df).repartition(parts)
    assert_same_rows([tuple(r) for r in reports.spend_by_supermarket_category(doubled).collect()], base, 2)
    months = sorted(tuple(r) for r in reports.tickets_per_month(doubled).collect())
    assert months == sorted(tuple(r) for r in reports.tickets_per_month(df).collect())
