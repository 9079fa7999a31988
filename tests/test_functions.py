import pytest
from pyspark.sql import functions as F

from ticketlake.functions import (
    decimal_amount,
    double_text,
    is_json_object,
    printed_month,
    salvage_json,
    strict_json_valid,
    validate_category,
)
from tests import bruteforce


def column_values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


STRICT_CASES = [
    '{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1} {"b":2}', "{'a':1}", '[{"a":1}]', '{"a":1}]',
    '{"a":1}] [', '{"a":1},0] junk', '{"a":NaN}', '{"a":01}', '', ' ', 'null', '"x"', '{"a":1},',
    '1, 2', '{"a":[1,2,]}', '{"a":"\\x"}', '{"total":', '} x {', 'sin datos', '{"a":1.}', '{"a":.5}',
    '[1] [2]', '{"a":Infinity}', '{"a":"é"}', None,
]


def test_strict_json_matches_python(spark):
    got = column_values(spark, STRICT_CASES, strict_json_valid)
    want = [bruteforce.is_valid_json(v) for v in STRICT_CASES]
    assert got == want


def test_json_object(spark):
    got = column_values(spark, STRICT_CASES, is_json_object)
    want = [bruteforce.is_valid_json(v) and isinstance(bruteforce.strict_loads(v), dict) for v in STRICT_CASES]
    assert got == want


# Model replies made up for the test.
REPLIES = [
    '{"total":1}', '```json\n{"total":1}\n```', 'Aquí: {"total":1} fin', '{"total":1} fin',
    '{"a":1} {"b":2}', '{"total":', '} x {', "{'a':1}", 'sin datos', '', None, '{}', 'null',
    '[{"total":1}]', '  {"total": 1}  ',
]


def test_salvage_matches_python(spark):
    got = column_values(spark, REPLIES, salvage_json)
    assert got == [bruteforce.salvage(r) for r in REPLIES]
    assert got[1] == '{"total":1}' and got[2] == '{"total":1}' and got[4] is None


AMOUNTS = ["2.5", " 2.50 ", "2,99", "null", "NaN", "Infinity", "-0.5", "1e3", "1e999", ".5", "5.",
           "+3", "", None, "abc", "1_000", "\t7\n"]


def test_decimal_amount(spark):
    got = column_values(spark, AMOUNTS, decimal_amount)
    assert got == [bruteforce.decimal_amount(a) for a in AMOUNTS]


def test_double_text_allows_nan_and_infinity(spark):
    got = column_values(spark, ["NaN", " Infinity ", "-inf", "2,99", "1e2", None], double_text)
    assert got[0] != got[0]
    assert got[1] == float("inf") and got[2] == float("-inf")
    assert got[3] is None and got[4] == 100.0 and got[5] is None


DATES = ["2024-03-05", "2024-3-5", "18/03/2024", "2024-02-30", "AAAA-MM-DD", None, "2024-02-29",
         "2023-02-29", "24-03-05", "2024-03-05 ", "2024-13-01", "2024-003-01"]


def test_printed_month(spark):
    got = column_values(spark, DATES, printed_month)
    assert got == [bruteforce.printed_month(d) for d in DATES]


LABELS = [" Fruta\n", "Fruta", "\tFruta ", "fruta", "Lacteos", "Fruta.", '"Fruta"', "", None,
          "Categoría: Fruta", "Lácteos", "La\u0301cteos", "Bebé\r\n", "Otros"]


def test_validate_category(spark):
    got = column_values(spark, LABELS, validate_category)
    assert got == [bruteforce.validate(x) for x in LABELS]
    assert got[0] == "Fruta" and got[3] == "Otros" and got[10] == "Lácteos" and got[11] == "Otros"
    assert set(got) <= set(bruteforce.CATEGORIES)


@pytest.mark.parametrize("label", ["  Pan ", "Panadería\n", None])
def test_validate_category_always_one_of_the_14(spark, label):
    assert column_values(spark, [label], validate_category)[0] in bruteforce.CATEGORIES
