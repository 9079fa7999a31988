import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticketlake.operators import display, legacy
from ticketlake.schemas import LEGACY, RECEIPT
from ticketlake.sources.tables import read_table
from tests import bruteforce


@pytest.fixture(scope="module")
def legacy_df(spark, odd):
    return read_table(spark, odd, "legacy_receipts", LEGACY)


@pytest.fixture(scope="module")
def legacy_rows(odd):
    return pq.read_table(f"{odd}/legacy_receipts.parquet").to_pylist()


def _array_of_objects(text):
    if text is None:
        return None, False
    try:
        v = bruteforce.strict_loads(text)
    except ValueError:
        return None, True
    if not isinstance(v, list) or any(e is not None and not isinstance(e, dict) for e in v):
        return None, True
    return v, False


def test_migrate_matches_bruteforce_and_round_trips(legacy_df, legacy_rows):
    got = legacy.migrate_legacy(legacy_df).collect()
    assert len(got) == len(legacy_rows)
    want = []
    for r in legacy_rows:
        items, bad_i = _array_of_objects(r["items"])
        taxes, bad_t = _array_of_objects(r["taxes"])
        want.append((r["supermarket"], r["date"], bad_i or bad_t,
                     None if items is None else len(items), None if taxes is None else len(taxes)))
    key = lambda t: json.dumps(t, default=str)
    assert sorted(map(key, ((g.supermarket, g.date, g.is_corrupt,
                             None if g.items is None else len(g.items),
                             None if g.taxes is None else len(g.taxes)) for g in got))) == sorted(map(key, want))
    # Law: re-encoding a clean row's arrays gives back the stored JSON values.
    encoded = legacy.migrate_legacy(legacy_df).where(~F.col("is_corrupt")).select(
        F.to_json("items").alias("i"), F.to_json("taxes").alias("t")).collect()
    stored = legacy_df.where(F.lit(True)).collect()
    clean = [r for r in legacy_rows if not _array_of_objects(r["items"])[1] and not _array_of_objects(r["taxes"])[1]]
    assert sorted(json.dumps(json.loads(e.i) if e.i else None, sort_keys=True) for e in encoded) == \
        sorted(json.dumps(json.loads(r["items"]) if r["items"] else None, sort_keys=True) for r in clean)
    assert len(stored) == len(legacy_rows)


def test_published_messages_parse_back(spark, legacy_df, legacy_rows):
    msgs = legacy.legacy_messages(legacy_df).collect()
    assert len(msgs) == len(legacy_rows)
    assert all(m.key == bruteforce.sha256_hex(m.value.encode("utf-8")) for m in msgs)
    parsed = spark.createDataFrame([(m.value,) for m in msgs], "value string") \
        .select(F.from_json("value", RECEIPT).alias("r")).select("r.*").collect()
    def norm(sm, total, items):
        return (sm, None if total is None or not math.isfinite(total) else round(total, 6), items)
    got = sorted(json.dumps(norm(p.supermarket, None if p.total is None else float(p.total),
                                 None if p.items is None else len(p.items)), default=str) for p in parsed)
    want = sorted(json.dumps(norm(r["supermarket"], r["total"],
                                  None if _array_of_objects(r["items"])[0] is None
                                  else len(_array_of_objects(r["items"])[0])), default=str)
                  for r in legacy_rows)
    assert got == want


def _render(text, fmt):
    arr, bad = _array_of_objects(text)
    if text is None or bad or any(e is None for e in arr):
        return "Error al parsear"
    return "\n".join(fmt(e) for e in arr)


def test_dashboard_listing_matches_bruteforce(legacy_df, legacy_rows):
    out = display.listing_from_text(legacy_df)
    kept = [c for c in LEGACY.fieldNames()
            if c in ("items", "taxes") or any(r[c] is not None for r in legacy_rows)]
    assert out.columns == kept
    item = lambda e: (f"- {e.get('name', 'N/A')} (x{e.get('quantity', '1')}): "
                      f"{e.get('total_price', 'N/A')} - {e.get('category', 'N/A')}")
    tax = lambda e: f"- {e.get('name', 'N/A')}: {e.get('amount', 'N/A')}"
    got = sorted((r["items"], r["taxes"]) for r in out.collect())
    want = sorted((_render(r["items"], item), _render(r["taxes"], tax)) for r in legacy_rows)
    assert got == want


def test_drop_null_columns(spark):
    df = spark.createDataFrame([(1, None, None, None), (2, None, "x", None)],
                               "a int, b string, c string, items string")
    assert display.drop_null_columns(df).columns == ["a", "c", "items"]


def test_array_holding_null_is_corrupt(spark):
    from ticketlake.operators.legacy import migrate_legacy
    from ticketlake.schemas import LEGACY
    # Rows made up for the test.
    rows = [{"supermarket": "a", "items": "[null]"}, {"supermarket": "b", "items": "[]", "taxes": "[{}]"}, {"supermarket": "c"}]
    df = spark.createDataFrame([tuple(r.get(f) for f in LEGACY.names) for r in rows], LEGACY)
    got = {r.supermarket: (r["items"], r.is_corrupt) for r in migrate_legacy(df).collect()}
    assert got == {"a": (None, True), "b": ([], False), "c": (None, False)}


@pytest.mark.parametrize("items, published", [("[5]", None), ("[]", []), ('[{"name": "a"}, 5]', None), ("5", None)])
def test_published_items_are_objects(spark, items, published):
    """Made-up rows: an array that holds anything but objects is no list of items, so it is left out."""
    row = {f.name: items if f.name == "items" else None for f in LEGACY.fields}
    value = legacy.legacy_messages(spark.createDataFrame([row], LEGACY)).first().value
    assert json.loads(value).get("items") == published
