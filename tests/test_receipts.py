import collections
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticketlake.functions import format_items, format_taxes
from ticketlake.operators import receipts, reports
from tests import bruteforce
from tests.helpers import assert_same_rows, messages_df

# Six receipt messages made up for the test, with planted defects.
SIX = [
    '{"supermarket":"A","date":"2024-03-18","items":[{"name":"pan","quantity":2,"total_price":2.5,"category":"Panadería"},{"name":"leche","total_price":1.0,"category":"Lácteos"}],"taxes":[{"name":"IVA","amount":0.35}],"total":3.5}',
    '{"supermarket":"A","date":"2024-04-02","items":[{"name":"pan","total_price":"2,99","category":"Panadería"},{"name":null,"total_price":4.0,"category":"Otros"}],"taxes":[],"total":"6,99"}',
    '{"supermarket":"B","date":"18/03/2024","items":[{"name":"sal","total_price":"null"}],"taxes":"null","total":"null"}',
    '{"supermarket":null,"date":"2024-03-20","items":[{"name":"cupón","total_price":-0.5,"category":"Otros"}],"total":-0.5}',
    '{"supermarket":"C","date":"2024-03-21","items":[],"total":10.0}',
    'not json',
]


@pytest.fixture(scope="module")
def six(spark):
    return messages_df(spark, SIX)


def test_parse_flags(six):
    silver = {r.offset: r for r in receipts.to_silver(six).collect()}
    assert len(silver) == 6
    assert [o for o, r in sorted(silver.items()) if r.is_corrupt] == [2, 5]
    assert silver[2].items[0].name == "sal" and silver[2].taxes is None and silver[2].supermarket == "B"
    assert silver[5].supermarket is None and silver[5].items is None
    assert silver[0].items[0].quantity == "2" and silver[0].items[1].total_price == "1.0"
    assert silver[0].total == 3.5 and silver[1].total is None


def test_quarantine_reasons(spark):
    values = [None, b"", b"  \n", b"garbage", b'[{"a":1}]', b'```json\n{"a":1}\n```', b'{"items":"null"}',
              b'{"taxes":[1]}', b'{"supermarket":"ok"}', b'{"items":[]} trailing']
    df = messages_df(spark, values)
    got = {r.offset: (r.reason, r.raw) for r in receipts.quarantine(df).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        0: "null_value", 1: "empty", 2: "empty", 3: "not_object", 4: "not_object", 5: "not_object",
        6: "bad_field", 7: "bad_field", 9: "not_object"}
    assert got[0][1] is None and got[3][1] == "garbage"


def test_spend_summary_six(six):
    got = [tuple(r) for r in reports.spend_by_supermarket_category(six).collect()]
    assert sorted(got, key=str) == sorted([
        (None, "Otros", -0.5, 1), ("A", "Lácteos", 1.0, 1), ("A", "Otros", 4.0, 0),
        ("A", "Panadería", 2.5, 2), ("B", None, None, 1)], key=str)


def test_other_reports_six(six):
    assert sorted(tuple(r) for r in reports.tickets_per_month(six).collect()) == [("2024-03", 3), ("2024-04", 1)]
    assert sorted(tuple(r) for r in reports.spend_by_supermarket(six).collect()) == [
        ("A", 3.5), ("B", 0.0), ("C", 10.0)]
    dist = sorted((tuple(r) for r in reports.category_distribution(six).collect()), key=lambda r: (-r[1], r[0]))
    assert dist == [("Otros", 2, 0.4), ("Panadería", 2, 0.4), ("Lácteos", 1, 0.2)]
    assert reports.tickets_per_month(six, []).count() == 0
    assert [tuple(r) for r in reports.tickets_per_month(six, ["2024-04"]).collect()] == [("2024-04", 1)]


def test_format_items_six(six):
    silver = receipts.to_silver(six)
    got = {r.offset: (r.i, r.t) for r in silver.select(
        "offset", format_items(F.col("items")).alias("i"), format_taxes(F.col("taxes")).alias("t")).collect()}
    assert got[0][0] == "- pan (x2): 2.5 - Panadería\n- leche (x1): 1.0 - Lácteos"
    assert got[0][1] == "- IVA: 0.35"
    assert got[2][0] == "- sal (x1): null - N/A"
    assert got[4][0] == ""
    assert got[5][0] == "Error al parsear"


def test_repeated_positions_count_once(spark):
    values = [SIX[0], SIX[0], SIX[1]]
    df = messages_df(spark, values, positions=[("t", 0, 1), ("t", 0, 1), ("t", 0, 2)])
    assert receipts.to_silver(df).count() == 2
    got = {(r.supermarket, r.category): r.num_items for r in reports.spend_by_supermarket_category(df).collect()}
    assert got[("A", "Panadería")] == 2


# ---- whole-table comparisons with the brute-force rules, over the odd tables ----

@pytest.fixture(scope="module")
def odd_messages(spark, odd):
    from ticketlake.sources.topic import read_messages
    return read_messages(spark, odd)


@pytest.fixture(scope="module")
def parsed_odd(odd):
    rows = pq.read_table(f"{odd}/receipt_messages.parquet").to_pylist()
    out = []
    for pos, r in bruteforce.distinct_messages(rows).items():
        reason, receipt = bruteforce.parse_message(r["value"])
        out.append((pos, r, reason, receipt))
    return out


def test_silver_matches_bruteforce(odd_messages, parsed_odd):
    got = [(r.topic, r.partition, r.offset, r.ticket_id, r.supermarket, r.date, r.is_corrupt,
            None if r.items is None else json.dumps([None if i is None else i.asDict() for i in r.items]),
            r.total)
           for r in receipts.to_silver(odd_messages).collect()]
    want = []
    for pos, row, reason, rec in parsed_odd:
        rec = rec or {}
        items = rec.get("items")
        total = rec.get("total")
        want.append((*pos, row["key"], rec.get("supermarket"), rec.get("date"), reason is not None,
                     None if items is None else json.dumps(items),
                     None if total is None else _double(total)))
    assert_same_rows(got, want, 3)


def _double(text):
    try:
        return float(text)
    except ValueError:
        return None


def _items(parsed_odd):
    for pos, row, reason, rec in parsed_odd:
        if rec and rec.get("items") is not None:
            for i, it in enumerate(rec["items"]):
                yield pos, row, rec, i, it


def test_spend_summary_matches_bruteforce(odd_messages, parsed_odd):
    agg = collections.defaultdict(lambda: [None, 0])
    for pos, row, rec, i, it in _items(parsed_odd):
        if it is None:
            continue
        a = agg[(rec["supermarket"], it["category"])]
        p = bruteforce.decimal_amount(it["total_price"])
        if p is not None:
            a[0] = (a[0] or 0.0) + p
        a[1] += it["name"] is not None
    got = [tuple(r) for r in reports.spend_by_supermarket_category(odd_messages).collect()]
    assert_same_rows(got, [(*k, *v) for k, v in agg.items()], 2)


def test_month_and_supermarket_reports_match_bruteforce(odd_messages, parsed_odd):
    months = collections.Counter()
    per_sm = collections.defaultdict(lambda: 0.0)
    per_sm_month = collections.defaultdict(lambda: [0, 0.0])
    for pos, row, reason, rec in parsed_odd:
        if rec is None:
            continue
        m = bruteforce.printed_month(rec["date"])
        t = bruteforce.decimal_amount(rec["total"])
        if m:
            months[m] += 1
        if rec["supermarket"] is not None:
            per_sm[rec["supermarket"]] += t or 0.0
            if m:
                per_sm_month[(rec["supermarket"], m)][0] += 1
                per_sm_month[(rec["supermarket"], m)][1] += t or 0.0
    assert_same_rows([tuple(r) for r in reports.tickets_per_month(odd_messages).collect()],
                     list(months.items()), 1)
    assert_same_rows([tuple(r) for r in reports.spend_by_supermarket(odd_messages).collect()],
                     list(per_sm.items()), 1)
    assert_same_rows([tuple(r) for r in reports.spend_by_supermarket_month(odd_messages).collect()],
                     [(*k, *v) for k, v in per_sm_month.items()], 2)
    assert sorted(r.month for r in reports.distinct_months(odd_messages).collect()) == sorted(months)


def test_item_reports_match_bruteforce(odd_messages, parsed_odd):
    cats = collections.Counter()
    audit = collections.Counter()
    unparsed = collections.defaultdict(lambda: [0, 0, 0])
    cat_month = collections.defaultdict(lambda: [None, 0])
    product = collections.defaultdict(lambda: [None, 0, set()])
    for pos, row, rec, i, it in _items(parsed_odd):
        it = it or {}
        c = it.get("category")
        audit[c] += 1
        if c is not None:
            cats[c] += 1
        u = unparsed[rec["supermarket"]]
        u[0] += 1
        raw = it.get("total_price")
        u[1] += raw is None
        u[2] += raw is not None and bruteforce.decimal_amount(raw) is None
        p = bruteforce.decimal_amount(raw)
        m = bruteforce.printed_month(rec["date"])
        if m:
            a = cat_month[(c, m)]
            if p is not None:
                a[0] = (a[0] or 0.0) + p
            a[1] += it.get("name") is not None
        if it.get("name") is not None:
            pr = product[it["name"]]
            if p is not None:
                pr[0] = (pr[0] or 0.0) + p
            pr[1] += 1
            pr[2].add(pos)
    total = sum(cats.values())
    assert_same_rows([tuple(r) for r in reports.category_distribution(odd_messages).collect()],
                     [(k, v, v / total) for k, v in cats.items()], 1)
    assert_same_rows([tuple(r) for r in reports.item_category_audit(odd_messages).collect()],
                     [(k, v, k in bruteforce.CATEGORIES) for k, v in audit.items()], 1)
    assert_same_rows([tuple(r) for r in reports.unparsed_amounts_report(odd_messages).collect()],
                     [(k, *v) for k, v in unparsed.items()], 1)
    assert_same_rows([tuple(r) for r in reports.spend_by_category_month(odd_messages).collect()],
                     [(*k, *v) for k, v in cat_month.items()], 2)
    assert_same_rows([tuple(r) for r in reports.spend_by_product(odd_messages).collect()],
                     [(k, v[0], v[1], len(v[2])) for k, v in product.items()], 1)


def test_receipt_lines_match_bruteforce(odd_messages, parsed_odd):
    want = []
    for pos, row, rec, i, it in _items(parsed_odd):
        it = it or {}
        want.append((*pos, i, row["key"], rec["supermarket"], rec["date"], it.get("name"), it.get("category"),
                     *[bruteforce.decimal_amount(it.get(a)) for a in
                       ["quantity", "unit_price", "total_price", "discount", "original_price"]]))
    got = [tuple(r) for r in reports.receipt_lines(odd_messages).collect()]
    assert_same_rows(got, want, 4)


def test_approximate_reports_within_bounds(odd_messages, parsed_odd):
    names = collections.defaultdict(set)
    has_items = set()
    totals = collections.defaultdict(list)
    for pos, row, rec, i, it in _items(parsed_odd):
        has_items.add(rec["supermarket"])
        if it and it.get("name") is not None:
            names[rec["supermarket"]].add(it["name"])
    for pos, row, reason, rec in parsed_odd:
        if rec and rec["supermarket"] is not None:
            t = bruteforce.decimal_amount(rec["total"])
            if t is not None:
                totals[rec["supermarket"]].append(t)
    got = {r.supermarket: r.n_products for r in
           reports.approx_distinct_products_by_supermarket(odd_messages).collect()}
    assert set(got) == has_items
    for sm, n in got.items():
        exact = len(names[sm])
        assert abs(n - exact) <= 0.05 * exact
    q = {r.supermarket: r for r in reports.approx_receipt_total_quantiles(odd_messages).collect()}
    assert set(q) == set(totals)
    for sm, vals in totals.items():
        vals.sort()
        n = len(vals)
        assert q[sm].n == n
        for p, v in ((0.5, q[sm].p50), (0.9, q[sm].p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_resent_receipts_match_bruteforce(odd_messages, odd):
    rows = pq.read_table(f"{odd}/receipt_messages.parquet").to_pylist()
    groups = collections.defaultdict(list)
    for pos, r in bruteforce.distinct_messages(rows).items():
        reason, rec = bruteforce.parse_message(r["value"])
        if rec is not None:
            groups[r["value"]].append(r)
    want = [(bruteforce.sha256_hex(v), len(rs), sorted({r["key"] for r in rs if r["key"] is not None}),
             min(r["timestamp"] for r in rs), max(r["timestamp"] for r in rs))
            for v, rs in groups.items() if len(rs) >= 2]
    got = [(r.value_sha256, r.n_messages, r.keys, r.first_seen, r.last_seen)
           for r in reports.resent_receipts(odd_messages).collect()]
    assert {g[0]: g[1:3] for g in got} == {w[0]: w[1:3] for w in want}


def test_receipt_total_reconciliation_matches_bruteforce(odd_messages, parsed_odd):
    def amount_sum(elements, field):
        vals = [bruteforce.decimal_amount((e or {}).get(field)) for e in elements or []]
        vals = [v for v in vals if v is not None]
        return sum(vals) if vals else None

    def ok(a, b):
        return None if a is None or b is None else round(abs(a - b), 6) <= 0.01

    want = []
    for pos, row, reason, rec in parsed_odd:
        if rec is None:
            continue
        lines, taxes = amount_sum(rec["items"], "total_price"), amount_sum(rec["taxes"], "amount")
        sub, tot = bruteforce.decimal_amount(rec["subtotal"]), bruteforce.decimal_amount(rec["total"])
        want.append((*pos, rec["supermarket"], len(rec["items"] or []), lines, taxes, sub, tot,
                     ok(lines, sub), ok(tot, None if sub is None else sub + (taxes or 0.0))))
    got = [tuple(r) for r in reports.receipt_total_reconciliation(odd_messages).collect()]
    assert_same_rows(got, want, 3)


def test_supermarket_name_variants_matches_bruteforce(odd_messages, parsed_odd):
    import re
    import unicodedata
    counts = collections.Counter(rec["supermarket"] for _, _, _, rec in parsed_odd
                                 if rec is not None and rec["supermarket"] is not None)
    groups = collections.defaultdict(list)
    for name, n in counts.items():
        key = re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).lower()).strip(" ")
        groups[key].append((name, n))
    want = {k: (len(v), sum(n for _, n in v), sorted(v)) for k, v in groups.items() if len(v) > 1}
    got = {r.normalized: (r.n_variants, r.n_receipts, [(v.name, v.receipts) for v in r.variants])
           for r in reports.supermarket_name_variants(odd_messages).collect()}
    assert got == want


def test_purchase_lag_by_month_matches_bruteforce(odd_messages, parsed_odd):
    import datetime
    lags = collections.defaultdict(list)
    for pos, row, reason, rec in parsed_odd:
        if rec is None:
            continue
        m = bruteforce.printed_month(rec["date"])
        if m is None:
            continue
        y, mo, d = (int(x) for x in rec["date"].split("-"))
        ts = row["timestamp"].replace(tzinfo=None) if row["timestamp"].tzinfo else row["timestamp"]
        lags[m].append((ts - datetime.datetime(y, mo, d)).total_seconds() / 3600)
    got = {r.month: r for r in reports.purchase_lag_by_month(odd_messages).collect()}
    assert set(got) == set(lags)
    for m, vals in lags.items():
        vals.sort()
        r = got[m]
        assert r.ticket_count == len(vals)
        assert abs(r.max_hours - vals[-1]) < 1e-6
        assert r.late_over_30d == sum(v > 720 for v in vals)
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


def _drop_nulls(elements):
    if elements is None:
        return None
    return [None if e is None else {k: v for k, v in e.items() if v is not None} for e in elements]


def test_text_layout_matches_bruteforce(odd_messages, parsed_odd):
    got = {(r.topic, r.partition, r.offset): (
        r.supermarket, None if r.items is None else json.loads(r.items),
        None if r.taxes is None else json.loads(r.taxes), r.total)
        for r in receipts.to_silver_text(odd_messages).collect()}
    want = {}
    for pos, row, reason, rec in parsed_odd:
        rec = rec or {}
        total = rec.get("total")
        want[pos] = (rec.get("supermarket"), _drop_nulls(rec.get("items")), _drop_nulls(rec.get("taxes")),
                     None if total is None else _double(total))
    assert got.keys() == want.keys()
    bad = [k for k in got if got[k][:3] != want[k][:3]
           or not (got[k][3] == want[k][3] or (got[k][3] != got[k][3] and want[k][3] != want[k][3]))]
    assert not bad, [(got[k], want[k]) for k in bad[:3]]


def test_live_listing_matches_bruteforce(spark, odd, parsed_odd):
    from ticketlake.plans import legacy as legacy_jobs

    def render(elements, fmt):
        if elements is None or any(e is None for e in elements):
            return "Error al parsear"
        return "\n".join(fmt(e) for e in elements)

    def shown(value, missing):
        return missing if value is None else value

    item = lambda e: (f"- {shown(e['name'], 'N/A')} (x{shown(e['quantity'], '1')}): "
                      f"{shown(e['total_price'], 'N/A')} - {shown(e['category'], 'N/A')}")
    tax = lambda e: f"- {shown(e['name'], 'N/A')}: {shown(e['amount'], 'N/A')}"
    out = legacy_jobs.dashboard_listing_live(spark, odd)
    got = {(r.topic, r.partition, r.offset): (r["items"], r["taxes"]) for r in out.collect()}
    want = {pos: (render((rec or {}).get("items"), item), render((rec or {}).get("taxes"), tax))
            for pos, row, reason, rec in parsed_odd}
    bad = [(k, got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)]
    assert not bad, bad[:3]


def test_combined_spend_matches_bruteforce(spark, odd, parsed_odd):
    from ticketlake.plans import legacy as legacy_jobs
    agg = collections.defaultdict(lambda: [None, 0])

    def add(supermarket, items):
        for it in items or []:
            if it is None:
                continue
            a = agg[(supermarket, it.get("category"))]
            p = bruteforce.decimal_amount(it.get("total_price"))
            if p is not None:
                a[0] = (a[0] or 0.0) + p
            a[1] += it.get("name") is not None

    for pos, row, reason, rec in parsed_odd:
        if rec is not None:
            add(rec["supermarket"], rec["items"])
    for r in pq.read_table(f"{odd}/legacy_receipts.parquet").to_pylist():
        try:
            items = bruteforce.strict_loads(r["items"]) if r["items"] is not None else None
        except ValueError:
            items = None
        if isinstance(items, list) and all(e is None or isinstance(e, dict) for e in items):
            add(r["supermarket"], items)
    got = [tuple(r) for r in legacy_jobs.combined_spend_by_supermarket_category(spark, odd).collect()]
    assert_same_rows(got, [(*k, *v) for k, v in agg.items()], 2)


def test_marked_unique_positions_skip_deduplication(spark):
    from ticketlake.sources.topic import mark_unique_positions
    values = [SIX[0], SIX[0]]
    df = messages_df(spark, values, positions=[("t", 0, 1), ("t", 0, 1)])
    assert receipts.to_silver(df).count() == 1
    marked = mark_unique_positions(df)
    assert receipts.to_silver(marked).count() == 2
    plan = reports.spend_by_supermarket_category(mark_unique_positions(messages_df(spark, SIX)))
    assert "SortAggregate" not in plan._jdf.queryExecution().executedPlan().toString()


def test_totals_a_cent_apart_match(spark):
    from tests.helpers import messages_df
    # Receipts made up for the test: amounts one and two cents apart.
    text = '{"items":[{"name":"x","total_price":%s}],"subtotal":%s,"total":%s}'
    df = messages_df(spark, [text % v for v in (("1.00", "1.01", "1.02"), ("3.49", "3.50", "3.52"))])
    got = [(r.lines_match_subtotal, r.total_matches) for r in reports.receipt_total_reconciliation(df).orderBy("offset").collect()]
    assert got == [(True, True), (True, False)]
