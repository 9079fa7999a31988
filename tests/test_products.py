"""Prices, baskets and field profiles against plain Python over all messages."""

import datetime
import json
import math
import os
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ticketlake.operators import basket_costs, baskets, field_profile, prices
from ticketlake.operators.sliding_medians import medians_before
from ticketlake.plans import enrichment, reports
from ticketlake.schemas import ITEM, RECEIPT, TAX
from ticketlake.sources.topic import read_messages
from tests import bruteforce as brute
from tests.helpers import assert_same_rows, messages_df


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def messages(spark, tables):
    return list(brute.distinct_messages(read_messages(spark, tables).collect()).values())


def rows(df):
    return [tuple(r) for r in df.collect()]


def form(name):
    return " ".join(brute.norm(name or "").split())


def priced(messages):
    """(message, receipt, product, unit price) of every line with both."""
    for m in messages:
        _, receipt = brute.parse_message(m.value)
        for item in (receipt or {}).get("items") or []:
            price = brute.decimal_amount((item or {}).get("unit_price"))
            if item and form(item["name"]) and price is not None and price > 0:
                yield m, receipt, form(item["name"]), price


def test_prices_at_each_supermarket(spark, tables, messages):
    found = defaultdict(list)
    for _, receipt, product, price in priced(messages):
        if form(receipt["supermarket"]):
            found[product, form(receipt["supermarket"])].append(price)
    medians = {key: statistics.median(values) for key, values in found.items()}
    least = defaultdict(lambda: math.inf)
    for (product, _), price in medians.items():
        least[product] = min(least[product], price)
    want = [(*key, len(found[key]), price, price - least[key[0]]) for key, price in medians.items()]
    got = rows(reports.compare_product_prices(spark, tables))
    assert_same_rows(got, want, 2)
    assert {r[0] for r in got if r[4] == 0} == {r[0] for r in got}


def test_price_index_is_chained_over_shared_products(spark, tables, messages):
    found = defaultdict(lambda: defaultdict(list))
    for _, receipt, product, price in priced(messages):
        month = brute.printed_month(receipt["date"])
        if month:
            found[month][product].append(price)
    want, index, before = [], 100.0, {}
    for month in sorted(found):
        now = {product: statistics.median(values) for product, values in found[month].items()}
        shared = now.keys() & before.keys()
        change = math.exp(statistics.fmean(math.log(now[p] / before[p]) for p in shared)) if shared else None
        index *= change or 1
        want.append((month, len(shared), change, index))
        before = now
    assert_same_rows(rows(reports.price_index_by_month(spark, tables)), want, 1)


def test_a_month_without_shared_products_carries_the_index_on(spark):
    """Four made-up receipts in three months; the second month sells other things."""
    receipt = lambda date, name, price: json.dumps({"date": date, "items": [{"name": name, "unit_price": price}]})
    df = messages_df(spark, [receipt("2024-01-02", "Pan", 1), receipt("2024-2-1", "sal", 5), receipt("2024-02-03", "Sal", 7),
                             receipt("2024-04-01", " SAL ", 12)])
    assert sorted(rows(prices.price_index_by_month(df))) == [
        ("2024-01", 0, None, 100.0), ("2024-02", 0, None, 100.0), ("2024-04", 1, pytest.approx(2), pytest.approx(200))]


def test_pairs_on_the_same_receipt(spark, tables, messages):
    sold, pairs, receipts = Counter(), Counter(), 0
    for m in messages:
        _, receipt = brute.parse_message(m.value)
        products = sorted({form(i["name"]) for i in (receipt or {}).get("items") or [] if i} - {""})
        receipts += bool(products)
        sold.update(products)
        pairs.update(combinations(products, 2))
    want = [(a, b, n, sold[a], sold[b], n * receipts / (sold[a] * sold[b])) for (a, b), n in pairs.items() if n >= 2]
    assert_same_rows(rows(reports.products_bought_together(spark, tables)), want, 2)


def test_long_receipts_count_in_full(spark):
    """Two made-up receipts of the same 140 products, and one of 140 others."""
    receipt = lambda first: json.dumps({"items": [{"name": f"p{i:03}"} for i in range(first, first + 140)]})
    got = baskets.products_bought_together(messages_df(spark, [receipt(0), receipt(0), receipt(500)]))
    assert got.count() == 140 * 139 // 2
    assert {tuple(r)[2:] for r in got.collect()} == {(2, 2, 2, 1.5)}


def test_field_profile(spark, tables, messages):
    objects, kinds = Counter(), defaultdict(Counter)
    for m in messages:
        text = None if m.value is None else m.value.decode("utf-8", "replace")
        receipt = brute.strict_loads(text) if brute.is_valid_json(text) else None
        if not isinstance(receipt, dict):
            continue
        for level, found in (("receipt", [receipt]), ("item", receipt.get("items")), ("tax", receipt.get("taxes"))):
            for o in found if isinstance(found, list) else []:
                if isinstance(o, dict):
                    objects[level] += 1
                    for key, value in o.items():
                        number = isinstance(value, (int, float)) and not isinstance(value, bool)
                        kinds[level, key]["null" if value is None else "text" if isinstance(value, str) else
                                          "number" if number else "other"] += 1
    schemas = {"receipt": RECEIPT, "item": ITEM, "tax": TAX}
    want = [(level, key, key in schemas[level].fieldNames(), objects[level], *(n[k] for k in ("null", "text", "number", "other")))
            for (level, key), n in kinds.items()]
    assert_same_rows(rows(reports.receipt_field_profile(spark, tables)), want, 2)


def test_escaped_and_repeated_keys(spark):
    """Made-up messages: keys written twice or with escapes, a huge number, and values that are no object."""
    df = messages_df(spark, [r'{"total": 1, "total": "x", "items": [{"name": null, "name": 2}, 7, {}], "taxes": "null"}',
                             '{"total": ' + "9" * 5000 + ', "nuevo": true}', "[1]", None, '{"a": NaN}'])
    assert sorted(rows(field_profile.receipt_field_profile(df))) == [
        ("item", "name", True, 2, 0, 0, 1, 0), ("receipt", "items", True, 2, 0, 0, 0, 1), ("receipt", "nuevo", False, 2, 0, 0, 0, 1),
        ("receipt", "taxes", True, 2, 0, 1, 0, 0), ("receipt", "total", True, 2, 0, 1, 1, 0)]


@pytest.mark.parametrize("days", [0, 30])
def test_late_receipts(spark, tables, messages, days):
    found = defaultdict(list)
    for m in messages:
        _, receipt = brute.parse_message(m.value)
        if receipt and brute.printed_month(receipt["date"]):
            printed = datetime.datetime(*map(int, receipt["date"].split("-")))
            found[receipt["supermarket"]].append(m.timestamp.replace(tzinfo=None) - printed > datetime.timedelta(days))
    want = [(shop, len(late), sum(late), sum(late) / len(late)) for shop, late in found.items()]
    assert_same_rows(rows(reports.late_receipts_by_supermarket(spark, tables, days)), want, 1)


def dated(receipt):
    return datetime.date(*map(int, receipt["date"].split("-"))) if brute.printed_month(receipt["date"]) else None


@pytest.mark.parametrize("days, min_drop", [(90, 0.2), (7, 0.0)])
def test_offers(spark, tables, messages, days, min_drop):
    found = defaultdict(lambda: defaultdict(list))
    for _, receipt, product, price in priced(messages):
        if form(receipt["supermarket"]) and dated(receipt):
            found[product, form(receipt["supermarket"])][dated(receipt)].append(price)
    want = []
    for key, by_date in found.items():
        for date, now in by_date.items():
            before = [p for d, values in by_date.items() if 0 < (date - d).days <= days for p in values]
            if before:
                price, usual = statistics.median(now), statistics.median(before)
                if 1 - price / usual >= min_drop - 1e-9:
                    want.append((*key, date, price, usual, len(before), 1 - price / usual))
    assert_same_rows(rows(reports.price_offers(spark, tables, days, min_drop)), want, 3)


def test_medians_of_the_days_before(spark):
    """Made-up prices of a few groups, some longer than a batch; dates never meet the dates before them in a join."""
    rng, found = random.Random(5), defaultdict(Counter)
    for _ in range(900):
        found[rng.choice("aaab"), datetime.date(2024, 1, 1) + datetime.timedelta(rng.choice([0, 3, 40]) + rng.randrange(9))][rng.randrange(1, 60) / 4] += 1
    counted = spark.createDataFrame([(*key, price, n) for key, prices in found.items() for price, n in prices.items()],
                                    "shop string, date date, price double, n long")
    want = []
    for (shop, date), now in found.items():
        before = [p for (s, d), prices in found.items() if s == shop and 0 < (date - d).days <= 5 for p in prices.elements()]
        if before:
            want.append((shop, date, statistics.median(now.elements()), statistics.median(before), len(before)))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    spark.conf.set(size, 7)
    try:
        assert_same_rows(rows(medians_before(counted, ["shop"], 5)), want, 2)
    finally:
        spark.conf.set(size, usual)


def test_offers_need_no_join(spark, tables, capsys):
    """Joining each date with the prices before it makes rows that grow with the square of a product's sales."""
    reports.price_offers(spark, tables).explain()
    assert "Join" not in capsys.readouterr().out


def test_savings_of_whole_baskets(spark, tables, messages):
    found, baskets, own = defaultdict(lambda: defaultdict(list)), defaultdict(Counter), {}
    for m, receipt in ((m, brute.parse_message(m.value)[1]) for m in messages):
        shop = form((receipt or {}).get("supermarket"))
        for item in (receipt or {}).get("items") or [] if shop else []:
            price = brute.decimal_amount((item or {}).get("unit_price"))
            if price and price > 0 and form(item["name"]):
                key, quantity = (m.topic, m.partition, m.offset), brute.decimal_amount(item["quantity"])
                found[shop][form(item["name"])].append(price)
                baskets[key][form(item["name"])] += quantity if quantity and quantity > 0 else 1
                own[key] = shop
    medians = {shop: {p: statistics.median(v) for p, v in products.items()} for shop, products in found.items()}
    want = []
    for key, basket in baskets.items():
        costs = {s: sum(q * m[p] for p, q in basket.items()) for s, m in medians.items() if basket.keys() <= m.keys()}
        ties = [s for s in costs if costs[s] <= min(costs.values()) * (1 + 1e-9)]
        best = own[key] if own[key] in ties else min(ties)
        want.append((*key, own[key], len(basket), costs[own[key]], best, costs[best], costs[own[key]] - costs[best]))
    got = rows(reports.basket_savings(spark, tables))
    assert_same_rows(got, want, 3)
    assert all(r[-1] >= 0 for r in got)


def test_baskets_are_added_up_in_small_parts(spark, monkeypatch):
    """Made-up prices: "b" lacks milk, "c" and "d" cost the same, and tasks get few lines each."""
    monkeypatch.setattr(basket_costs, "TASK_LINES", 2)
    monkeypatch.setattr(basket_costs, "PART_PRICES", 3)
    medians = spark.createDataFrame([("milk", "a", 2.0), ("milk", "c", 1.0), ("milk", "d", 1.0), ("tea", "a", 3.0), ("tea", "b", 0.5),
                                     ("tea", "c", 2.0), ("tea", "d", 2.0)], "product string, shop string, median_price double")
    lines = [(i, own, product, 2.0) for i in range(20) for own in ["acd"[i % 3]] for product in ("milk", "tea")]
    bought = spark.createDataFrame(lines, "id int, own string, product string, quantity double")
    got = basket_costs.cheapest_shops(bought, medians, ["id"], len(lines), 1e-9)
    assert got.rdd.getNumPartitions() > 20
    costs = {"a": (10.0, "c"), "c": (6.0, "c"), "d": (6.0, "d")}
    assert sorted(rows(got)) == [(i, own, 2, *costs[own], 6.0) for i in range(20) for own in ["acd"[i % 3]]]


def recovered(item):
    read = lambda field: brute.decimal_amount((item[field] or "").replace(",", "."))
    if brute.decimal_amount(item["total_price"]) is not None:
        return brute.decimal_amount(item["total_price"]), "read"
    if read("total_price") is not None:
        return read("total_price"), "comma"
    if read("original_price") is not None and read("discount") is not None:
        return read("original_price") - read("discount"), "discounted"
    if read("unit_price") is not None and not read("discount"):
        return read("unit_price") * (1 if read("quantity") is None else read("quantity")), "computed"
    return None, "missing"


def test_recovered_prices(spark, tables, messages):
    want = []
    for m in messages:
        _, receipt = brute.parse_message(m.value)
        for at, item in enumerate((receipt or {}).get("items") or []):
            item = item or dict.fromkeys(ITEM.fieldNames())
            want.append((m.topic, m.partition, m.offset, at, receipt["supermarket"], item["name"], item["category"], *recovered(item)))
    assert_same_rows(rows(reports.recover_line_prices(spark, tables)), want, 4)


def test_where_a_price_comes_from(spark):
    """Made-up lines, one for each source."""
    lines = [{"total_price": "2.5", "unit_price": 9}, {"total_price": "6,99"}, {"total_price": "1.234,50"},
             {"original_price": "5,00", "discount": 1}, {"unit_price": 2, "quantity": "1,5"}, {"unit_price": 2, "discount": 1}, None]
    got = prices.recover_line_prices(messages_df(spark, [json.dumps({"items": lines})])).orderBy("position")
    assert [tuple(r)[-2:] for r in got.collect()] == [
        (2.5, "read"), (6.99, "comma"), (None, "missing"), (4.0, "discounted"), (3.0, "computed"), (None, "missing"), (None, "missing")]


def test_cheaper_alternatives(spark, tables, messages):
    keywords = [(r.keyword, r.category, r.priority) for r in spark.read.parquet(f"{tables}/category_keywords.parquet").collect() if r.keyword]
    found, kinds = defaultdict(list), defaultdict(list)
    for _, _, product, price in priced(messages):
        found[product].append(price)
    for product, values in found.items():
        kinds[brute.keyword_label(product, keywords), product.split(" ")[0]].append((statistics.median(values), product))
    want = [(product, category, price, rank, other, less, 1 - less / price) for (category, _), group in kinds.items()
            for price, product in group for rank, (less, other) in enumerate(sorted(group)[:3], 1) if less < price]
    got = rows(enrichment.recommend_cheaper_alternatives(spark, tables))
    assert got
    assert_same_rows([(r[0], r[3], *r) for r in got], [(r[0], r[3], *r) for r in want], 2)
