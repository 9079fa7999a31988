"""The dashboard, the merged receipt table, uploads and the lexicon against plain Python."""

import math
import os
from collections import Counter, defaultdict

import pytest

from ticketlake.operators import legacy, uploads
from ticketlake.operators.numbering import number_rows
from ticketlake.plans import enrichment, legacy as legacy_plans
from ticketlake.schemas import EXTRACTION_REPLY, IMAGE_FILE, RECEIPT_FIELDS
from ticketlake.sources.tables import read_table
from tests import bruteforce as brute
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def rows(df):
    return [tuple(r) for r in df.collect()]


def charts(stored, months=None):
    tickets, spend, items = Counter(), defaultdict(float), Counter()
    for r in stored:
        month = brute.printed_month(r.date)
        if month and (months is None or month in months):
            tickets[month] += 1
        if r.supermarket is not None:
            spend[r.supermarket] += r.total if r.total is not None and math.isfinite(r.total) else 0.0
        items.update(i.category for i in r["items"] or [] if i is not None and i.category is not None)
    ordered = {"tickets_per_month": sorted(tickets.items()), "spend_by_supermarket": sorted(spend.items()),
               "category_distribution": sorted(items.items(), key=lambda bar: (-bar[1], bar[0]))}
    return [(chart, label, at, value) for chart, bars in ordered.items() for at, (label, value) in enumerate(bars, 1)]


def test_numbers_within_groups(spark):
    """Made-up rows over many tasks: a large group, a null one and ties."""
    df = spark.range(3000, numPartitions=7).selectExpr("if(id % 3 = 0, null, if(id % 50 = 1, 'b', 'a')) as g", "id", "id % 7 as tie")
    got = number_rows(df, "g", ["tie"]).collect()
    groups = defaultdict(list)
    for r in got:
        groups[r.g].append((r.place, r.tie, r.group_size))
    assert len(got) == 3000 and set(groups) == {None, "a", "b"}
    for found in groups.values():
        assert [place for place, _, _ in sorted(found)] == list(range(len(found)))
        assert [tie for _, tie, _ in sorted(found)] == sorted(tie for _, tie, _ in found)
        assert {size for _, _, size in found} == {len(found)}


def content(receipt):
    """A receipt's fields as text, which tells null, NaN and empty arrays apart."""
    return repr([receipt[f] for f in RECEIPT_FIELDS])


def test_unique_receipts(spark, tables, scratch):
    want = defaultdict(Counter)
    for r in legacy_plans.all_receipts(spark, tables).collect():
        if any(r[f] is not None for f in RECEIPT_FIELDS):
            want[content(r)][r.source] += 1
    got = legacy_plans.unique_receipts(spark, tables, f"{scratch}/unique")
    assert_same_rows([(content(r), r.n_topic, r.n_legacy) for r in got.collect()],
                     [(key, n["topic"], n["legacy"]) for key, n in want.items()], 1)
    again = legacy.unique_receipts(got)
    assert again.exceptAll(got).count() == got.exceptAll(again).count() == 0


def test_receipts_that_differ_only_in_what_is_missing(spark):
    """Made-up receipts: NaN, null and empty values in every place, and one without any field."""
    none = dict.fromkeys(RECEIPT_FIELDS)
    made_up = [none, {**none, "total": math.nan}, {**none, "total": math.nan}, {**none, "items": []}, {**none, "taxes": []},
               {**none, "items": [None]}, {**none, "date": ""}, {**none, "date": " "}]
    schema = ("source string, supermarket string, date string, time string, location string, items array<struct<name: string>>, "
              "subtotal double, taxes array<struct<name: string>>, total double, payment_method string, currency string")
    df = spark.createDataFrame([("topic", *r.values()) for r in made_up], schema)
    got = legacy.unique_receipts(df).collect()
    assert sorted((content(r), r.n_topic) for r in got) == sorted(Counter(
        repr([r[f] for f in RECEIPT_FIELDS]) for r in made_up[1:]).items())


def outcome(reply):
    if reply is None:
        return "extraction_failed"
    found = brute.salvage(reply)
    if found is None:
        return "no_json"
    value = brute.strict_loads(found)
    return "accepted" if isinstance(value, dict) and value else "empty_result"


def test_a_later_failure_never_undoes_an_accepted_request(spark, odd):
    """Made-up requests for one file: two accepted, then a failed one; and one about a file that isn't listed."""
    at = read_table(spark, odd, "extraction_replies", EXTRACTION_REPLY).first().replied_at
    later = lambda n: at.replace(year=at.year + n)
    replies = spark.createDataFrame([
        (1, "a.jpg", 1, "m", '{"total": 1}', None, at), (2, "a.jpg", 2, "m", 'So: {"total": 2}', None, later(1)),
        (3, "a.jpg", 3, "m", None, "timeout", later(2)), (4, "b.jpg", 1, "m", "{}", None, at), (9, "a.jpg", 1, "m", '{"t": 1}', None, at)],
        EXTRACTION_REPLY)
    files = spark.createDataFrame([("a.jpg", at, 1, bytearray(b"x"))], IMAGE_FILE)
    assert rows(uploads.upload_outcomes(files, replies)) == [("a.jpg", "accepted", 2, 4)]


def test_lexicon_agreement(spark, tables):
    keywords = [(k.keyword, k.category, k.priority) for k in spark.read.parquet(f"{tables}/category_keywords.parquet").collect()]
    replies, names, totals = Counter(), defaultdict(set), Counter()
    for r in spark.read.parquet(f"{tables}/category_replies.parquet").collect():
        label = (r.reply or "").strip()
        if r.product_name is not None and label in brute.CATEGORIES:
            cell = label, brute.keyword_label(r.product_name, keywords)
            replies[cell] += 1
            totals[label] += 1
            names[cell].add(r.product_name)
    want = [(*cell, n, len(names[cell]), n / totals[cell[0]]) for cell, n in replies.items()]
    assert_same_rows(rows(enrichment.lexicon_agreement(spark, tables)), want, 2)
