import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticketlake.operators import enrichment
from ticketlake.schemas import CATEGORY_KEYWORD
from ticketlake.sources.tables import read_table
from ticketlake.sources.topic import read_messages
from tests import bruteforce
from tests.helpers import messages_df


@pytest.fixture(scope="module")
def keywords(spark, odd):
    return read_table(spark, odd, "category_keywords", CATEGORY_KEYWORD)


@pytest.fixture(scope="module")
def keyword_rows(odd):
    return [(r["keyword"], r["category"], r["priority"])
            for r in pq.read_table(f"{odd}/category_keywords.parquet").to_pylist()]


def test_keyword_labels_small(spark):
    kws = spark.createDataFrame([
        ("leche", "Lácteos", 12), ("leche", "Bebé", 40), ("pan", "Panadería", 17),
        ("aceite de oliva", "Comida", 1), ("oferta", None, 1), ("pack", "  Bebida ", 5),
        ("raro", "NoExiste", 1), ("té", "Bebida", 11)], CATEGORY_KEYWORD)
    names = spark.createDataFrame([(n,) for n in [
        "LECHE entera", "panecillo", "pan-integral", "Aceite de Oliva 1L", "aceite-de-oliva",
        "oferta pack", "producto raro", "TÉ verde", "", "¡¡¡", "lecheria"]], "name string")
    got = {r.name: r.label for r in enrichment.keyword_labels(names, kws).collect()}
    assert got == {
        "LECHE entera": "Lácteos", "panecillo": "Otros", "pan-integral": "Panadería",
        "Aceite de Oliva 1L": "Comida", "aceite-de-oliva": "Otros", "oferta pack": "Bebida",
        "producto raro": "Otros", "TÉ verde": "Bebida", "": "Otros", "¡¡¡": "Otros",
        "lecheria": "Otros"}


def test_categorize_products_matches_bruteforce(spark, odd, keywords, keyword_rows):
    rows = pq.read_table(f"{odd}/receipt_messages.parquet").to_pylist()
    names = set()
    for r in rows:
        reason, rec = bruteforce.parse_message(r["value"])
        if rec and rec.get("items"):
            names |= {i["name"] for i in rec["items"] if i and i["name"] is not None}
    got = {r.name: r.label for r in enrichment.categorize_products(read_messages(spark, odd), keywords).collect()}
    assert set(got) == names
    bad = [(n, got[n], bruteforce.keyword_label(n, keyword_rows)) for n in names
           if got[n] != bruteforce.keyword_label(n, keyword_rows)]
    assert not bad, bad[:10]


def test_attach_categories_keeps_items_in_order(spark, keywords, keyword_rows):
    # Receipts made up for the test.
    values = [
        '{"items":[{"name":"Leche entera","category":"X","quantity":2},{"category":"Fruta"},null,{"name":"pan"}]}',
        '{"supermarket":"S"}',
        '{"items":null}',
        '{"items":[]}',
        'garbage',
    ]
    df = messages_df(spark, values)
    got = {r.offset: r.items for r in enrichment.attach_categories(df, keywords).collect()}
    assert set(got) == {0, 1, 2, 3}
    first = got[0]
    assert [i.name if i else None for i in first] == ["Leche entera", None, None, "pan"]
    assert first[0].category == bruteforce.keyword_label("Leche entera", keyword_rows)
    assert first[0].quantity == "2"
    assert first[1].category == "Otros" and first[2] is None
    assert got[1] == [] and got[2] == [] and got[3] == []


def test_attach_categories_whole_table(spark, odd, keywords, keyword_rows):
    rows = pq.read_table(f"{odd}/receipt_messages.parquet").to_pylist()
    want = {}
    for pos, r in bruteforce.distinct_messages(rows).items():
        reason, rec = bruteforce.parse_message(r["value"])
        if rec is not None:
            want[pos] = [None if i is None else
                         (i["name"], "Otros" if i["name"] is None else bruteforce.keyword_label(i["name"], keyword_rows))
                         for i in (rec["items"] or [])]
    got = {(r.topic, r.partition, r.offset): [None if i is None else (i.name, i.category) for i in r.items]
           for r in enrichment.attach_categories(read_messages(spark, odd), keywords).collect()}
    assert got == want


def test_category_reply_audit(spark, odd):
    rows = pq.read_table(f"{odd}/category_replies.parquet").to_pylist()
    want = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        w = want[r["model"]]
        w[0] += 1
        w[1] += r["reply"] is not None and r["reply"].strip() in bruteforce.CATEGORIES
        w[2] += r["reply"] is None
    from ticketlake.schemas import CATEGORY_REPLY
    replies = read_table(spark, odd, "category_replies", CATEGORY_REPLY)
    got = {r.model: (r.n_replies, r.n_valid, r.n_null, r.valid_share)
           for r in enrichment.category_reply_audit(replies).collect()}
    assert got == {m: (*w, w[1] / w[0]) for m, w in want.items()}
    labels = enrichment.validate_labels(replies).collect()
    assert len(labels) == len(rows)
    assert all(r.label == bruteforce.validate(r.reply) for r in labels)


def test_learned_categories_reproduce_training_majority(spark, odd):
    from ticketlake.schemas import CATEGORY_REPLY
    replies = read_table(spark, odd, "category_replies", CATEGORY_REPLY)
    names = enrichment.item_names(read_messages(spark, odd))
    got = {r.name: r.label for r in enrichment.learn_categories(replies, names).collect()}
    assert set(got) == {r.name for r in names.collect()}
    assert set(got.values()) <= set(bruteforce.CATEGORIES)
    votes = collections.defaultdict(collections.Counter)
    for r in pq.read_table(f"{odd}/category_replies.parquet").to_pylist():
        if r["product_name"] is not None:
            votes[r["product_name"]][bruteforce.validate(r["reply"])] += 1
    checked = hits = 0
    for name, c in votes.items():
        top = c.most_common()
        if name in got and (len(top) == 1 or top[0][1] > top[1][1]):
            checked += 1
            hits += got[name] == top[0][0]
    assert checked == 0 or hits / checked >= 0.9


def test_learned_categories_generalise_to_unseen_names(spark):
    # Labelled replies made up for the test.
    train = spark.createDataFrame([
        ("leche entera", "Lácteos", "m"), ("leche desnatada", "Lácteos", "m"), ("yogur natural", "Lácteos", "m"),
        ("pan de molde", "Panadería", "m"), ("pan integral", "Panadería", "m"), ("barra de pan", "Panadería", "m"),
    ], "product_name string, reply string, model string").withColumn("replied_at", F.current_timestamp())
    names = spark.createDataFrame([("LECHE semi",), ("pan rústico",), ("algo nuevo",)], "name string")
    got = {r.name: r.label for r in enrichment.learn_categories(train, names).collect()}
    assert got["LECHE semi"] == "Lácteos" and got["pan rústico"] == "Panadería"
    assert got["algo nuevo"] in bruteforce.CATEGORIES


def test_categorize_with_model_validates_and_survives_failures(spark):
    names = spark.createDataFrame([(n,) for n in ["leche", "pan", "boom", "x"]], "name string")

    def make():
        def classify(s):
            if (s == "boom").any():
                raise RuntimeError("model unavailable")
            return s.map({"leche": " Lácteos\n", "pan": "panadería", "x": "Fruta"}.get)
        return classify

    got = {r.name: r.label for r in enrichment.categorize_with_model(names, make, batch_size=1).collect()}
    assert got == {"leche": "Lácteos", "pan": "Otros", "boom": "Otros", "x": "Fruta"}


def test_learned_categories_held_out_accuracy(spark, data_dir):
    """Names held out of training by a hash split are never seen, so this
    measures the word model alone (about 0.8 at sf0.1, against a 0.14
    majority-class baseline)."""
    from ticketlake.schemas import CATEGORY_REPLY
    replies = read_table(spark, f"{data_dir}/sf0.1", "category_replies", CATEGORY_REPLY) \
        .where(F.col("product_name").isNotNull())
    held = F.abs(F.xxhash64("product_name")) % 5 == 0
    train, test = replies.where(~held), replies.where(held)
    votes = collections.defaultdict(collections.Counter)
    for r in enrichment.validate_labels(test).groupBy("product_name", "label").count().collect():
        votes[r.product_name][r.label] += r["count"]
    names = spark.createDataFrame([(n,) for n in votes], "name string")
    predicted = {r.name: r.label for r in enrichment.learn_categories(train, names).collect()}
    truth = {n: c.most_common(1)[0][0] for n, c in votes.items()}
    accuracy = sum(predicted[n] == t for n, t in truth.items()) / len(truth)
    baseline = collections.Counter(truth.values()).most_common(1)[0][1] / len(truth)
    assert len(truth) > 100
    assert accuracy >= 0.6 and accuracy > 3 * baseline


def test_labels_of_dominant_and_missing_names(spark):
    # Receipts made up for the test: most lines share one name or have none.
    items = [("pan", "x"), (None, "x"), ("pan", None), ("raro", "x")]
    kind = "array<struct<name:string,category:string>>"
    receipts = spark.createDataFrame([(i, items) for i in range(300)], f"r long, items {kind}")
    labels = spark.createDataFrame([("pan", "Panadería"), ("sal", "Comida")], "name string, label string")
    got = enrichment.attach_labels(receipts, labels, ["r"]).collect()
    assert len(got) == 300
    assert {tuple(tuple(i) for i in row["items"]) for row in got} == {
        (("pan", "Panadería"), (None, "Otros"), ("pan", "Panadería"), ("raro", "Otros"))}
