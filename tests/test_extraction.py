import collections
import json

import pyarrow.parquet as pq
import pytest

from ticketlake.operators import extraction
from ticketlake.schemas import CATEGORY_KEYWORD, EXTRACTION_REPLY
from ticketlake.sources.tables import read_table
from tests import bruteforce


@pytest.fixture(scope="module")
def replies(spark, odd):
    return read_table(spark, odd, "extraction_replies", EXTRACTION_REPLY)


@pytest.fixture(scope="module")
def reply_rows(odd):
    rows = pq.read_table(f"{odd}/extraction_replies.parquet").to_pylist()
    return {r["request_id"]: r for r in rows}


def _outcome(reply):
    if reply is None:
        return "extraction_failed", None
    j = bruteforce.salvage(reply)
    if j is None:
        return "no_json", None
    obj = bruteforce.strict_loads(j)
    if not isinstance(obj, dict) or not obj:
        return "empty_result", j
    return None, j


def test_split_matches_bruteforce(replies, reply_rows):
    got = {r.request_id: (r.path, r.json, r.accepted, r.reject_reason)
           for r in extraction.classify_replies(replies).collect()}
    want = {}
    for rid, r in reply_rows.items():
        reason, j = _outcome(r["reply"])
        want[rid] = (r["path"], bruteforce.salvage(r["reply"]), reason is None, reason)
    assert got == want
    salvaged = {r.request_id: r.json for r in extraction.salvage_replies(replies).collect()}
    assert salvaged == {k: v[1] for k, v in want.items()}


def test_outcomes_by_model(replies, reply_rows):
    counts = collections.Counter()
    per_model = collections.Counter()
    for r in reply_rows.values():
        reason, _ = _outcome(r["reply"])
        counts[(r["model"], reason or "accepted")] += 1
        per_model[r["model"]] += 1
    got = {(r.model, r.outcome): (r.n_requests, r.share)
           for r in extraction.extraction_outcomes_by_model(replies).collect()}
    assert got == {k: (v, v / per_model[k[0]]) for k, v in counts.items()}


def test_messages_from_replies(spark, odd, replies, reply_rows):
    keyword_rows = [(r["keyword"], r["category"], r["priority"])
                    for r in pq.read_table(f"{odd}/category_keywords.parquet").to_pylist()]
    keywords = read_table(spark, odd, "category_keywords", CATEGORY_KEYWORD)
    classified = extraction.classify_replies(replies)
    from pyspark.sql import functions as F
    got = {r.request_id: (r.key, json.loads(r.value)) for r in
           extraction.receipt_messages_from_replies(classified.where(F.col("accepted")), keywords).collect()}
    want = {}
    for rid, r in reply_rows.items():
        reason, j = _outcome(r["reply"])
        if reason is not None:
            continue
        obj = json.loads(j)
        if obj.get("items") is None:
            obj["items"] = []
        if isinstance(obj["items"], list):
            for it in obj["items"]:
                if isinstance(it, dict):
                    name = it.get("name")
                    it["category"] = "Otros" if name is None else bruteforce.keyword_label(name, keyword_rows)
        want[rid] = (r["path"], obj)
    assert got.keys() == want.keys()
    bad = [k for k in got if got[k] != want[k]]
    assert not bad, [(got[k], want[k]) for k in bad[:2]]


def test_extract_receipts_isolates_failures(spark):
    rows = [(f"/u/{i}.jpg", bytearray(b"\xff\xd8\xff" + bytes([i]) * i)) for i in range(6)]
    images = spark.createDataFrame(rows, "path string, content binary")

    def make():
        calls = {"n": 0}

        def extract(batch):
            calls["n"] += 1
            if any(len(c) == 4 for c in batch["content"]):
                raise ValueError("cannot read")
            return batch["content"].map(lambda c: '{"bytes": %d}' % len(c))
        return extract

    got = {r.path: (r.reply, r.error) for r in
           extraction.extract_receipts(images, make, retries=1).collect()}
    assert len(got) == 6
    assert got["/u/1.jpg"][0] is None and "cannot read" in got["/u/1.jpg"][1]
    assert all(got[p][0] == '{"bytes": %d}' % (3 + i) and got[p][1] is None
               for i, p in enumerate(f"/u/{i}.jpg" for i in range(6)) if i != 1)


def test_of_repeated_keys_the_last_counts(spark, odd):
    from pyspark.sql import functions as F
    keywords = read_table(spark, odd, "category_keywords", CATEGORY_KEYWORD)
    # Replies made up for the test.
    df = spark.createDataFrame([(1, "/a.jpg", '{"total":1,"total":2}'), (2, "/b.jpg", '{"total":1}')],
                               "request_id long, path string, json string")
    got = {r.request_id: r.value for r in extraction.receipt_messages_from_replies(df, keywords).collect()}
    assert json.loads(got[1]) == {"total": 2, "items": []}
    assert json.loads(got[2]) == {"total": 1, "items": []}


def test_a_failing_image_costs_no_other_calls(spark, scratch):
    # Contents made up for the test; each call leaves a file with the image's name.
    import os
    images = spark.createDataFrame([(f"{i}", bytearray(b"bad" if i == 3 else b"fine")) for i in range(8)], "path string, content binary")

    def make():
        def extract(batch):
            for path in batch["path"]:
                open(os.path.join(scratch, f"{path}-{len(os.listdir(scratch))}"), "w").close()
            if b"bad" in list(map(bytes, batch["content"])):
                raise ValueError("unreadable")
            return batch["path"]
        return extract

    got = extraction.extract_receipts(images.coalesce(1), make, retries=2).toPandas()
    assert sorted(got["reply"].dropna()) == [str(i) for i in range(8) if i != 3]
    calls = [name.split("-")[0] for name in os.listdir(scratch)]
    assert all(calls.count(str(i)) == (3 if i == 3 else 1) for i in range(8))
