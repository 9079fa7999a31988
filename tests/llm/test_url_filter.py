"""URL verdicts against the rules applied one by one."""

import random
import re
import time

import pytest

from ticketlake.llm import url_filter
from ticketlake.llm.url_filter import build_cascade, in_cascade, judge_urls

from pyspark.sql import functions as F

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge(url, rules=RULES):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in rules if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule)


def check(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame(list(rules.items()), "key string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: judge(u, rules) for i, u in enumerate(urls)}


def test_rules(spark, monkeypatch):
    urls = ["http://a.example.net/en/1", "https://EXAMPLE.net/en", "http://x.net", "http://x.net/", "http://x.net?q=/en/",
            "a://b://c/d", None, "", "example.net/en/", "http://example.com/de/x#y", "http://notexample.com/de/", "ftp://h.org/fr//",
            "http://u:p@WWW.É.org:80/fr/a/b\nc", "://", "http:///de/", "http://net/", "http://example.net./en/", "x://.net/"]
    check(spark, urls)
    check(spark, urls, {})
    monkeypatch.setattr(url_filter, "MAX_KEYS", 1)
    check(spark, urls)
    monkeypatch.undo()
    assert judge_urls(spark.createDataFrame([], "url string"), spark.createDataFrame([], "key string, verdict string")).collect() == []


def test_cascade_is_exact(spark):
    """Keys made up for the test; few bits for each key make every level err."""
    rng = random.Random(4)
    keys = [f"k{i}" for i in range(30000)]
    listed = set(rng.sample(keys, 3000))
    universe = spark.createDataFrame([(k,) for k in keys], "key string")
    levels = build_cascade(spark.createDataFrame([(k,) for k in [*listed, "other"]], "key string"), universe)
    assert len(levels) > 2
    assert {r.key for r in universe.where(in_cascade(levels, F.col("key"))).collect()} == listed


@pytest.mark.parametrize("most", [url_filter.MAX_KEYS, 1])
def test_equally_long_rules_and_taken_names(spark, monkeypatch, most):
    monkeypatch.setattr(url_filter, "MAX_KEYS", most)
    pages = spark.createDataFrame([("http://a.b/x/y", 7)], "url string, found int")
    rules = spark.createDataFrame([("b/x/", "block"), ("a.b/", "allow"), ("c/", "block")], "key string, verdict string")
    row = judge_urls(pages, rules).first()
    assert (row.found, row.rule, row.verdict) == (7, "a.b/", "allow")


def test_very_long_urls(spark):
    """Urls made up for the test: many folders, many names."""
    began = time.monotonic()
    check(spark, ["http://x.net/" + "a/" * 120_000, "http://" + "a." * 120_000 + "example.net/en/" + "b/" * 1000])
    assert time.monotonic() - began < 30


def test_a_million_listed_keys(spark):
    """Every third of three million made-up keys is listed; the rows are judged without a join."""
    keys = spark.range(3_000_000).select("id", F.concat(F.lit("host"), "id").alias("key"))
    levels = build_cascade(keys.where("id % 3 = 0").select("key"), keys.select("key"))
    judged = keys.select("id", in_cascade(levels, F.col("key")).alias("listed"))
    assert "Join" not in judged._jdf.queryExecution().executedPlan().toString()
    assert judged.where(F.col("listed") != (F.col("id") % 3 == 0)).count() == 0
