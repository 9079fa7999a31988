"""Secrets against the same patterns in Python.  All credentials are made up for the test."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticketlake.llm.secrets import KINDS, masked, secret_spans, window_entropy

BASE = {
    "assign": (r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 18), "hex": (r"[0-9a-f]+", 0, 0, 16)}


def base_spans(text):
    out = [(m.start(), list(BASE).index(kind), m.end()) for kind, (p, flags, group, least) in BASE.items()
           for m in re.finditer(p, text or "", flags) if len(m[group]) >= least]
    return [(a, b, KINDS[k]) for a, k, b in sorted(out)]


def test_matches_the_patterns(spark):
    rng = random.Random(6)
    parts = ["password", "PASSWD", "token=", "api_key: ", "apikey", "secret", "=", ": ", '"', "'", " ", "\n", "é", "😀", "AKIA", "AKIAZ3",
             "0123456789ABCDEF", "0123456789abcdef", "deadbeef00", "abcdefghijkl", "a.b=c/d+e_f-", "x"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(1500)]
    texts += [None, "", "token=secret:abcdefghijklmnop", "ſecret=abcdefghijklmn", "toKen=abcdefghijklmn", "é" * 9000 + "a" * 20]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", secret_spans(F.col("text")).alias("s")).collect()
    for i, spans in rows:
        got = [(s.start, s.end, KINDS[s.kind]) for s in spans if KINDS[s.kind] != "entropy"]
        assert got == base_spans(texts[i]), texts[i]


def test_very_long_strings(spark):
    """Joined words and random letters, 60,000 characters each."""
    rng = random.Random(4)
    texts = ["ab-" * 20000 + "1A", "ab-" * 20000 + "1", "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(60000))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(secret_spans(F.col("text")).alias("s")).collect()
    assert [[(s.start, s.end) for s in r.s] for r in rows] == [[], [], [(0, 60000)]]


def test_entropy_of_windows(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(string.ascii_letters + "0123") for _ in range(n)) for n in (0, 5, 19, 20, 21, 60)] + ["a" * 30]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(window_entropy(F.col("t"))).collect()
    for text, (value,) in zip(texts, got):
        windows = [Counter(text[i:i + 20]) for i in range(len(text) - 19)]
        assert value == pytest.approx(max((-sum(n / 20 * math.log2(n / 20) for n in w.values()) for w in windows), default=0), abs=1e-9)


def test_random_strings_and_masking(spark):
    """Random strings are found by entropy; ids, numbers and joined words are not."""
    rows = [("key kX9dQ2mZr7LpV4tYb1NwEaGh end", "key [SECRET] end", ["entropy"]),
            ("id 123e4567-e89b-12d3-a456-426614174000", None, []), ("call 0049-1234-5678-9012-3456", None, []),
            ("see docs/getting-started-with-tables-2024", None, []), ("zzzzzzzzzzzzzzzzzzzzzzzz-1z", None, []),
            ("password=0123456789abcdef0 é token: abcdefghijklm", "[SECRET] é [SECRET]", ["assign", "hex", "assign"]), (None, None, [])]
    df = spark.createDataFrame([(r[0],) for r in rows], "text string").withColumn("s", secret_spans(F.col("text")))
    for (text, want, kinds), r in zip(rows, df.withColumn("m", masked(F.col("text"), F.col("s"))).collect()):
        assert ([KINDS[s.kind] for s in r.s], r.m) == (kinds, want or text)
