"""Benchmark overlaps against a comparison of every window."""

import random
import re

import pyarrow as pa

from ticketlake.llm import decontamination
from ticketlake.llm.decontamination import benchmark_overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, t in items:
            v = words(t)
            n = min(10, len(v))
            windows = {tuple(v[a:a + n]) for a in range(len(v) - n + 1)} if n else set()
            for a in range(len(w) - n + 1):
                if tuple(w[a:a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found.add(str(item))
        out.append((i, len(w), len(hit), sorted(found)))
    return sorted(out)


def test_matches_every_window(spark):
    """Texts made up for the test; passages of the items are planted in documents."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "x9", "ab"]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, make(rng.choice((3, 5, 5, 9, 10, 11, 30, 60)))) for i in range(40)]
    docs = []
    for i in range(150):
        text = make(rng.choice((0, 4, 15, 200)))
        for _ in range(rng.choice((0, 1, 2, 3))):
            source = rng.choice(items)[1]
            a = rng.randrange(len(source))
            text[rng.randrange(len(text) + 1):0] = source[a:a + rng.choice((5, 9, 10, 12, 40))]
        docs.append((i, rng.choice((" ", ", ", "\n")).join(text).upper() if i % 3 else "--".join(text)))
    docs += [(900, None), (901, ""), (902, "w1")]
    items = [(i, " ".join(w)) for i, w in items] + [(70, None), (71, ""), (72, "..."), (73, items[6][1] and " ".join(items[6][1]))]
    got = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == brute(docs, items)
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in got)
    assert sum(r.n_hit > 0 for r in got) > 20


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "g"), (None, "a b", "g"), (1, "a b", "g")], "doc_id long, text string, gram string")
    none = spark.createDataFrame([], "item_id long, text string, size int")
    got = benchmark_overlaps(docs, none).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in got) == [(0, 2, 0), (1, 2, 0)]
    assert benchmark_overlaps(docs.limit(0), none).collect() == []
    one = spark.createDataFrame([(5, "A b!", 1)], none.schema)
    assert {(r.n_hit, tuple(r["items"])) for r in benchmark_overlaps(docs, one).collect()} == {(2, ("5",))}


def test_large_batches_are_fingerprinted_in_parts(monkeypatch):
    """Made-up texts of a megabyte each: the rows are those of single texts, and few texts are worked on at once."""
    texts = [f"{i} word " * (1 << 17) if i % 4 else None for i in range(1, 10)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(9)), pa.array(texts, pa.string())], ["key", "text"])
    settings = 10, 5, [], False
    want = [r for i in range(9) for part in decontamination._fingerprint_rows(batch.slice(i, 1), *settings)
            for r in zip(part["key"].to_pylist(), part["n_words"].to_pylist(), part["fingerprints"].value_lengths().to_pylist())]
    sizes, found = [], decontamination._fingerprints
    monkeypatch.setattr(decontamination, "_fingerprints", lambda part, *rest: sizes.append(part.nbytes) or found(part, *rest))
    got = [r for part in decontamination._fingerprint_rows(batch, *settings)
           for r in zip(part["key"].to_pylist(), part["n_words"].to_pylist(), part["fingerprints"].value_lengths().to_pylist())]
    assert got == want and [key for key, _, _ in got] == list(range(9))
    assert max(sizes) < 4 << 20
