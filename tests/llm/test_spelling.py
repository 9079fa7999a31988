"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from ticketlake.llm import spelling


def distance_is_one(a, b):
    rows = [[i + j if not i * j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            rows[i][j] = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
    return rows[-1][-1] == 1


def brute(counts):
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and distance_is_one(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def made_up_words(rng, letters, count):
    """Words of few letters, so that many are near each other."""
    return {"".join(rng.choice(letters) for _ in range(rng.choice((5, 5, 6, 7, 9)))): rng.randrange(3, 200) for _ in range(count)}


def test_variants_equal_those_of_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    counts = made_up_words(rng, "abcé", 500) | {"zzzzz" * 200: 3, "zzzzz" * 200 + "z": 9, "ßßßßß": 4, "×÷×÷×": 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = brute(counts)
    assert sorted(map(tuple, spelling.group_variants(words).collect())) == want
    # Small blocks, so that frequent halves are compared part by part.
    monkeypatch.setattr(spelling, "BLOCK", 8)
    assert sorted(map(tuple, spelling.group_variants(words).collect())) == want


def test_words_are_counted_as_written_in_lower_case(spark, monkeypatch):
    """Made-up texts: null, empty and repeated ones, accents, and a text longer than a part."""
    monkeypatch.setattr(spelling, "_PART", 50)
    monkeypatch.setattr(spelling, "_COUNTED", 10)
    texts = [None, "", "  ", "Straße STRASSE Élan élan", "naïve-Naïve naïve" * 3, "kitten sitting ŀatin x1yyyyyyy " * 200, "q" * 3000]
    rows = [(i, t) for i, t in enumerate(texts * 40)] + [(None, "kitten"), (None, "kitten")]
    want = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            want[word[:check % len(word)] + word[check % len(word) + 1:] if check % 7 == 0 else word] += 1
    got = spelling.count_words(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), misspell_every=7)
    assert dict(map(tuple, got.collect())) == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, word string, n long")
    assert spelling.group_variants(spelling.count_words(docs)).collect() == []
