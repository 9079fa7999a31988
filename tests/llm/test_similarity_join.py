"""Near copies against a comparison of all pairs."""

import random
import re

import pyarrow as pa

from ticketlake.llm import similarity_join
from ticketlake.llm.components import connected_components
from ticketlake.llm.similarity_join import near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size=3):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(rows, size=3, percent=90):
    sets = [shingles(t, size) for _, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(rows[i][0]), find(rows[j][0])
                root[max(x, y)] = min(x, y)
    return sorted((i, len(s), find(i)) for (i, _), s in zip(rows, sets))


def altered(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"neu{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_all_pairs(spark):
    """Texts made up for the test: altered copies of a few texts, short and odd ones."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)] + ["Überall", "ÉTÉ", "x y"]
    texts = []
    for _ in range(8):
        base = [rng.choice(vocabulary) for _ in range(rng.choice((20, 60, 150, 400)))]
        texts += [altered(rng, base, rng.choice((0, 0, 1, 1, 2, 3, 5))) for _ in range(25)]
    texts += [None, "", "  \n", "one", "ONE", "one two", "One  Two", "a b c", "a b c d", "x " * 5000, "x " * 4000]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert sorted(tuple(r) for r in got.collect()) == brute(rows)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, n long, token string")
    assert near_copies(empty).collect() == []
    rows = [(1, "a b c d", 5, "t"), (None, "a b c d", 5, "t"), (2, "a b c d", 5, "t"), (2, "a b c d", 5, "t")]
    got = near_copies(spark.createDataFrame(rows, empty.schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 2, 1), (2, 2, 1), (2, 2, 1), (None, 2, None)], key=str)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 900), (900, 700), (None, 3), (4, 4)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 700: 500, 900: 500}


def test_large_batches_are_worked_on_in_parts(monkeypatch):
    """Made-up texts of a megabyte each: the sets are those of single texts, and few texts are hashed at once."""
    texts = pa.array([f"{i} " * (1 << 19) if i % 4 else None for i in range(1, 10)])
    want = [next(similarity_join.shingle_sets(texts.slice(i, 1), 3)).tolist() for i in range(len(texts))]
    sizes, hashed = [], similarity_join._shingles
    monkeypatch.setattr(similarity_join, "_shingles", lambda part, size: sizes.append(part.nbytes) or hashed(part, size))
    assert [s.tolist() for s in similarity_join.shingle_sets(texts, 3)] == want
    assert max(sizes) < 6 << 20
