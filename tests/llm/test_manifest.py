"""Merkle proofs against a tree built node by node."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from ticketlake.llm import manifest

SCHEMA = "doc_id long, lang string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root, and for each node its siblings as one text."""
    siblings, groups = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for member in groups[i]:
                    siblings[member] += "".join(nodes[j] for j in run if j != i)
        groups = [[m for i in run for m in groups[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def brute(rows):
    langs = defaultdict(list)
    for row in rows:
        langs[row[1]].append((row[0] is not None, row[0] or 0, leaf(row), row))
    order = sorted(langs, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([r[2] for r in sorted(langs[lang], key=lambda r: r[:3])]) for lang in order}
    root, above = tree([trees[lang][0] for lang in order])
    out = []
    for lang, upper in zip(order, above):
        for (_, _, node, row), own in zip(sorted(langs[lang], key=lambda r: r[:3]), trees[lang][1]):
            out.append((row[0], node, trees[lang][0], root, digest(own + upper)))
    return sorted(out, key=str)


def proved(spark, rows, partitions=5):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    found = manifest.prove_rows(docs.withColumn("leaf", manifest.row_digest(*map(F.col, docs.columns))))
    return found.withColumns({"proof": manifest.proof_digest(F.col("siblings")),
                              "folded": manifest.fold(F.col("leaf"), F.col("siblings")),
                              "wrong": manifest.fold(F.sha2("leaf", 256), F.col("siblings"))}).collect()


def test_proofs_equal_those_of_a_plain_tree(spark):
    """Languages of 1 to 5000 rows, a null one, and rows with null or repeated ids."""
    rows = [(i * 7, "en", f"Text {i}") for i in range(5000)] + [(i, "fr", "é") for i in range(513)]
    rows += [(i, "de", "") for i in range(512)] + [(i, "it", None) for i in range(9)] + [(3, "es", "one"), (4, None, "x")]
    rows += [(5, "sv", "a"), (5, "sv", "b"), (5, "sv", "b"), (None, "sv", "c"), (None, "sv", None), (1, "", "empty")]
    rows += [(i, f"l{i:02}", "many languages") for i in range(20)]
    found = proved(spark, rows)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found), key=str) == brute(rows)
    assert all(r.folded == r.root and r.wrong != r.root for r in found)


def test_a_single_row_and_no_row(spark):
    assert proved(spark, []) == []
    [row] = proved(spark, [(1, "en", "a")])
    assert row.root == row.subroot == row.leaf == leaf((1, "en", "a"))
    assert row.proof == digest("")
