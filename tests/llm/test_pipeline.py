"""The stages of the corpus pipeline on a few documents.

The documents, the benchmark item and the password are made up for the test.
"""

import os

import corpus_pipeline


def test_null_and_repeated_ids(spark, scratch):
    """Only the row with a benchmark passage goes, and one row of each group of copies stays."""
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(i, text) for i in (None, 5) for text in (f"on {i} see {passage} or {i} too", f"clean {i}", f"copy {i} of a text", f"copy {i} of a text")]
    spark.createDataFrame(rows + [(6, "copy None of a text")], "doc_id long, text string").repartition(3).write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    kept = lambda stage: sorted((str(r.doc_id), r.text) for r in stage(spark, docs, scratch).collect())
    assert kept(corpus_pipeline.keep_unseen_text) == sorted((str(i), t) for i, t in [*rows, (6, rows[2][1])] if passage not in t)
    once = {(str(i), t) for i, t in rows if t != rows[2][1]} | {("6", rows[2][1])}
    assert kept(corpus_pipeline.keep_one_of_each) == sorted(once)


def test_unlabelled_documents(spark, scratch):
    texts = [(1, "some words", None), (2, "123 ...", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, scratch).collect()) == [1, 4]


def test_columns_of_any_name_come_through_unchanged(spark, scratch):
    """Made-up documents in two languages, with columns named like those that the stages add; one has the wrong label."""
    names = ["score", "file", "row", "spans", "languages", "lang_pred", "place", "a.b"]
    texts = [("xx", "bala kosen midor tupi"), ("yy", "WRXY zzqw qqwv vvxy"), ("yy", "bala kosen tupi midor bala"), (None, "qqwv wrxy")]
    rows = [(i, t * 9, lang, "s", 5, *[f"{n} {i}" for n in names]) for i, (lang, t) in enumerate(texts * 6 + texts[:2] * 40)]
    columns = ", ".join(f"`{n}` string" for n in names)
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {columns}").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, "nothing in common")], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns, name
        found = {r.doc_id: r for r in kept.collect()}
        assert found and all(r[n] == f"{n} {i}" for i, r in found.items() for n in names), name
        if stage is corpus_pipeline.keep_languages:
            assert set(found) == {r[0] for r in rows if r[2] != "yy" or "WRXY" in r[1]}


def test_an_empty_table(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_stages_keep_clean_documents(spark, scratch):
    words = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "re") for b in ("la", "sen", "dor", "pi", "vek", "zu")]
    passage = " ".join(words[:12])
    texts = {1: " ".join(words), 2: " ".join(words) + " ", 3: " ".join(reversed(words)), 4: "123 ... 456", 5: None,
             6: f"before {passage} after", 7: "password=abcdefgh12345678 " + " ".join(words[::3]), 8: "kola"}
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, "before " + passage)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs, kept = spark.read.parquet(os.path.join(scratch, "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, scratch)
        assert docs.columns == before.columns, name
        docs.write.parquet(os.path.join(scratch, str(len(kept))))
        docs = spark.read.parquet(os.path.join(scratch, str(len(kept))))
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [[1, 2, 3, 6, 7, 8], [1, 3, 6, 7, 8], [3, 7, 8], [3, 7, 8]]
    assert docs.where("doc_id = 7").first().text.startswith("[SECRET] bala")
    encoded = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in encoded} == {3, 7, 8} and all(r.restored for r in encoded)
