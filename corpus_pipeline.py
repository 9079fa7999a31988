"""From raw documents to encoded training data, in five stages.

Each stage takes the documents that the stage before it kept, as a table with
the columns of ``documents``, and passes on what it keeps.  Stages are written as
Parquet in the cluster's shared folder, so a lost executor never repeats more
than one stage, and every stage starts from data at rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ticketlake.llm import decontamination, language_id, queries, secrets, similarity_join
from ticketlake.operators.numbering import number_rows
from ticketlake.session import run_folder


def _plain(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named by their place, so that no further column clashes with one of them, and each new name."""
    names = {name: f"column{place}" for place, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _with_rows(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``_plain`` stored ``docs`` with ``row``, a number of each row's own, as ids can be null or repeated.

    It comes from the row's file and its place there, so it is the same whenever it is computed.
    """
    plain, names = _plain(docs)
    placed = plain.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place_in_file"))
    files = number_rows(placed.select("file", F.lit(0).alias("all")).distinct(), "all", ["file"])
    first = files.select("file", F.shiftleft("place", 40).alias("first"))
    # One short row for each file of a stage, which has no more files than its last step had tasks.
    return placed.join(F.broadcast(first), "file").select(*plain.columns, (F.col("first") + F.col("place_in_file")).alias("row")), names


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mainly in the language that they are labelled with, by their estimated proportions.

    Those without a label stay in any language.  Texts without any letter go.  Where no document is labelled, there is no
    language to know, and all texts with a letter stay.
    """
    model = language_id.learn_languages(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    plain, names = _plain(docs)
    found = language_id.identify_languages(plain, model, text_col=names["text"])
    labelled = F.coalesce(F.col(names["lang"]), F.col("lang_pred"))
    return found.where((F.col("lang_pred") != "und") & (F.col("lang_pred") == labelled)).select(*names.values()).toDF(*names)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; null ids come last.

    Near copies share 80% of their runs of five words.
    """
    rows, names = _with_rows(docs)
    groups = similarity_join.near_copies(rows, id_col="row", text_col=names["text"], shingle_words=5, percent=80)
    doc_id = F.col(names["doc_id"])
    first = F.min(F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")).alias("first")
    kept = groups.join(rows.select("row", doc_id), "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select(*names.values()).toDF(*names)


def keep_unseen_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words from a benchmark."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows, names = _with_rows(docs)
    found = decontamination.benchmark_overlaps(rows, items, id_col="row", text_col=names["text"])
    return rows.join(found.where("n_hit > 0").select("row"), "row", "left_anti").select(*names.values()).toDF(*names)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    plain, names = _plain(docs)
    text = F.col(names["text"])
    masked = (plain.withColumn("spans", secrets.secret_spans(text)).withColumn(names["text"], secrets.masked(text, F.col("spans")))
              .drop("spans").toDF(*names))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two segmentations of each document into vocabulary pieces."""
    # Executors still hold memory from the stages before.
    return queries.encoded_twice(docs, part_bytes=1 << 18)


STAGES = [
    ("language identification", keep_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen_text),
    ("secret scan", mask_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the encoded documents."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, sf_dir)
        kept.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{number}")
    return docs
