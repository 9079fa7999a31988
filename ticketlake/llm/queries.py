"""The operators over the tables of a folder, with production settings."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ticketlake.llm import (decontamination, html_text, language_id, language_model, manifest, minhash, piece_sampling, secrets,
                            similarity_join, spelling, top_vectors, toxicity, url_filter)
from ticketlake.session import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _remainder(id_col: str, divisor: int) -> Column:
    """The id's share of the rows: the checksum of its text, by remainder."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % divisor


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents; a fifth of them is held out from the model."""
    scored = language_model.score_texts(_table(spark, folder, "documents"), _remainder("doc_id", 5) != 1)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder("doc_id", 3) == 1
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose word-triple sets overlap by 90% or more."""
    return similarity_join.near_copies(_table(spark, folder, "documents"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' words that repeat ten or more consecutive words of a benchmark item."""
    found = decontamination.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items", "spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", top_vectors.quantised(F.col("embedding")).alias("vector"))
    found = top_vectors.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
    return found.select("query_id", "rank", "vec_id", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 5) == 0
    labels = _table(spark, folder, "labels").where(~held_out)
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(docs, labels))
    found = toxicity.score_toxicity(docs.withColumn("held_out", held_out), lexicon, ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")


#: Rules for parts of the web; the longest that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words in a host's name that put it on the block list.
SPAM_WORDS = ["ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx"]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their url: by rule, else unless the host's name is one of a spammer."""
    shared_folder(spark)
    pages = _table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(URL_RULES.items()), "key string, verdict string")
    judged = url_filter.judge_urls(pages, rules)
    spam = F.arrays_overlap(F.split("host", "[.-]"), F.lit(SPAM_WORDS))
    judged = url_filter.with_membership(judged, "host", judged.where(spam).select(F.col("host").alias("key")).distinct())
    verdict = F.coalesce("verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "listed")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as counts and as spans."""
    docs = _table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"] < len(secrets.PATTERNS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    kinds = F.array(*map(F.lit, secrets.KINDS))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    return docs.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                       F.sha2(text(base), 256).alias("base_sha256"), text("found").alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, with its layout."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def sampled_pieces(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Two segmentations of every document, and whether decoding each restores the text.

    The vocabulary is that of ``vocabulary_file``, or of ``piece_bpe_32k.model`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    return encoded_twice(_table(spark, folder, "documents"), vocabulary_file)


def encoded_twice(docs: DataFrame, vocabulary_file: str | None = None, **options) -> DataFrame:
    """``doc_id, sample, pieces, log_prob, inclusion, restored`` for documents."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.sample_pieces(docs, piece_sampling.read_vocabulary(path), ["doc_id"], **options)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest and proof in the table's Merkle tree, and whether the proof still holds.

    Documents whose id's checksum is divisible by 3 are checked with their text in lower case, as a change
    that the tree has to notice.
    """
    docs = _table(spark, folder, "documents")
    digest = lambda text: manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"),
                         F.when(_remainder("doc_id", 3) == 0, digest(lowered)).alias("changed"))
    proved = manifest.prove_rows(leaves, keep=("changed",))
    folded = manifest.fold(F.coalesce("changed", "leaf"), F.col("siblings"))
    return (proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("siblings")).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with the more frequent word they are a variant of; one word in 97 of each document is misspelt."""
    return spelling.group_variants(spelling.count_words(_table(spark, folder, "documents"), misspell_every=97))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of four-word runs overlap by 80% or more; the smallest id of each is kept."""
    found = minhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
