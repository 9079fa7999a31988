"""Batch categorisation jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import enrichment, prices
from ticketlake.schemas import CATEGORY_KEYWORD, CATEGORY_REPLY
from ticketlake.sources.tables import read_table
from ticketlake.sources.topic import read_messages


def _keywords(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "category_keywords", CATEGORY_KEYWORD)


def _category_replies(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "category_replies", CATEGORY_REPLY)


def validate_category(spark: SparkSession, tables: str) -> DataFrame:
    """Classifier replies with their label: one of the 14 categories, else Otros."""
    return enrichment.validate_labels(_category_replies(spark, tables))


def category_reply_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How often each classifier model answers with a valid category."""
    return enrichment.category_reply_audit(_category_replies(spark, tables))


def categorize_products(spark: SparkSession, tables: str) -> DataFrame:
    """Keyword label of every distinct item name in the receipts."""
    return enrichment.categorize_products(read_messages(spark, tables), _keywords(spark, tables))


def attach_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts with every item's category replaced by its keyword label."""
    return enrichment.attach_categories(read_messages(spark, tables), _keywords(spark, tables))


def categorize_products_learned(spark: SparkSession, tables: str) -> DataFrame:
    """Categories learned from classifier replies, predicted for every
    distinct item name in the receipts."""
    names = enrichment.item_names(read_messages(spark, tables))
    return enrichment.learn_categories(_category_replies(spark, tables), names)


def categorize_products_with_model(spark: SparkSession, tables: str,
                                   make_classifier: Callable[[], Callable]) -> DataFrame:
    """Distinct item names labelled by a caller-supplied classifier."""
    names = enrichment.item_names(read_messages(spark, tables))
    return enrichment.categorize_with_model(names, make_classifier)


def lexicon_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """How far the keyword lexicon agrees with the classifier, category by category."""
    return enrichment.lexicon_agreement(_category_replies(spark, tables), _keywords(spark, tables))


def recommend_cheaper_alternatives(spark: SparkSession, tables: str) -> DataFrame:
    """Similar products that cost less, for each product bought."""
    return prices.recommend_cheaper_alternatives(read_messages(spark, tables), _keywords(spark, tables))
