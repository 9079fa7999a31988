"""Dashboard reports kept current as receipt messages arrive.

Each is a streaming aggregation in complete mode whose state holds one row
per output key (month, supermarket, category), and whose whole result
replaces the report table after each update.  A receipt arriving long
after its printed date still counts under that month: there is no
watermark, because the reports are keyed by the printed date, not by
arrival time, and must never drop late receipts.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ticketlake.operators import enrichment, reports
from ticketlake.schemas import CATEGORY_KEYWORD, ITEMS, POSITION
from ticketlake.session import run_folder
from ticketlake.sources.tables import read_or_empty, read_table
from ticketlake.sources.topic import stream_messages
from ticketlake.streaming.sinks import (
    batch_folder_writer,
    read_batch_folders,
    rewrite_table,
    start_foreach,
)


def start_tickets_per_month(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None):
    counts = reports.tickets_per_month(messages)
    return start_foreach(counts, rewrite_table(path), checkpoint, trigger, mode="complete")


def start_spend_by_supermarket(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None):
    totals = reports.spend_by_supermarket(messages)
    return start_foreach(totals, rewrite_table(path), checkpoint, trigger, mode="complete")


def start_category_distribution(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None):
    counts = reports.category_counts(messages)
    return start_foreach(counts, rewrite_table(path, reports.with_share), checkpoint, trigger, mode="complete")


def start_categorize_items(messages: DataFrame, keywords: DataFrame, path: str, checkpoint: str,
                           trigger: str | None = None):
    """Append receipts with keyword-labelled items, one folder per batch.

    The labels need a join and a regroup per receipt, so they are computed
    inside each micro-batch on the batch's distinct names.
    """
    receipts = enrichment.receipt_objects_items(messages)

    def label(batch: DataFrame) -> DataFrame:
        names = (batch.select(F.explode("items.name").alias("name"))
                 .where(F.col("name").isNotNull()).distinct())
        labels = enrichment.keyword_labels(names, keywords)
        return enrichment.attach_labels(batch, labels, POSITION)

    return start_foreach(receipts, batch_folder_writer(path, label), checkpoint, trigger)


_MONTH_COUNTS = T.StructType([T.StructField("month", T.StringType()),
                              T.StructField("ticket_count", T.LongType())])
_SUPERMARKET_TOTALS = T.StructType([T.StructField("supermarket", T.StringType()),
                                    T.StructField("total", T.DoubleType())])
_CATEGORY_SHARES = T.StructType([T.StructField("category", T.StringType()),
                                 T.StructField("item_count", T.LongType()),
                                 T.StructField("share", T.DoubleType())])
_CATEGORISED = T.StructType([T.StructField("topic", T.StringType()),
                             T.StructField("partition", T.IntegerType()),
                             T.StructField("offset", T.LongType()),
                             T.StructField("items", ITEMS)])


def _once(spark: SparkSession, tables: str, job: str, start, schema) -> DataFrame:
    root = run_folder(spark, job)
    start(stream_messages(spark, tables), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return read_or_empty(spark, f"{root}/out", schema)


def stream_tickets_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts per printed month, kept current from the message stream."""
    return _once(spark, tables, "stream_tickets_per_month", start_tickets_per_month, _MONTH_COUNTS)


def stream_spend_by_supermarket(spark: SparkSession, tables: str) -> DataFrame:
    """Total of receipt totals per supermarket, kept current."""
    return _once(spark, tables, "stream_spend_by_supermarket", start_spend_by_supermarket,
                 _SUPERMARKET_TOTALS)


def stream_category_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count and share of items per category, kept current."""
    return _once(spark, tables, "stream_category_distribution", start_category_distribution,
                 _CATEGORY_SHARES)


def stream_categorize_items(spark: SparkSession, tables: str) -> DataFrame:
    """Categorise the items of arriving messages and append the receipts."""
    root = run_folder(spark, "stream_categorize_items")
    keywords = read_table(spark, tables, "category_keywords", CATEGORY_KEYWORD)
    start_categorize_items(stream_messages(spark, tables), keywords, f"{root}/out",
                           f"{root}/checkpoint").awaitTermination()
    return read_batch_folders(spark, f"{root}/out", _CATEGORISED)
