"""Jobs over the older receipt table and the combined receipt table."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import display, legacy, receipts
from ticketlake.schemas import LEGACY
from ticketlake.session import run_folder
from ticketlake.sources.tables import append, overwrite, read_or_empty, read_table, spread
from ticketlake.sources.topic import publish, read_messages
from ticketlake.sources.versions import replace_table


def _legacy(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "legacy_receipts", LEGACY))


def migrate_legacy_silver(spark: SparkSession, tables: str, silver_path: str | None = None) -> DataFrame:
    """Append the legacy table, converted to the current layout, to silver."""
    silver_path = silver_path or run_folder(spark, "silver_legacy")
    append(legacy.migrate_legacy(_legacy(spark, tables)), silver_path)
    return spark.read.parquet(silver_path)


def publish_receipts(spark: SparkSession, tables: str, sink_format: str = "parquet",
                     sink_path: str | None = None,
                     sink_options: dict[str, str] | None = None) -> DataFrame:
    """Republish legacy receipts as ``(key, value)`` topic messages.

    With a file format the messages are appended under ``sink_path`` and
    returned as read back; with ``kafka`` they go to the topic.
    """
    messages = legacy.legacy_messages(_legacy(spark, tables))
    if sink_format == "kafka":
        publish(messages, "kafka", options=sink_options)
        return messages
    sink_path = sink_path or run_folder(spark, "published")
    publish(messages, sink_format, sink_path, options=sink_options)
    return spark.read.format(sink_format).schema("key string, value string").load(sink_path)


def dashboard_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Receipt listing over the legacy table: items and taxes as text lines,
    all-null columns dropped."""
    return display.listing_from_text(_legacy(spark, tables))


def dashboard_listing_live(spark: SparkSession, tables: str) -> DataFrame:
    """Receipt listing over silver built from the topic."""
    silver = receipts.to_silver(read_messages(spark, tables)).drop("is_corrupt")
    return display.listing_from_arrays(silver)


def all_receipts(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write topic silver and migrated legacy receipts as one table."""
    path = path or run_folder(spark, "all_receipts")
    combined = legacy.all_receipts(receipts.to_silver(read_messages(spark, tables)),
                                   legacy.migrate_legacy(_legacy(spark, tables)))
    overwrite(combined, path)
    return spark.read.parquet(path)


def combined_spend_by_supermarket_category(spark: SparkSession, tables: str) -> DataFrame:
    """Spend per supermarket and category over topic and legacy receipts."""
    combined = legacy.all_receipts(receipts.to_silver(read_messages(spark, tables)),
                                   legacy.migrate_legacy(_legacy(spark, tables)))
    return legacy.spend_from_receipts(combined)


def unique_receipts(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write topic and legacy receipts as one table that holds each receipt once."""
    path = path or run_folder(spark, "unique_receipts")
    combined = legacy.all_receipts(receipts.to_silver(read_messages(spark, tables)),
                                   legacy.migrate_legacy(_legacy(spark, tables)))
    unique = legacy.unique_receipts(combined)
    replace_table(unique, path)
    return read_or_empty(spark, path, unique.schema)
