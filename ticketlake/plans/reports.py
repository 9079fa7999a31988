"""Batch reports over the receipt topic export (table ``receipt_messages``).

The dashboard's five reports also work from a stored silver table: given a
``silver_path`` they read that and leave the topic alone.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import baskets, field_profile, prices, reports, silver
from ticketlake.session import run_folder
from ticketlake.sources.tables import overwrite, read_gold, read_silver, write_gold
from ticketlake.sources.topic import read_messages


def spend_by_supermarket_category(spark: SparkSession, tables: str,
                                  gold_path: str | None = None,
                                  silver_path: str | None = None) -> DataFrame:
    """Gold: total line spend and named-item count per supermarket and
    category over all receipts.  Replaces the gold table."""
    gold_path = gold_path or run_folder(spark, "gold")
    summary = silver.spend_summary(read_silver(spark, silver_path)) if silver_path else \
        reports.spend_by_supermarket_category(read_messages(spark, tables))
    write_gold(summary, gold_path)
    return read_gold(spark, gold_path)


def serve_gold_summary(spark: SparkSession, tables: str, gold_path: str | None = None) -> DataFrame:
    """The stored spend summary as written, not re-aggregated.

    Without ``gold_path`` the gold table is first built from ``tables``.  An
    absent or empty table gives no rows with the gold columns.
    """
    if gold_path is None:
        gold_path = run_folder(spark, "gold")
        write_gold(reports.spend_by_supermarket_category(read_messages(spark, tables)), gold_path)
    return read_gold(spark, gold_path)


def tickets_per_month(spark: SparkSession, tables: str, months: list[str] | None = None,
                      silver_path: str | None = None) -> DataFrame:
    """Receipts per printed month, optionally for chosen months only."""
    if silver_path:
        return silver.tickets_per_month(read_silver(spark, silver_path), months)
    return reports.tickets_per_month(read_messages(spark, tables), months)


def distinct_months(spark: SparkSession, tables: str, silver_path: str | None = None) -> DataFrame:
    """Months that have dated receipts, for a month filter."""
    if silver_path:
        return silver.distinct_months(read_silver(spark, silver_path))
    return reports.distinct_months(read_messages(spark, tables))


def spend_by_supermarket(spark: SparkSession, tables: str, silver_path: str | None = None) -> DataFrame:
    """Total of receipt totals per supermarket."""
    if silver_path:
        return silver.spend_by_supermarket(read_silver(spark, silver_path))
    return reports.spend_by_supermarket(read_messages(spark, tables))


def spend_by_supermarket_month(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts and total spent per supermarket and printed month."""
    return reports.spend_by_supermarket_month(read_messages(spark, tables))


def category_distribution(spark: SparkSession, tables: str, silver_path: str | None = None) -> DataFrame:
    """Number and share of items per category."""
    if silver_path:
        return silver.category_distribution(read_silver(spark, silver_path))
    return reports.category_distribution(read_messages(spark, tables))


def item_category_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Category values written on items, counted and checked."""
    return reports.item_category_audit(read_messages(spark, tables))


def unparsed_amounts_report(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per supermarket whose price is missing or unreadable."""
    return reports.unparsed_amounts_report(read_messages(spark, tables))


def spend_by_category_month(spark: SparkSession, tables: str) -> DataFrame:
    """Line spend and item count per category and printed month."""
    return reports.spend_by_category_month(read_messages(spark, tables))


def spend_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Line spend, lines and receipts per item name."""
    return reports.spend_by_product(read_messages(spark, tables))


def receipt_lines(spark: SparkSession, tables: str, lines_path: str | None = None) -> DataFrame:
    """Line-level fact table: one typed row per receipt line.  Writes the
    lines table and returns it as read back."""
    lines_path = lines_path or run_folder(spark, "receipt_lines")
    overwrite(reports.receipt_lines(read_messages(spark, tables)), lines_path)
    return spark.read.parquet(lines_path)


def approx_distinct_products_by_supermarket(spark: SparkSession, tables: str,
                                            rsd: float = 0.01) -> DataFrame:
    """Estimated distinct item names per supermarket."""
    return reports.approx_distinct_products_by_supermarket(read_messages(spark, tables), rsd)


def approx_receipt_total_quantiles(spark: SparkSession, tables: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of receipt totals per supermarket."""
    return reports.approx_receipt_total_quantiles(read_messages(spark, tables), accuracy)


def resent_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts published more than once with byte-identical values."""
    return reports.resent_receipts(read_messages(spark, tables))


def receipt_total_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per receipt: line sum, tax sum, subtotal and total, and whether they agree."""
    return reports.receipt_total_reconciliation(read_messages(spark, tables))


def supermarket_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Supermarket spellings that differ only in case, accents' encoding or spacing."""
    return reports.supermarket_name_variants(read_messages(spark, tables))


def purchase_lag_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Per printed month, how long after the purchase receipts reach the topic."""
    return reports.purchase_lag_by_month(read_messages(spark, tables))


def compare_product_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Median unit price of each product at each supermarket, and what it costs above the cheapest."""
    return prices.compare_product_prices(read_messages(spark, tables))


def price_index_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """How prices move from month to month, over products bought in both months."""
    return prices.price_index_by_month(read_messages(spark, tables))


def products_bought_together(spark: SparkSession, tables: str, min_receipts: int = 2) -> DataFrame:
    """Products repeatedly bought on the same receipt."""
    return baskets.products_bought_together(read_messages(spark, tables), min_receipts)


def receipt_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Keys that receipt messages carry, with the types of their values."""
    return field_profile.receipt_field_profile(read_messages(spark, tables))


def late_receipts_by_supermarket(spark: SparkSession, tables: str, days: int = 30) -> DataFrame:
    """Receipts that reach the topic more than ``days`` days after their printed date, by supermarket."""
    return reports.late_receipts_by_supermarket(read_messages(spark, tables), days)


def price_offers(spark: SparkSession, tables: str, days: int = 90, min_drop: float = 0.2) -> DataFrame:
    """Products sold clearly below what the same supermarket charged in the weeks before."""
    return prices.price_offers(read_messages(spark, tables), days, min_drop)


def basket_savings(spark: SparkSession, tables: str) -> DataFrame:
    """What each receipt's basket would have cost at the supermarket where it is cheapest."""
    return prices.basket_savings(read_messages(spark, tables))


def recover_line_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Line prices, recovered from decimal commas and other amounts where the total is unreadable."""
    return prices.recover_line_prices(read_messages(spark, tables))
