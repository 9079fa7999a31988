"""Transforms and reports over a stored receipt table (silver).

Silver has one row per receipt with ``items`` and ``taxes`` as arrays (or,
in the text layout, as JSON text).  These functions let readers work from
the stored table instead of re-parsing the topic; the reports give the
same answers as their counterparts over messages in ``operators.reports``.
"""

from pyspark.sql import Column, DataFrame, functions as F

from ticketlake.functions.amounts import decimal_amount, double_text
from ticketlake.functions.dates import printed_date, printed_month
from ticketlake.operators.legacy import parse_object_array
from ticketlake.operators.numbering import number_rows
from ticketlake.operators.reports import summarize_spend, with_share
from ticketlake.schemas import ITEMS, RECEIPT_FIELDS, TAXES


def flatten_receipts(parsed: DataFrame) -> DataFrame:
    """Lift the receipt struct of ``parse_messages`` output to columns."""
    keep = [c for c in parsed.columns if c not in ("receipt", "value")]
    return parsed.select(*keep, *[F.col("receipt")[f].alias(f) for f in RECEIPT_FIELDS])


def cast_amounts(df: DataFrame, cols: tuple[str, ...] = ("subtotal", "total")) -> DataFrame:
    """Read text amount columns as doubles; unreadable text such as ``2,99``
    becomes null instead of failing the job."""
    return df.select(*[double_text(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def default_items(receipts: DataFrame) -> DataFrame:
    """A receipt without items gets an empty list; taxes get no default."""
    empty = F.array().cast(receipts.schema["items"].dataType)
    return receipts.withColumn("items", F.coalesce(F.col("items"), empty))


def encode_nested(silver: DataFrame) -> DataFrame:
    """Items and taxes as compact JSON text; null fields are left out and a
    null array stays null."""
    return silver.withColumn("items", F.to_json("items")).withColumn("taxes", F.to_json("taxes"))


def decode_nested(silver_text: DataFrame) -> DataFrame:
    """Items and taxes parsed back from JSON text; text that is not an array
    of objects gives null.  Inverse of ``encode_nested``."""
    return (silver_text.withColumn("items", parse_object_array(F.col("items"), ITEMS))
            .withColumn("taxes", parse_object_array(F.col("taxes"), TAXES)))


def explode_items(silver: DataFrame) -> DataFrame:
    """One row per item with the header repeated and the item's 0-based
    ``position``; receipts with null or empty items give no rows."""
    others = [c for c in silver.columns if c != "items"]
    return silver.select(*others, F.posexplode("items").alias("position", "item"))


def parse_dates(silver: DataFrame) -> DataFrame:
    """Add ``receipt_date``: the printed date when it is a real YYYY-M-D date."""
    return silver.withColumn("receipt_date", printed_date(F.col("date")))


def add_month(df: DataFrame) -> DataFrame:
    """Add ``month`` as ``YYYY-MM`` of ``receipt_date``."""
    return df.withColumn("month", F.date_format("receipt_date", "yyyy-MM"))


def filter_months(df: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Keep the chosen months; by default every known month, so undated
    receipts drop out.  An empty choice gives no rows."""
    if months is None:
        return df.where(F.col("month").isNotNull())
    if not months:
        return df.limit(0)
    return df.where(F.col("month").isin(list(months)))


def item_categories(silver: DataFrame) -> DataFrame:
    """One row per item that has a category, named or not."""
    return (silver.select(F.explode("items.category").alias("category"))
            .where(F.col("category").isNotNull()))


def union_receipts(*frames: DataFrame) -> DataFrame:
    """Concatenate receipt tables by column name, keeping duplicates and
    filling missing columns with null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _amount(c: str) -> Column:
    col = F.col(c)
    return F.when(F.abs(col) < F.lit(float("inf")), col)


def by_month(silver: DataFrame) -> DataFrame:
    """``silver`` with ``month``, dealt so that writing it by month gives few large files.

    Adaptive execution splits a large month over several tasks and puts small ones together, each task about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` large.
    """
    return silver.withColumn("month", printed_month(F.col("date"))).hint("rebalance", "month")


#: The dashboard's charts.
TICKETS, SPEND, ITEMS_SOLD = "tickets_per_month", "spend_by_supermarket", "category_distribution"


def dashboard_charts(silver: DataFrame, months: list[str] | None = None) -> DataFrame:
    """All charts of the dashboard, ``chart, position, label, value``: receipts by month, spend by supermarket and items
    by category, each in its display order from position 1.

    Months ascend, as do supermarkets; categories begin with the most frequent.  ``months`` limits
    the first chart only.  Receipts are read once and give an amount to each chart's labels; the amounts are added up
    before they are shuffled.
    """
    part = lambda chart, label, value: F.struct(F.lit(chart).alias("chart"), label.alias("label"), value.alias("value"))
    month = printed_month(F.col("date"))
    if months is not None:
        month = F.when(month.isin(list(months)), month)
    amounts = F.concat(
        F.array(part(TICKETS, month, F.lit(1.0)), part(SPEND, F.col("supermarket"), F.coalesce(_amount("total"), F.lit(0.0)))),
        F.coalesce(F.transform("items.category", lambda c: part(ITEMS_SOLD, c, F.lit(1.0))), F.array()))
    bars = (silver.select(F.explode(amounts).alias("part")).select("part.*").where(F.col("label").isNotNull())
            .groupBy("chart", "label").agg(F.sum("value").alias("value")))
    largest_first = F.when(F.col("chart") == ITEMS_SOLD, -F.col("value"))
    return number_rows(bars, "chart", [largest_first, F.col("label")]).select(
        "chart", (F.col("place") + 1).alias("position"), "label", "value")


def spend_summary(silver: DataFrame) -> DataFrame:
    """Gold from silver: line spend and named-item count per supermarket and category."""
    lines = explode_items(silver.select("supermarket", "items")).select(
        "supermarket", F.col("item.category").alias("category"),
        decimal_amount(F.col("item.total_price")).alias("price"),
        F.col("item.name").isNotNull().alias("named"))
    return summarize_spend(lines)


def tickets_per_month(silver: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Receipts per printed month from silver, optionally for chosen months."""
    dated = filter_months(add_month(parse_dates(silver.select("date"))), months)
    return dated.groupBy("month").agg(F.count(F.lit(1)).alias("ticket_count"))


def distinct_months(silver: DataFrame) -> DataFrame:
    """Months with dated receipts, from silver."""
    return filter_months(add_month(parse_dates(silver.select("date")))).select("month").distinct()


def spend_by_supermarket(silver: DataFrame) -> DataFrame:
    """Sum of finite receipt totals per named supermarket, 0.0 when none.

    Silver holds totals as doubles, so NaN and infinities are the missing
    ones here."""
    named = silver.where(F.col("supermarket").isNotNull())
    return named.groupBy("supermarket").agg(F.coalesce(F.sum(_amount("total")), F.lit(0.0)).alias("total"))


def category_distribution(silver: DataFrame) -> DataFrame:
    """Number and share of items per category, from silver."""
    counts = item_categories(silver).groupBy("category").agg(F.count(F.lit(1)).alias("item_count"))
    return with_share(counts)
