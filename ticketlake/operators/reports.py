"""Reports over receipt messages.

Every report reads the topic's shape (``key, value, topic, partition,
offset, timestamp``), parses each message once, projects the few fields it
needs, drops repeated positions and aggregates.  Aggregations are plain
``groupBy().agg()``: Spark combines map-side before the shuffle, so a
supermarket holding a third of all receipts costs one partial row per task,
not a hot reducer.  The functions work on streaming DataFrames too, except
where noted.
"""

from pyspark.sql import DataFrame, functions as F

from ticketlake.functions.amounts import decimal_amount
from ticketlake.functions.categories import valid_category
from ticketlake.functions.dates import printed_date, printed_month
from ticketlake.functions.json_text import is_json_object
from ticketlake.functions.text import nfc_lower
from ticketlake.operators.receipts import distinct_positions, receipt_headers, receipt_items
from ticketlake.schemas import POSITION


def spend_lines(messages: DataFrame) -> DataFrame:
    """Item lines for spend summaries: supermarket, category, price, named."""
    return receipt_items(messages, ["supermarket"], {
        "category": lambda i: i["category"],
        "price": lambda i: decimal_amount(i["total_price"]),
        "named": lambda i: i["name"].isNotNull(),
    }).select(
        "supermarket",
        F.col("item.category").alias("category"),
        F.col("item.price").alias("price"),
        F.col("item.named").alias("named"),
    )


def summarize_spend(lines: DataFrame) -> DataFrame:
    """Gold: line spend and named-item count per supermarket and category.

    Keys compare as written and null is its own group.  ``total_spent`` is
    null for a group without a readable price.
    """
    return lines.groupBy("supermarket", "category").agg(
        F.sum("price").alias("total_spent"),
        F.count_if(F.coalesce(F.col("named"), F.lit(False))).cast("long").alias("num_items"),
    )


def spend_by_supermarket_category(messages: DataFrame) -> DataFrame:
    """Total line spend and named-item count per supermarket and category."""
    return summarize_spend(spend_lines(messages))


def receipt_months(messages: DataFrame) -> DataFrame:
    """One row per receipt (message holding one JSON object) with its month."""
    return receipt_headers(messages, {"month": lambda r: printed_month(r["date"])})


def tickets_per_month(messages: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Receipts per month of their printed date.

    ``months`` restricts the result to the chosen ``YYYY-MM`` months; by
    default every month that occurs.  Undated receipts never count and an
    empty choice gives no rows.
    """
    dated = receipt_months(messages).where(F.col("month").isNotNull())
    if months is not None:
        dated = dated.where(F.col("month").isin(list(months))) if months else dated.limit(0)
    return dated.groupBy("month").agg(F.count(F.lit(1)).alias("ticket_count"))


def distinct_months(messages: DataFrame) -> DataFrame:
    """The calendar months that have dated receipts."""
    return receipt_months(messages).where(F.col("month").isNotNull()).select("month").distinct()


def spend_by_supermarket(messages: DataFrame) -> DataFrame:
    """Sum of receipt totals per non-null supermarket; 0.0 when none is readable."""
    receipts = receipt_headers(messages, {
        "supermarket": lambda r: r["supermarket"],
        "total": lambda r: decimal_amount(r["total"]),
    }).where(F.col("supermarket").isNotNull())
    return receipts.groupBy("supermarket").agg(
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"))


def spend_by_supermarket_month(messages: DataFrame) -> DataFrame:
    """Receipts and total spent per supermarket and printed month."""
    receipts = receipt_headers(messages, {
        "supermarket": lambda r: r["supermarket"],
        "month": lambda r: printed_month(r["date"]),
        "total": lambda r: decimal_amount(r["total"]),
    }).where(F.col("supermarket").isNotNull() & F.col("month").isNotNull())
    return receipts.groupBy("supermarket", "month").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
    )


def category_counts(messages: DataFrame) -> DataFrame:
    """Items per category as written; items without a category are left out."""
    items = receipt_items(messages, [], {"category": lambda i: i["category"]})
    return (items.where(F.col("item.category").isNotNull())
            .groupBy(F.col("item.category").alias("category"))
            .agg(F.count(F.lit(1)).alias("item_count")))


def with_share(counts: DataFrame) -> DataFrame:
    """Add ``share``: item_count over the total of all rows (batch only).

    Categories are free text, so their number has no bound: each task divides
    its own by the one total, which is summed from the same exchange.
    """
    total = counts.agg(F.sum("item_count")).scalar()
    return counts.withColumn("share", F.col("item_count") / total)


def category_distribution(messages: DataFrame) -> DataFrame:
    """Number and share of items per category, as the category pie shows."""
    return with_share(category_counts(messages))


def item_category_audit(messages: DataFrame) -> DataFrame:
    """Items per category value as written, and whether it is a valid category."""
    items = receipt_items(messages, [], {"category": lambda i: i["category"]})
    return (items.groupBy(F.col("item.category").alias("category"))
            .agg(F.count(F.lit(1)).alias("n_items"))
            .withColumn("valid", valid_category(F.col("category"))))


def unparsed_amounts_report(messages: DataFrame) -> DataFrame:
    """Per supermarket: items, items without a price, items whose price text
    is not a finite decimal number."""
    items = receipt_items(messages, ["supermarket"], {
        "raw": lambda i: i["total_price"],
        "price": lambda i: decimal_amount(i["total_price"]),
    })
    raw, price = F.col("item.raw"), F.col("item.price")
    return items.groupBy("supermarket").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(raw.isNull()).cast("long").alias("n_missing"),
        F.count_if(raw.isNotNull() & price.isNull()).cast("long").alias("n_unreadable"),
    )


def spend_by_category_month(messages: DataFrame) -> DataFrame:
    """Line spend and named-item count per category and printed month."""
    items = receipt_items(messages, ["date"], {
        "category": lambda i: i["category"],
        "price": lambda i: decimal_amount(i["total_price"]),
        "named": lambda i: i["name"].isNotNull(),
    })
    dated = items.withColumn("month", printed_month(F.col("date"))).where(F.col("month").isNotNull())
    return dated.groupBy(F.col("item.category").alias("category"), "month").agg(
        F.sum("item.price").alias("total_spent"),
        F.count_if(F.coalesce(F.col("item.named"), F.lit(False))).cast("long").alias("num_items"),
    )


def spend_by_product(messages: DataFrame) -> DataFrame:
    """Line spend, lines and receipts per item name.

    Aggregated in two steps, first per (name, message) and then per name, so
    the distinct-receipt count needs no distinct aggregate over raw lines.
    """
    items = receipt_items(messages, [], {
        "name": lambda i: i["name"],
        "price": lambda i: decimal_amount(i["total_price"]),
    }).where(F.col("item.name").isNotNull())
    per_receipt = items.groupBy(F.col("item.name").alias("name"), *POSITION).agg(
        F.sum("item.price").alias("spent"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_receipt.groupBy("name").agg(
        F.sum("spent").alias("total_spent"),
        F.sum("lines").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_receipts"),
    )


def receipt_lines(messages: DataFrame) -> DataFrame:
    """One typed row per receipt line with its receipt's header."""
    amounts = ["quantity", "unit_price", "total_price", "discount", "original_price"]
    fields = {"name": lambda i: i["name"], "category": lambda i: i["category"]}
    for a in amounts:
        fields[a] = (lambda i, a=a: decimal_amount(i[a]))
    items = receipt_items(messages, ["ticket_id", "supermarket", "date"], fields, with_position=True)
    return items.select(
        *POSITION, F.col("position").cast("int").alias("position"), "ticket_id", "supermarket", "date",
        F.col("item.name").alias("name"), F.col("item.category").alias("category"),
        *[F.col("item." + a).alias(a) for a in amounts],
    )


def approx_distinct_products_by_supermarket(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct item names per supermarket.

    With relative standard deviation ``rsd`` = 1% the 5% error bound is five
    standard deviations; small counts are exact.  Sketches merge map-side, so
    the shuffle is one sketch per task and supermarket.
    """
    items = receipt_items(messages, ["supermarket"], {"name": lambda i: i["name"]})
    return items.groupBy("supermarket").agg(
        F.approx_count_distinct("item.name", rsd).alias("n_products"))


def approx_receipt_total_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact receipt count and approximate median and 90th percentile of
    readable totals per supermarket (rank error about 1/accuracy)."""
    receipts = receipt_headers(messages, {
        "supermarket": lambda r: r["supermarket"],
        "total": lambda r: decimal_amount(r["total"]),
    }).where(F.col("supermarket").isNotNull() & F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return receipts.groupBy("supermarket").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("supermarket", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def resent_receipts(messages: DataFrame) -> DataFrame:
    """Receipt values published in two or more messages, byte for byte.

    Messages are grouped by the SHA-256 of their value, so the shuffle
    carries a 64-character id instead of the receipt bytes.  Keys are
    collected as a set (merged map-side), sorted ascending.
    """
    text = F.col("value").cast("string")
    tagged = messages.select(*POSITION, "key", "timestamp", is_json_object(text).alias("_object"),
                             F.sha2(F.col("value"), 256).alias("value_sha256"))
    return (
        distinct_positions(tagged)
        .where(F.col("_object"))
        .groupBy("value_sha256")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.array_sort(F.collect_set("key")).alias("keys"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("n_messages") >= 2)
    )


def _sum_amounts(elements, field: str):
    """Sum of the readable amounts of one field over an array, null when none is readable."""
    amounts = F.transform(elements, lambda e: decimal_amount(e[field]))
    readable = F.filter(amounts, lambda a: a.isNotNull())
    return F.when(F.size(readable) > 0, F.aggregate(readable, F.lit(0.0), lambda acc, a: acc + a))


def receipt_total_reconciliation(messages: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per receipt: readable line sum, tax sum, printed subtotal and total, and
    whether they agree within ``tolerance``.

    ``lines_match_subtotal`` compares the line sum with the subtotal;
    ``total_matches`` compares the total with subtotal plus taxes.  Either is
    null when a side is unreadable.  Sums are array functions inside the row,
    so the only shuffle is the de-duplication of positions.
    """
    def delta_ok(a, b):
        return F.when(a.isNotNull() & b.isNotNull(), F.round(F.abs(a - b), 6) <= F.lit(tolerance))

    receipts = receipt_headers(messages, {
        "supermarket": lambda r: r["supermarket"],
        "n_items": lambda r: F.coalesce(F.size(r["items"]), F.lit(0)),
        "line_total": lambda r: _sum_amounts(r["items"], "total_price"),
        "tax_total": lambda r: _sum_amounts(r["taxes"], "amount"),
        "subtotal": lambda r: decimal_amount(r["subtotal"]),
        "total": lambda r: decimal_amount(r["total"]),
    })
    return receipts.select(
        *POSITION, "supermarket", "n_items", "line_total", "tax_total", "subtotal", "total",
        delta_ok(F.col("line_total"), F.col("subtotal")).alias("lines_match_subtotal"),
        delta_ok(F.col("total"), F.col("subtotal") + F.coalesce(F.col("tax_total"), F.lit(0.0)))
        .alias("total_matches"),
    )


def supermarket_name_variants(messages: DataFrame) -> DataFrame:
    """Supermarket names grouped by spelling: lower-cased NFC text with runs of
    white space collapsed and the ends trimmed.

    One row per normalised name with more than one written variant: the
    variants sorted, how many receipts each spelling has in total, and the
    receipts per variant.  Names are counted first (map-side), so only the
    distinct spellings reach the normalising step.
    """
    receipts = receipt_headers(messages, {"supermarket": lambda r: r["supermarket"]}) \
        .where(F.col("supermarket").isNotNull())
    per_name = receipts.groupBy("supermarket").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_name.withColumn(
        "normalized", F.trim(F.regexp_replace(nfc_lower(F.col("supermarket")), "(?U)\\s+", " ")))
    grouped = keyed.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n").alias("n_receipts"),
        F.array_sort(F.collect_list(F.struct(F.col("supermarket").alias("name"),
                                             F.col("n").alias("receipts")))).alias("variants"),
    )
    return grouped.where(F.col("n_variants") > 1)


def _micros_late():
    """From the start of the printed ``day``, read as a UTC day whatever the session's zone, to the record time."""
    return F.unix_micros("timestamp") - F.unix_date("day").cast("long") * F.lit(86_400_000_000)


def purchase_lag_by_month(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per printed month: how long after the purchase receipts reach the topic.

    The lag is the record time minus the start (UTC) of the printed date, in
    hours (negative when a record time precedes its printed date).
    ``p50_hours`` and ``p90_hours`` are approximate percentiles (rank error
    about 1/accuracy); ``max_hours`` and ``late_over_30d`` (receipts more
    than 30 days late) are exact.  This sizes how far back late data reaches,
    which is why the streaming reports keep no watermark.
    """
    timed = receipt_headers(messages, {"day": lambda r: printed_date(r["date"])}, keep=("timestamp",)) \
        .where(F.col("day").isNotNull())
    lag = _micros_late() / F.lit(3.6e9)
    with_lag = timed.select(F.date_format("day", "yyyy-MM").alias("month"), lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return with_lag.groupBy("month").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        q[0].alias("p50_hours"), q[1].alias("p90_hours"),
        F.max("lag").alias("max_hours"),
        F.count_if(F.col("lag") > 30 * 24).cast("long").alias("late_over_30d"),
    )


def late_receipts_by_supermarket(messages: DataFrame, days: int = 30) -> DataFrame:
    """Per supermarket as written: dated receipts, and how many arrived over ``days`` times 24 hours after
    the start (UTC) of their printed date."""
    timed = receipt_headers(messages, {"supermarket": lambda r: r["supermarket"], "day": lambda r: printed_date(r["date"])},
                            keep=("timestamp",)).where(F.col("day").isNotNull())
    late = F.count_if(_micros_late() > days * 86_400_000_000)
    return timed.groupBy("supermarket").agg(F.count(F.lit(1)).alias("n_receipts"), late.alias("n_late")).withColumn(
        "late_share", F.col("n_late") / F.col("n_receipts"))
