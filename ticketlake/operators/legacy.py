"""The older receipt table: no position or id, items and taxes as JSON text."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from ticketlake.functions.json_text import STRICT_JSON_OPTIONS, strict_json_valid
from ticketlake.operators.reports import summarize_spend
from ticketlake.functions.amounts import decimal_amount
from ticketlake.schemas import ITEMS, RECEIPT_FIELDS, SILVER, TAXES

_ARRAY_START = "^[ \\t\\n\\r]*\\["


def parse_object_array(text: Column, schema) -> Column:
    """JSON text of an array of objects parsed with ``schema``; null for null
    text or for text that is not exactly a JSON array of objects."""
    parsed = F.from_json(text, schema, STRICT_JSON_OPTIONS)
    ok = F.regexp_like(text, F.lit(_ARRAY_START)) & strict_json_valid(text)
    return F.when(ok, parsed)


def migrate_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy rows in the current silver layout: items and taxes as arrays.

    One row per input row, identical rows kept.  ``ticket_id`` is null.  Text
    that is not a JSON array of objects gives null and sets ``is_corrupt``.
    """
    arrays = {"items": ITEMS, "taxes": TAXES}
    # Parsed once, into columns of their own; the flag is derived from them.
    parsed = legacy.withColumns({f"_{f}": parse_object_array(F.col(f), schema) for f, schema in arrays.items()})
    objects = {f: F.when(F.forall(f"_{f}", lambda e: e.isNotNull()), F.col(f"_{f}")) for f in arrays}
    corrupt = [F.col(f).isNotNull() & objects[f].isNull() for f in arrays]
    return parsed.select(
        F.lit(None).cast("string").alias("ticket_id"),
        *(objects.get(f, F.col(f).cast(SILVER[f].dataType)).alias(f) for f in RECEIPT_FIELDS),
        (corrupt[0] | corrupt[1]).alias("is_corrupt"))


def legacy_messages(legacy: DataFrame) -> DataFrame:
    """One ``(key, value)`` message per legacy row, identical rows included.

    The value is compact JSON of the ten receipt fields: text as stored,
    amounts as numbers (null when not finite), items and taxes as arrays
    (null when null or not a JSON array of objects).  Null fields are left
    out.  The key is the SHA-256 of the value.
    """
    def finite(c: Column) -> Column:
        return F.when(F.abs(c) < F.lit(float("inf")), c)

    fields = []
    for f in RECEIPT_FIELDS:
        if f == "items":
            fields.append(parse_object_array(F.col(f), ITEMS).alias(f))
        elif f == "taxes":
            fields.append(parse_object_array(F.col(f), TAXES).alias(f))
        elif f in ("subtotal", "total"):
            fields.append(finite(F.col(f)).alias(f))
        else:
            fields.append(F.col(f).alias(f))
    value = F.to_json(F.struct(*fields))
    return legacy.select(F.sha2(value, 256).alias("key"), value.alias("value"))


def all_receipts(silver: DataFrame, migrated: DataFrame) -> DataFrame:
    """Topic silver and migrated legacy receipts in one table, with ``source``."""
    topic = silver.select(F.lit("topic").alias("source"), *silver.columns)
    legacy = migrated.select(
        F.lit("legacy").alias("source"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        *migrated.columns,
    )
    return topic.unionByName(legacy)


def unique_receipts(receipts: DataFrame) -> DataFrame:
    """Each receipt once: rows alike in all ten receipt fields are one, whatever their source, key or position.

    ``n_topic`` and ``n_legacy`` count the rows it stands for.  Null equals null and NaN equals NaN; an empty
    array is not a null one, and texts and elements compare exactly and in order.  Rows without any field are left
    out.  ``receipts`` is the union of both sources with its column ``source``, or an earlier result, whose counts are
    added up; so results can be merged again with new receipts.
    """
    if "source" in receipts.columns:
        counts = {f"n_{source}": (F.col("source") == source).cast("long") for source in ("topic", "legacy")}
    else:
        counts = {name: F.col(name) for name in ("n_topic", "n_legacy")}
    filled = reduce(or_, [F.col(f).isNotNull() for f in RECEIPT_FIELDS])
    return (receipts.where(filled).select(*RECEIPT_FIELDS, *[c.alias(name) for name, c in counts.items()])
            .groupBy(*RECEIPT_FIELDS).agg(*[F.sum(name).alias(name) for name in counts]))


def spend_from_receipts(receipts: DataFrame) -> DataFrame:
    """Gold over a receipt table whose items are arrays."""
    lines = receipts.select("supermarket", F.explode("items").alias("item")).select(
        "supermarket",
        F.col("item.category").alias("category"),
        decimal_amount(F.col("item.total_price")).alias("price"),
        F.col("item.name").isNotNull().alias("named"),
    )
    return summarize_spend(lines)

