"""Receipt messages to typed receipts.

A message is one position (topic, partition, offset) of the receipt topic.
Its value is UTF-8 JSON of one receipt.  Messages are parsed row by row with
a fixed schema (a narrow, codegen-friendly projection), and only then reduced
to one row per position, so the de-duplicating shuffle carries the columns a
job needs rather than the raw bytes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from ticketlake.functions.amounts import double_text
from ticketlake.functions.json_text import STRICT_JSON_OPTIONS, is_json_object
from ticketlake.schemas import ITEM, POSITION, RECEIPT, RECEIPT_FIELDS, UNIQUE_POSITIONS

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = RECEIPT.add(_CORRUPT, "string")
_PARSE_OPTIONS = dict(STRICT_JSON_OPTIONS, columnNameOfCorruptRecord=_CORRUPT)

# Why a message is corrupt.
NULL_VALUE = "null_value"
EMPTY = "empty"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per message: rows repeating a position are copies and count once.

    In batch this is an aggregate on the position with a map-side partial
    step, so a position copied many times collapses before the shuffle.  The
    other columns come out as aggregate results, which keeps later filters on
    parsed fields above it: they are never pushed down to the scan, where
    they would parse every message a second time.  On a stream the state
    store keeps the positions seen.

    A source that reads the topic through its offsets (Kafka) delivers each
    position once per checkpoint and marks ``offset`` with the
    ``unique_positions`` metadata; such input passes through unchanged, so a
    long-running stream keeps no de-duplication state.
    """
    if df.schema["offset"].metadata.get(UNIQUE_POSITIONS):
        return df
    return df.dropDuplicates(POSITION)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``receipt`` (struct of the receipt fields), ``reason`` and
    ``is_corrupt`` to a DataFrame of the topic's shape.

    - ``null_value``: the value is null.
    - ``empty``: no bytes, or only white space.
    - ``not_object``: the text is not exactly one JSON object (garbage,
      truncated text, arrays, fenced JSON).  All fields are null.
    - ``bad_field``: an object whose items or taxes is neither an array nor
      null, or holds a non-object.  That field is null, the rest is kept.

    Numbers read into text fields keep the text of their double
    (2.50 gives 2.5, 2.0 stays 2.0).
    """
    text = F.col("value").cast("string")
    # Every parse result in one struct, referenced by several columns below,
    # so the optimizer keeps it in one projection and parses each value once.
    checks = F.struct(
        F.col("value").isNull().alias("null_value"),
        F.coalesce(F.regexp_like(text, F.lit("^\\s*$")), F.lit(False)).alias("blank"),
        is_json_object(text).alias("object"),
        F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("parsed"),
    )
    p = F.col("_parse")
    parsed = p["parsed"]
    reason = (
        F.when(p["null_value"], F.lit(NULL_VALUE))
        .when(p["blank"], F.lit(EMPTY))
        .when(~p["object"], F.lit(NOT_OBJECT))
        .when(parsed[_CORRUPT].isNotNull(), F.lit(BAD_FIELD))
    )
    receipt = F.when(p["object"], F.struct(*[parsed[f].alias(f) for f in RECEIPT_FIELDS]))
    return (
        messages
        .withColumn("_parse", checks)
        .withColumn("reason", reason)
        .withColumn("receipt", receipt)
        .withColumn("is_corrupt", reason.isNotNull())
        .drop("_parse")
    )


def silver_columns(parsed: DataFrame) -> list[Column]:
    """Columns of the typed receipt table, from ``parse_messages`` output."""
    r = F.col("receipt")
    cols = [F.col(c) for c in POSITION] + [F.col("key").alias("ticket_id")]
    for f in RECEIPT_FIELDS:
        if f in ("subtotal", "total"):
            cols.append(double_text(r[f]).alias(f))
        else:
            cols.append(r[f].alias(f))
    cols.append(F.col("is_corrupt"))
    return cols


def to_silver(messages: DataFrame) -> DataFrame:
    """One typed row per message, corrupt ones flagged and kept."""
    parsed = parse_messages(messages)
    return distinct_positions(parsed.select(*silver_columns(parsed)))


def receipt_text_columns(parsed: DataFrame) -> list[Column]:
    """Text layout: items and taxes as compact JSON text, null fields
    left out, a null or wrongly shaped array null; amounts as doubles."""
    r = F.col("receipt")
    cols = [F.col(c) for c in POSITION]
    for f in RECEIPT_FIELDS:
        if f in ("subtotal", "total"):
            cols.append(double_text(r[f]).alias(f))
        elif f in ("items", "taxes"):
            cols.append(F.to_json(r[f]).alias(f))
        else:
            cols.append(r[f].alias(f))
    return cols


def to_silver_text(messages: DataFrame) -> DataFrame:
    """One row per message in the text layout of the receipt table."""
    parsed = parse_messages(messages)
    return distinct_positions(parsed.select(*receipt_text_columns(parsed)))


def quarantine(messages: DataFrame) -> DataFrame:
    """One row per corrupt message with its reason and raw text."""
    parsed = parse_messages(messages)
    # Readable messages only take part with their position, not with their text.
    raw = F.when(F.col("is_corrupt"), F.col("value").cast("string"))
    flagged = parsed.select(*POSITION, "reason", raw.alias("raw"))
    return distinct_positions(flagged).where(F.col("reason").isNotNull())


def receipt_items(messages: DataFrame, header: list[str],
                  item_fields: dict[str, Callable[[Column], Column]] | None = None,
                  with_position: bool = False, dedupe: bool = True) -> DataFrame:
    """One row per item of every message that is an object with an items array.

    ``header`` names receipt fields repeated on each line (``ticket_id`` is
    the message key; position columns are always kept).  ``item_fields`` maps
    output names to functions of the item struct; items are
    projected to those fields before de-duplication, so the shuffle carries
    only what the report needs.  With ``with_position`` the 0-based index of
    the item is kept as ``position``.
    """
    # No filter before de-duplication: a filter on parsed fields would be
    # pushed below the scan's exchange and parse every message twice.
    parsed = parse_messages(messages)
    r = F.col("receipt")
    head = []
    for h in header:
        if h == "ticket_id":
            head.append(F.col("key").alias("ticket_id"))
        elif h in POSITION:
            continue
        else:
            head.append(r[h].alias(h))
    fields = item_fields or {f: (lambda i, f=f: i[f]) for f in ITEM.fieldNames()}
    items = F.transform(r["items"], lambda i: F.when(i.isNotNull(), F.struct(
        *[fn(i).alias(name) for name, fn in fields.items()])))
    slim = parsed.select(*POSITION, *head, items.alias("items"))
    once = distinct_positions(slim) if dedupe else slim
    # The outer form gives null or empty arrays one row with a null position,
    # dropped right after; the plain form would make Spark infer a filter on
    # the array and push it, with the parse, down to the scan.
    exploded = once.select("*", F.posexplode_outer("items").alias("position", "item")) \
        .where(F.col("position").isNotNull())
    if not with_position:
        exploded = exploded.drop("position")
    return exploded.drop("items")


def receipt_headers(messages: DataFrame,
                    fields: dict[str, Callable[[Column], Column]],
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message whose value is one JSON object, with the given
    header fields as functions of the ``receipt`` struct, plus the message
    columns named in ``keep``."""
    parsed = parse_messages(messages)
    r = F.col("receipt")
    slim = parsed.select(*POSITION, *keep, r.isNotNull().alias("_object"),
                         *[fn(r).alias(n) for n, fn in fields.items()])
    return distinct_positions(slim).where(F.col("_object")).drop("_object")

