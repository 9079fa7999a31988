"""The keys that receipt messages really carry, with the types of their values."""

import json
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from ticketlake.operators.receipts import distinct_positions
from ticketlake.schemas import ITEM, POSITION, RECEIPT, TAX

# Ship this module's functions to the Python workers by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Objects of a receipt by level, with the fields that the receipt table keeps of them.
LEVELS = {"receipt": RECEIPT, "item": ITEM, "tax": TAX}
KINDS = ("null", "text", "number", "other")


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, str):
        return "text"
    return "number" if isinstance(value, float) else "other"


def _no_constant(name):
    raise ValueError(name)


def message_shape(text: str | None) -> str | None:
    """How often each (level, key, kind of value) occurs in a receipt, as JSON text; null unless ``text`` is one object.

    Each object also counts once with a null key.  Of a key that an object repeats, the last value counts.
    """
    try:
        # Numbers only matter as such, so even those of a thousand digits are not worked out.
        receipt = json.loads(text, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0, parse_constant=_no_constant)
    except (TypeError, ValueError, RecursionError):
        return None
    if not isinstance(receipt, dict):
        return None
    counts = Counter()
    for level, objects in (("receipt", [receipt]), ("item", receipt.get("items")), ("tax", receipt.get("taxes"))):
        for found in objects if isinstance(objects, list) else []:
            if isinstance(found, dict):
                counts[level, None, None] += 1
                counts.update((level, key, _kind(value)) for key, value in found.items())
    rows = sorted(([*key, n] for key, n in counts.items()), key=str)
    return json.dumps([{"level": level, "field": field, "kind": kind, "n": n} for level, field, kind, n in rows])


@F.pandas_udf(T.StringType())
def _shapes(texts: pd.Series) -> pd.Series:
    return texts.map(message_shape)


def receipt_field_profile(messages: DataFrame) -> DataFrame:
    """Per level and key of receipt messages: the objects of the level, and how many have the key with a null, a text,
    a number or anything else; ``in_schema`` says whether the receipt table keeps the key.

    Messages are reduced to their shape before they are shuffled.  Most share a few shapes, which are counted as a whole.
    """
    shapes = distinct_positions(messages.select(*POSITION, _shapes(F.col("value").cast("string")).alias("shape")))
    counted = shapes.where("shape is not null").groupBy("shape").agg(F.count(F.lit(1)).alias("messages"))
    parts = F.explode(F.from_json("shape", "array<struct<level: string, field: string, kind: string, n: long>>"))
    rows = counted.select("messages", parts.alias("part")).select("part.*", (F.col("part.n") * F.col("messages")).alias("times"))
    objects = rows.where("field is null").groupBy("level").agg(F.sum("times").alias("n_objects"))
    known = F.lit(False)
    for level, schema in LEVELS.items():
        known = known | ((F.col("level") == level) & F.col("field").isin(schema.fieldNames()))
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("times")).otherwise(0)).alias(f"n_{kind}")
    return (rows.where("field is not null").groupBy("level", "field").agg(*map(of_kind, KINDS))
            .join(F.broadcast(objects), "level")
            .select("level", "field", known.alias("in_schema"), "n_objects", *[f"n_{kind}" for kind in KINDS]))
