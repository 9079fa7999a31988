"""The receipt listing a dashboard shows."""

from pyspark.sql import DataFrame, functions as F

from ticketlake.functions.display import format_items, format_taxes
from ticketlake.operators.joins import materialize as checkpointed
from ticketlake.operators.legacy import parse_object_array
from ticketlake.schemas import ITEMS, TAXES

ALWAYS_KEPT = ("items", "taxes")


def drop_null_columns(df: DataFrame, keep: tuple[str, ...] = ALWAYS_KEPT,
                      materialize: bool = True) -> DataFrame:
    """Drop every column that is null in all rows, except ``keep``.

    One aggregate pass counts non-null values per column; only that single
    row reaches the driver.  The result's schema depends on the data, so this
    is a batch step.  With ``materialize`` the input is first checkpointed to
    the cluster's checkpoint folder, so the count and the result read it
    instead of computing it twice (and the lineage is cut).
    """
    probe = [c for c in df.columns if c not in keep]
    if not probe:
        return df
    if materialize:
        df = checkpointed(df)
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in probe]).first()
    return df.select(*[c for c in df.columns if c in keep or counts[c] > 0])


def listing_from_text(receipts: DataFrame) -> DataFrame:
    """Items and taxes held as JSON text rendered as lines."""
    cols = []
    for c in receipts.columns:
        if c == "items":
            cols.append(format_items(parse_object_array(F.col(c), ITEMS)).alias(c))
        elif c == "taxes":
            cols.append(format_taxes(parse_object_array(F.col(c), TAXES)).alias(c))
        else:
            cols.append(F.col(c))
    return drop_null_columns(receipts.select(*cols))


def listing_from_arrays(receipts: DataFrame) -> DataFrame:
    """Items and taxes held as arrays rendered as lines."""
    cols = []
    for c in receipts.columns:
        if c == "items":
            cols.append(format_items(F.col(c)).alias(c))
        elif c == "taxes":
            cols.append(format_taxes(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return drop_null_columns(receipts.select(*cols))
