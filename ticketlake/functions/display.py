"""Rendering items and taxes as the text lines a receipt listing shows."""

from pyspark.sql import Column, functions as F

PARSE_ERROR = "Error al parsear"
MISSING = "N/A"


def _render(lines: Column, elements: Column) -> Column:
    """Join rendered lines; a null array or a null element is a parse error."""
    has_null = F.exists(elements, lambda e: e.isNull())
    return (
        F.when(elements.isNull() | has_null, F.lit(PARSE_ERROR))
        .otherwise(F.array_join(lines, "\n"))
    )


def format_items(items: Column) -> Column:
    """``- {name} (x{quantity}): {total_price} - {category}`` per item, one per line.

    A missing quantity shows 1 and any other missing field N/A.
    """
    lines = F.transform(items, lambda i: F.concat(
        F.lit("- "), F.coalesce(i["name"], F.lit(MISSING)),
        F.lit(" (x"), F.coalesce(i["quantity"], F.lit("1")),
        F.lit("): "), F.coalesce(i["total_price"], F.lit(MISSING)),
        F.lit(" - "), F.coalesce(i["category"], F.lit(MISSING)),
    ))
    return _render(lines, items)


def format_taxes(taxes: Column) -> Column:
    """``- {name}: {amount}`` per tax, one per line; a missing field shows N/A."""
    lines = F.transform(taxes, lambda t: F.concat(
        F.lit("- "), F.coalesce(t["name"], F.lit(MISSING)),
        F.lit(": "), F.coalesce(t["amount"], F.lit(MISSING)),
    ))
    return _render(lines, taxes)
