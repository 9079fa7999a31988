"""The closed list of item categories."""

from pyspark.sql import Column, functions as F

from ticketlake.schemas import CATEGORIES, FALLBACK_CATEGORY

# Unicode white space, including the separators Python's str.strip also removes.
_EDGE_SPACE = "(?U)^[\\s\\x1c-\\x1f\\x85]+|[\\s\\x1c-\\x1f\\x85]+$"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def valid_category(text: Column) -> Column:
    """True when ``text`` is exactly one of the 14 categories, code point for code point."""
    return F.coalesce(text.isin(CATEGORIES), F.lit(False))


def validate_category(label: Column) -> Column:
    """A raw label stripped of surrounding white space when it is one of the
    14 categories; ``Otros`` otherwise, null and empty included."""
    stripped = strip_space(label)
    return F.when(valid_category(stripped), stripped).otherwise(F.lit(FALLBACK_CATEGORY))
