"""Reading amounts written as text.

Models write amounts as JSON numbers, as text, with a decimal comma or as
the word null.  Two readings are used:

- ``decimal_amount``: a finite decimal number, surrounding white space
  allowed.  ``2,99``, ``null``, ``NaN`` and ``Infinity`` are missing.  This is
  what spend reports sum.
- ``double_text``: the typed receipt table's reading of subtotal and total,
  which also accepts ``NaN`` and ``Infinity``.
"""

from pyspark.sql import Column, functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER = "[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DECIMAL_TEXT = "^\\s*(" + DECIMAL_NUMBER + ")\\s*$"
_DOUBLE_TEXT = "^\\s*(" + DECIMAL_NUMBER + "|(?i:[+-]?(?:nan|inf|infinity)))\\s*$"


def decimal_amount(text: Column) -> Column:
    """``text`` read as a finite decimal number, else null."""
    number = F.regexp_extract(text, _DECIMAL_TEXT, 1)
    value = F.when(number != "", number.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def double_text(text: Column) -> Column:
    """``text`` read as a double, NaN and infinities included, else null."""
    number = F.regexp_extract(text, _DOUBLE_TEXT, 1)
    return F.when(number != "", number.try_cast("double"))
