"""Printed receipt dates.

A receipt's date counts only when it reads exactly year-month-day with a
four-digit year and a one- or two-digit month and day that form a real
calendar date.  Day-first, two-digit-year and placeholder forms are left
undated rather than guessed, so results never depend on row order.
"""

from pyspark.sql import Column, functions as F

_YMD = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def printed_date(text: Column) -> Column:
    """The date a receipt's text names, or null."""
    ok = F.coalesce(F.regexp_like(text, F.lit(_YMD)), F.lit(False))
    return F.when(ok, F.try_to_date(text, "yyyy-M-d"))


def printed_month(text: Column) -> Column:
    """``YYYY-MM`` of the printed date, or null."""
    return F.date_format(printed_date(text), "yyyy-MM")
