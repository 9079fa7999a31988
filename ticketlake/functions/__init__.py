"""Column functions: built-in Spark expressions only, except ``nfc_lower``."""

from ticketlake.functions.amounts import decimal_amount, double_text
from ticketlake.functions.categories import valid_category, validate_category
from ticketlake.functions.dates import printed_date, printed_month
from ticketlake.functions.display import format_items, format_taxes
from ticketlake.functions.json_text import (
    is_json_object,
    is_nonempty_json_object,
    salvage_json,
    strict_json_valid,
)
from ticketlake.functions.text import nfc_lower

__all__ = [
    "decimal_amount", "double_text", "valid_category", "validate_category",
    "printed_date", "printed_month", "format_items", "format_taxes",
    "is_json_object", "is_nonempty_json_object",
    "strict_json_valid", "nfc_lower",
]
