"""Strict JSON checks on text columns.

Spark's JSON reader stops after the first complete value and ignores what
follows, so ``{"a":1} trailing`` parses.  To decide whether a text is exactly
one JSON value we parse it inside an array twice: ``[x]`` must hold one
element and ``[x,x]`` two.  Text that closes the bracket early (``1] junk``)
cannot give both lengths at once, so the pair of checks is exact.  Parsing
stays in the JVM with Jackson's strict options: double-quoted strings only,
no NaN or Infinity tokens, no comments, no leading zeros.
"""

import json
from decimal import MAX_EMAX, MIN_EMIN, Context, Decimal

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Reader options that reject everything RFC 8259 rejects.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

# Any JSON value, each element copied out as text.
_ANY_ARRAY = T.ArrayType(T.StringType())
# Objects only: the reader checks every token but keeps none of the fields.
_OBJECT_ARRAY = T.ArrayType(T.StructType([]))
_JSON_WS = "[ \\t\\n\\r]*"


def _array_size(text: Column, schema: T.ArrayType = _ANY_ARRAY) -> Column:
    parsed = F.from_json(text, schema, STRICT_JSON_OPTIONS)
    return F.coalesce(F.size(parsed), F.lit(-1))


def _single_value(text: Column, schema: T.ArrayType) -> Column:
    one = _array_size(F.concat(F.lit("["), text, F.lit("]")), schema)
    two = _array_size(F.concat(F.lit("["), text, F.lit(","), text, F.lit("]")), schema)
    return (one == 1) & (two == 2)


def strict_json_valid(text: Column) -> Column:
    """True when ``text`` is exactly one valid JSON value (JSON white space
    around it allowed); false for null, empty or anything else."""
    return F.coalesce(_single_value(text, _ANY_ARRAY), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object.

    Parsed into empty structs, so the reader validates every token without
    copying the object out: cheaper than the general check on large texts.
    """
    return F.coalesce(
        F.regexp_like(text, F.lit("^" + _JSON_WS + "\\{")) & _single_value(text, _OBJECT_ARRAY),
        F.lit(False),
    )


def is_nonempty_json_object(valid_text: Column) -> Column:
    """For text already known to be valid JSON: an object with at least one key."""
    return F.coalesce(
        F.regexp_like(valid_text, F.lit("^" + _JSON_WS + "\\{" + _JSON_WS + "[^ \\t\\n\\r}]")),
        F.lit(False),
    )


@F.pandas_udf(T.StringType())
def last_keys(text: pd.Series) -> pd.Series:
    """Valid JSON text with each repeated object key reduced to its last value; null stays null."""
    return text.map(lambda t: json.dumps(json.loads(t), ensure_ascii=False), na_action="ignore")


def _number(text: str) -> Decimal:
    """A JSON number without trailing zeros, exact at any length."""
    value = Decimal(text)
    return value.normalize(Context(prec=len(text), Emax=MAX_EMAX, Emin=MIN_EMIN)) if value else Decimal(0)


@F.pandas_udf(T.StringType())
def receipt_form(text: pd.Series) -> pd.Series:
    """One text for all JSON objects that hold the same receipt; null stays null.

    The order of keys, white space, escapes and the notation of numbers make no difference, nor do the items'
    categories; absent and null items are an empty array.  Of repeated keys the last counts.
    """
    def form(value: str) -> str:
        receipt = json.loads(value, parse_int=_number, parse_float=_number,
                             object_pairs_hook=lambda pairs: dict(sorted(dict(pairs).items())))
        items = receipt.pop("items", None)
        if isinstance(items, list):
            items = [{k: v for k, v in i.items() if k != "category"} if isinstance(i, dict) else i for i in items]
        # repr keeps numbers, texts and constants apart, and escapes lone surrogates.
        return repr((receipt, [] if items is None else items))

    return text.map(form, na_action="ignore")


def salvage_json(reply: Column) -> Column:
    """The JSON text a model reply carries.

    The whole reply when it is one valid JSON value; otherwise the text from
    its first ``{`` to its last ``}`` when that is valid; otherwise null.  The
    text is returned as written, not re-encoded.
    """
    braced = F.regexp_extract(reply, "(?s)\\{.*\\}", 0)
    return (
        F.when(strict_json_valid(reply), reply)
        .when((braced != "") & strict_json_valid(braced), braced)
    )
