"""Text normalisation that Spark has no built-in for.

Keyword matching compares the lower-cased NFC form of names, so that a
decomposed accent and its composed form match.  Spark has no Unicode
normalisation function, so this one step runs as an Arrow-batched pandas
UDF; callers apply it to distinct names only.
"""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F, types as T

# Ship this module's functions to the Python workers by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc_lower(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).lower()


@F.pandas_udf(T.StringType())
def nfc_lower(names: pd.Series) -> pd.Series:
    """Lower case of the NFC form of each text."""
    return names.map(_nfc_lower)


def name_form(name: Column | str) -> Column:
    """One form for names that differ only in case, in how accents are encoded or in white space."""
    return F.trim(F.regexp_replace(nfc_lower(name), r"(?U)[\s\x1c-\x1f]+", " "))
