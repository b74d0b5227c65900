"""Unicode normalisation run inside tasks: Spark has no built-in normal forms.

The helpers are Arrow-batched pandas UDFs over one column. This module is
shipped by value with the plans that use it, so executors need not have the
package installed.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _clean_tokens(text, sep):
    if text is None:
        return None
    seen = {}
    for token in text.split(sep):
        token = unicodedata.normalize("NFKC", token).strip().lower()
        if token:
            seen.setdefault(token, None)
    return list(seen)


@F.pandas_udf(T.ArrayType(T.StringType()))
def clean_semicolon_tokens(values: pd.Series) -> pd.Series:
    """Distinct NFKC, trimmed, lower-cased, non-empty ``;`` tokens of each list, in first-seen order."""
    return values.map(lambda v: _clean_tokens(v, ";"))


@F.pandas_udf(T.StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """NFKC form of each text."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


@F.pandas_udf(T.StringType())
def series_name(values: pd.Series) -> pd.Series:
    """NFC form of each title, trimmed and lower-cased."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


cloudpickle.register_pickle_by_value(sys.modules[__name__])
