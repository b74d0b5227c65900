"""Text keys: period prefixes, routing keys and genre tokens."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.unicode import clean_semicolon_tokens

# Length of the source-time prefix that names each rollup grain.
PERIOD_LENGTH = {"day": 10, "month": 7, "year": 4}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_key(c: Column | str, grain: str = "day") -> Column:
    """The first 10 (day) or 7 (month) characters of the time text, unparsed.

    The prefix is the source's local calendar date; malformed text keeps its own
    prefix and null stays null.
    """
    return F.substring(_col(c), 1, PERIOD_LENGTH[grain])


def routing_key(c: Column | str, sep: str = ";", default: str = "Unknown") -> Column:
    """Text up to the first separator, or ``default`` when the field is null or empty.

    The fallback tests the whole field, so ``;A`` routes to ``''``.
    """
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(F.substring_index(c, sep, 1))


def split_tokens(c: Column | str, sep: str = ";") -> Column:
    """Byte-exact tokens: no trimming or deduplication; ``''`` yields one empty token."""
    return F.split(_col(c), re.escape(sep), -1)


def explode_tokens(df: DataFrame, col: str, alias: str, sep: str = ";") -> DataFrame:
    """One row per token occurrence, keeping the other columns; null fields give no rows."""
    return df.withColumn(alias, F.explode(split_tokens(col, sep)))


def clean_genre_tokens(c: Column | str) -> Column:
    """Distinct cleaned tokens of a ``;`` list: NFKC form, trimmed, lower-cased, empty ones dropped.

    Spark has no Unicode normalisation, so this is an Arrow-batched helper over one
    column; null lists stay null.
    """
    return clean_semicolon_tokens(_col(c))
