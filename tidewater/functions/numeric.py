"""Validation and typing of numeric text as CSV exports write it.

Accepted decimal text (after trimming white space): an optional sign, digits
with single underscores between them, an optional fraction and exponent, or
one of nan / inf / infinity in any case. Integer text is an optional sign and
digits, underscores allowed between digits. Empty or missing text means zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\d(?:_?\d)*"
DECIMAL_TEXT = (
    rf"^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:nan|inf|infinity))\z"
)
INTEGER_TEXT = rf"^[+-]?{_DIGITS}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_blank_or_null(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | (c == "")


def decimal_text_ok(c: Column | str) -> Column:
    """True for null, empty, or decimal text."""
    c = _col(c)
    return is_blank_or_null(c) | F.coalesce(trim_space(c).rlike(DECIMAL_TEXT), F.lit(False))


def integer_text_ok(c: Column | str) -> Column:
    """True for null, empty, or integer text that fits in a bigint."""
    c = _col(c)
    shaped = F.coalesce(trim_space(c).rlike(INTEGER_TEXT), F.lit(False))
    return is_blank_or_null(c) | (shaped & parse_integer_text(c).isNotNull())


def parse_decimal_text(c: Column | str) -> Column:
    """Double from decimal text; null or empty gives 0.0, invalid text gives null."""
    c = _col(c)
    cleaned = F.regexp_replace(trim_space(c), "_", "")
    return (
        F.when(is_blank_or_null(c), F.lit(0.0))
        .when(trim_space(c).rlike(DECIMAL_TEXT), cleaned.try_cast("double"))
    )


def parse_integer_text(c: Column | str) -> Column:
    """Bigint from integer text; null or empty gives 0, invalid text gives null."""
    c = _col(c)
    cleaned = F.regexp_replace(trim_space(c), "_", "")
    return (
        F.when(is_blank_or_null(c), F.lit(0).cast("bigint"))
        .when(trim_space(c).rlike(INTEGER_TEXT), cleaned.try_cast("bigint"))
    )
