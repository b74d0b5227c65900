"""Replay of quarantined delivery records after a decoder fix.

The fix is a repaired decode, all in column expressions: base64 with white
space removed and missing padding restored; bytes made valid UTF-8 by dropping
broken sequences; a payload that lost its opening brace gets it back; trailing
commas are removed and bare NaN becomes null. Records that still fail keep
their (possibly new) reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.codec import BAD_BASE64, BAD_JSON


def repaired_text(data: Column | str) -> Column:
    data = F.col(data) if isinstance(data, str) else data
    compact = F.regexp_replace(data, r"\s", "")
    bare = F.regexp_replace(compact, "=", "")
    padding = F.pmod(F.lit(4) - F.pmod(F.length(bare), F.lit(4)), F.lit(4))
    padded = F.when(
        compact.rlike(r"^[A-Za-z0-9+/]*={0,2}$"),
        F.concat(bare, F.repeat(F.lit("="), padding)),
    )
    raw = F.try_to_binary(padded, F.lit("base64"))
    text = F.regexp_replace(F.make_valid_utf8(raw.cast("string")), "�", "")
    braced = F.when(text.rlike(r'^\s*"') & text.rlike(r"}\s*$"), F.concat(F.lit("{"), text)).otherwise(text)
    no_trailing = F.regexp_replace(braced, r",\s*([}\]])", "$1")
    return F.regexp_replace(no_trailing, r"(:\s*|\[\s*|,\s*)NaN(?=\s*[,}\]])", "$1null")


def repair_errors(errors: DataFrame) -> DataFrame:
    """Error-zone rows with ``previous_error``, a repaired ``payload`` and the reason it still fails."""
    text = repaired_text("data")
    payload = F.try_parse_json(text)
    still = F.when(text.isNull(), F.lit(BAD_BASE64)).when(payload.isNull(), F.lit(BAD_JSON))
    return errors.select(
        "record_id",
        "data",
        F.col("error_type").alias("previous_error"),
        still.alias("error_type"),
        payload.alias("payload"),
    )

