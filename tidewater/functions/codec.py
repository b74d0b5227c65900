"""Envelope codecs: base64 -> UTF-8 -> JSON and back, with a reason for every failure.

Decoding is strict. Spark's base64 decoder tolerates missing padding, so the
text must first have the shape of standard base64; then the bytes must be valid
UTF-8 and the text valid JSON (Spark's parser rejects bare NaN and repeated
keys, which therefore count as bad JSON).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_BASE64 = "bad_base64"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
BAD_FIELD = "bad_field"

# Standard base64 alphabet, length a multiple of four, at most two padding characters.
BASE64_SHAPE = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decoded_bytes(data: Column | str) -> Column:
    data = _col(data)
    return F.when(F.coalesce(data.rlike(BASE64_SHAPE), F.lit(False)), F.try_to_binary(data, F.lit("base64")))


def decoded_text(data: Column | str) -> Column:
    return F.try_validate_utf8(decoded_bytes(data).cast("string"))


def decoded_json(data: Column | str) -> Column:
    """The payload as a variant, or null when any decoding step fails."""
    return F.try_parse_json(decoded_text(data))


def decode_error(data: Column | str) -> Column:
    """``bad_base64``, ``bad_utf8`` or ``bad_json`` for the first step that fails, else null."""
    b = decoded_bytes(data)
    t = F.try_validate_utf8(b.cast("string"))
    return (
        F.when(b.isNull(), F.lit(BAD_BASE64))
        .when(t.isNull(), F.lit(BAD_UTF8))
        .when(F.try_parse_json(t).isNull(), F.lit(BAD_JSON))
    )


def encode_body(json_text: Column | str) -> Column:
    """Standard base64, without line breaks, of the UTF-8 bytes of the text plus one newline."""
    raw = F.base64(F.encode(F.concat(_col(json_text), F.lit("\n")), "UTF-8"))
    return F.regexp_replace(raw, r"[\r\n]", "")


def _utc_wall(ts: Column | str) -> Column:
    """UTC wall time of an instant, taken from the epoch so that no session clock change can blur it."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_iso_text(ts: Column | str) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds: ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``."""
    return F.concat(F.date_format(_utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def utc_day_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of an instant in UTC."""
    return F.date_format(_utc_wall(ts), "yyyy-MM-dd")
