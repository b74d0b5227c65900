"""Ingest stamps: ISO-8601 UTC text written at landing, e.g. ``2025-03-02T10:04:11.503920+00:00``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stamp layouts: with microseconds, and without a fraction when it is zero.
STAMP_PATTERNS = ("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "yyyy-MM-dd'T'HH:mm:ssXXX")


def stamp_instant(c: Column | str) -> Column:
    """The instant an ingest stamp denotes, or null when it does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in STAMP_PATTERNS])


def stamp_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of an ingest stamp; a sortable, zone-free key."""
    return F.unix_micros(stamp_instant(c))
