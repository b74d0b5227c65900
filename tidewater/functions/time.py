"""Source-time text handling.

Readings carry their time as local ISO text with an offset, e.g.
``2024-03-31T03:05:00.000+02:00``. Day and month keys are text prefixes (the
source's local calendar); instants are parsed only where a job asks for UTC.
None of these depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted shape of a source time: local time with milliseconds and a +hh:mm / -hh:mm offset.
WELL_FORMED_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}:\d{2}\z"
SOURCE_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def well_formed_time(c: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-ddTHH:mm:ss.SSS`` plus an offset and denotes an instant; false for null."""
    c = _col(c)
    real = F.try_to_timestamp(c, F.lit(SOURCE_TIME_PATTERN)).isNotNull()
    return F.coalesce(c.rlike(WELL_FORMED_TIME) & real, F.lit(False))


def event_instant(c: Column | str) -> Column:
    """The instant a well-formed source time denotes (local time minus offset); null otherwise."""
    c = _col(c)
    return F.when(c.rlike(WELL_FORMED_TIME), F.try_to_timestamp(c, F.lit(SOURCE_TIME_PATTERN)))


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since the epoch of a well-formed source time, null otherwise."""
    return F.unix_seconds(event_instant(c))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date (``yyyy-MM-dd``) of a well-formed source time, independent of the session zone."""
    secs = epoch_seconds(c)
    return F.date_format(F.date_from_unix_date(F.floor(secs / 86400).cast("int")), "yyyy-MM-dd")


def utc_hour_start(c: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    secs = epoch_seconds(c)
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)


def local_hour(c: Column | str) -> Column:
    """Local hour of day (characters 12-13) of a well-formed source time, null otherwise."""
    c = _col(c)
    return F.when(well_formed_time(c), F.substring(c, 12, 2).cast("int"))


def valid_date_prefix(c: Column | str) -> Column:
    """The leading ``yyyy-MM-dd`` as a date when it is a real calendar date, else null."""
    c = _col(c)
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(head, "yyyy-MM-dd"))
