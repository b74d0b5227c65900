"""Column expressions shared by the operators. All of them run inside the JVM."""
from tidewater.functions.text import (
    clean_genre_tokens,
    explode_tokens,
    period_key,
    routing_key,
    split_tokens,
)
from tidewater.functions.time import (
    event_instant,
    local_hour,
    utc_date,
    valid_date_prefix,
    well_formed_time,
)

__all__ = [
    "clean_genre_tokens",
    "event_instant",
    "explode_tokens",
    "local_hour",
    "period_key",
    "routing_key",
    "split_tokens",
    "utc_date",
    "valid_date_prefix",
    "well_formed_time",
]
