"""Writers: keyed messages, raw and error zones, processed Parquet."""

from tidewater.sinks.writers import (
    MESSAGE_SCHEMA,
    publish_records,
    to_messages,
    write_dead_letters,
    write_processed,
    write_raw,
)

__all__ = [
    "MESSAGE_SCHEMA",
    "publish_records",
    "to_messages",
    "write_dead_letters",
    "write_processed",
    "write_raw",
]
