"""Readers: source documents, CSV text, record streams, lake tables and the catalog."""

from tidewater.sources.catalog import (
    add_new_columns,
    discover_table,
    query_lake,
    read_table,
    register_table,
)
from tidewater.sources.files import (
    load_table,
    read_csv_text,
    read_json_document,
    read_record_stream,
)

__all__ = [
    "add_new_columns",
    "discover_table",
    "load_table",
    "query_lake",
    "read_csv_text",
    "read_json_document",
    "read_record_stream",
    "read_table",
    "register_table",
]
