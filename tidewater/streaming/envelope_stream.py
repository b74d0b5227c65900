"""Wrap published keyed messages into delivery envelopes, the way the delivery service hands them on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def messages_to_envelopes(messages: DataFrame) -> DataFrame:
    """Envelopes of keyed messages: a fresh record id, base64 data, the routing key and the arrival time."""
    data = F.regexp_replace(F.base64(F.encode(F.col("value"), "UTF-8")), r"[\r\n]", "")
    return messages.select(
        F.expr("uuid()").alias("record_id"),
        F.col("key").alias("partition_key"),
        data.alias("data"),
        F.current_timestamp().alias("arrival_ts"),
    )
