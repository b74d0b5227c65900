"""Delivery of the record stream to storage: buffered micro-batches and exactly-once dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_buffered_delivery(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: str = "60 seconds",
    columns: tuple[str, ...] = ("record_id", "partition_key", "data", "arrival_ts"),
) -> StreamingQuery:
    """Append the stream to ``path`` in micro-batches fired every ``interval``.

    The batch size cap belongs to the source (``maxBytesPerTrigger`` /
    ``maxFilesPerTrigger`` on the reader). The file sink commits each batch in its
    metadata log, so retried tasks and restarts from ``checkpoint`` neither lose
    nor repeat rows.
    """
    return (
        stream.select(*columns)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def start_dedup(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    key: str = "record_id",
    columns: tuple[str, ...] = ("record_id", "partition_key", "data", "arrival_ts"),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land each record id once, however late or out of order its copies arrive.

    Seen ids stay in the checkpointed state store for good: with a time limit on them a
    first copy that arrives late would be dropped as well. The session's RocksDB store keeps
    them on disk, one small key per record.
    """
    return (
        stream.dropDuplicates([key])
        .select(*columns)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
