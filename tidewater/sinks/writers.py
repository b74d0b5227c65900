"""Batch writers for every zone of the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A keyed message as the record stream carries it.
MESSAGE_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def to_json_object(cols: Sequence[str]) -> Column:
    """A JSON object of the named columns, nulls written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def to_messages(df: DataFrame, key: Column | str, value_cols: Sequence[str]) -> DataFrame:
    """Keyed JSON messages: ``key`` plus one JSON object per row."""
    key = F.col(key) if isinstance(key, str) else key
    return df.select(key.alias("key"), to_json_object(value_cols).alias("value"))


def publish_records(
    df: DataFrame,
    key: Column | str,
    value_cols: Sequence[str],
    path: str,
    spread_by_key: bool = False,
) -> int:
    """Append keyed messages where the record stream reads them; returns the number sent.

    The count is observed during the write itself, so publishing costs one pass.
    ``spread_by_key`` groups messages of one key into the same files, the way a
    keyed stream routes them; it is off by default because a few keys carry most
    rows.
    """
    messages = to_messages(df, key, value_cols)
    if spread_by_key:
        messages = messages.repartition("key")
    seen = Observation("published")
    messages.observe(seen, F.count(F.lit(1)).alias("records")).write.mode("append").parquet(path)
    return int(seen.get["records"])


def write_raw(df: DataFrame, path: str, partition_col: str, body_col: str = "body", mode: str = "append") -> None:
    """Land serialised JSON bodies as JSON lines under ``<partition_col>=<value>/`` folders."""
    df.select(F.col(body_col).alias("value"), F.col(partition_col)).write.mode(mode).partitionBy(
        partition_col
    ).text(path)


def write_dead_letters(df: DataFrame, path: str, mode: str = "append") -> None:
    """Keep failed records with their original payload, one folder per ``error_type``."""
    df.select("record_id", "data", "error_type").write.mode(mode).partitionBy("error_type").json(path)


def write_processed(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    mode: str = "overwrite",
    small: bool = False,
) -> None:
    """Snappy Parquet, partitioned by the given columns; overwrite makes reruns idempotent.

    Large outputs are rebalanced on the partition columns: each folder is written
    by few tasks, and AQE splits a folder holding a large share of the rows
    across several tasks. ``small`` outputs (rollups: one row per group) are
    instead spread over every core by partition value, so many small folders are
    written in parallel rather than by the single task AQE would coalesce them to.
    """
    if partition_cols and small:
        writer_df = df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partition_cols)
    elif partition_cols:
        writer_df = df.hint("rebalance", *partition_cols)
    else:
        writer_df = df
    writer = writer_df.write.mode(mode).option("compression", "snappy")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
