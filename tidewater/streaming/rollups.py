"""Rollups kept current while records stream in.

The aggregate lives in the streaming state store; each micro-batch emits the
groups it changed (update mode), and those complete group values replace the
same keys in a current-state table. Replaying a batch replaces the same rows
with the same values, so a restart from the checkpoint adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import period_key, split_tokens
from tidewater.functions.time import event_instant, utc_hour_start, well_formed_time
from tidewater.operators.rollups import game_stats
from tidewater.sinks.current import CurrentTable


def start_live_rollup(
    aggregated: DataFrame,
    table: CurrentTable,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's changed groups into ``table``.

    The changed groups are used by several actions (touched buckets, merge), so
    the batch is kept in memory for the duration of its upsert.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.replace_rows(batch, f"{batch_id:08d}")
        finally:
            batch.unpersist()

    return (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def daily_rollup_stream(readings: DataFrame) -> DataFrame:
    """Streaming daily rollup per local-day prefix and series, with a row count."""
    return (
        readings.select(period_key("timestamp_origen").alias("fecha"), "tipo", "valor", "porcentaje")
        .groupBy("fecha", "tipo")
        .agg(
            F.sum("valor").alias("valor_total"),
            F.avg("porcentaje").alias("porcentaje_promedio"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def hourly_windows_stream(readings: DataFrame, lateness: str = "100 days") -> DataFrame:
    """Event-time hourly totals per series, with rows behind the ``lateness`` watermark counted as well.

    Groups are keyed by the hour as a plain value, which the watermark does not expire: a very late
    reading still updates its hour. State is one row per hour and series.
    """
    timed = readings.where(well_formed_time("timestamp_origen")).select(
        event_instant("timestamp_origen").alias("event_time"),
        utc_hour_start("timestamp_origen").alias("window_start"),
        "tipo",
        "valor",
    )
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy("window_start", "tipo")
        .agg(F.sum("valor").alias("valor_total"), F.count(F.lit(1)).alias("readings"))
    )


def games_by_year_stream(games: DataFrame) -> DataFrame:
    return game_stats(games.select("release_year", "price", "recommendations"), "release_year")


def games_by_genre_stream(games: DataFrame) -> DataFrame:
    tokens = games.select(F.explode(split_tokens("genres")).alias("genre"), "price", "recommendations")
    return game_stats(tokens, "genre")


KEYS: dict[str, Sequence[str]] = {
    "daily": ("fecha", "tipo"),
    "hourly": ("window_start", "tipo"),
    "by_year": ("release_year",),
    "by_genre": ("genre",),
}
