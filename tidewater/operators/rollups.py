"""Rollups of the processed zone and their run audit.

Means are unweighted and skip nulls, sums skip nulls and are null when a group
has no values, ``count(*)`` counts every row. Nothing is rounded or
deduplicated. Each rollup is one partial aggregate, one exchange on the group
keys and one final aggregate, so a hot key is combined map-side before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidewater.functions.text import explode_tokens, period_key


def period_rollup(df: DataFrame, grain: str = "day", time_col: str = "timestamp_origen") -> DataFrame:
    """Per period prefix of the source time and per series title: total and mean share."""
    return (
        df.select(period_key(time_col, grain).alias("fecha"), "tipo", "valor", "porcentaje")
        .groupBy("fecha", "tipo")
        .agg(F.sum("valor").alias("valor_total"), F.avg("porcentaje").alias("porcentaje_promedio"))
    )


def daily_rollup(df: DataFrame) -> DataFrame:
    """Per local day (first 10 characters of the source time) and series."""
    return period_rollup(df, "day")


def monthly_rollup(df: DataFrame) -> DataFrame:
    """Per month (first 7 characters), computed from the readings, not from daily means."""
    return period_rollup(df, "month")


PART_SUMS = ("valor_sum", "valor_n", "porcentaje_sum", "porcentaje_n", "readings")
PART_SCHEMA = "fecha string, tipo string, valor_sum double, valor_n bigint, porcentaje_sum double, porcentaje_n bigint, readings bigint"


def daily_parts(df: DataFrame) -> DataFrame:
    """Sums and counts per arrival date, local day and series; those of any dates add up to their daily rollup."""
    day = df.select("processing_date", period_key("timestamp_origen").alias("fecha"), "tipo", "valor", "porcentaje")
    return day.groupBy("processing_date", "fecha", "tipo").agg(
        F.sum("valor").alias("valor_sum"),
        F.count("valor").alias("valor_n"),
        F.sum("porcentaje").alias("porcentaje_sum"),
        F.count("porcentaje").alias("porcentaje_n"),
        F.count(F.lit(1)).alias("readings"),
    )


def _totals():
    return [F.col("valor_sum").alias("valor_total"), F.try_divide("porcentaje_sum", "porcentaje_n").alias("porcentaje_promedio"), "readings"]


def rollup_of_parts(parts: DataFrame) -> DataFrame:
    """The daily rollup of all readings behind ``parts``, with their number."""
    return parts.groupBy("fecha", "tipo").agg(*[F.sum(c).alias(c) for c in PART_SUMS]).select("fecha", "tipo", *_totals())


def rollup_history(parts: DataFrame) -> DataFrame:
    """Every state of the daily rollup: one row per day, series and arrival date that changed them.

    A state holds from its arrival date (``valid_from``) until the next one (``valid_to``, null for
    the last). The rows that hold on a date are the rollup of all that had arrived by then. Only the
    parts are put in order, at most one per arrival date and group.
    """
    order = Window.partitionBy("fecha", "tipo").orderBy("processing_date")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = [F.col("processing_date").alias("valid_from"), F.lead("processing_date").over(order).alias("valid_to")]
    return parts.select("fecha", "tipo", *dated, *[F.sum(c).over(upto).alias(c) for c in PART_SUMS]).select(
        "fecha", "tipo", "valid_from", "valid_to", *_totals()
    )


def game_stats(df: DataFrame, key: str) -> DataFrame:
    """Count, mean price, total and mean recommendations per key."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_games"),
        F.avg("price").alias("avg_price"),
        F.sum("recommendations").alias("total_recommendations"),
        F.avg("recommendations").alias("avg_recommendations"),
    )


def stats_by_year(df: DataFrame) -> DataFrame:
    """Game statistics per release year as stored text."""
    return game_stats(df.select("release_year", "price", "recommendations"), "release_year")


def stats_by_genre(df: DataFrame, genres_col: str = "genres") -> DataFrame:
    """Game statistics per ``;`` token; a game counts in full under each token occurrence."""
    tokens = explode_tokens(df.select(genres_col, "price", "recommendations"), genres_col, "genre")
    return game_stats(tokens, "genre")


def order_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by the group keys, nulls first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def order_by_measure(df: DataFrame, measure: str, ties: Sequence[str]) -> DataFrame:
    """Descending by a measure, ties broken by keys ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(k).asc_nulls_first() for k in ties])


class RollupAudit:
    """Row counts of one rollup run, gathered by observations during the writing pass.

    ``read`` counts input rows as they stream into the aggregate and ``written``
    counts output rows as they reach the writer, so the audit adds no extra job.
    """

    def __init__(self, name: str = "rollup"):
        self._read = Observation(f"{name}_read")
        self._written = Observation(f"{name}_written")
        self.schema = ""

    def observe_input(self, df: DataFrame) -> DataFrame:
        self.schema = df.schema.simpleString()
        return df.observe(self._read, F.count(F.lit(1)).alias("rows"))

    def observe_output(self, df: DataFrame) -> DataFrame:
        return df.observe(self._written, F.count(F.lit(1)).alias("rows"))

    @property
    def read(self) -> int:
        return int(self._read.get["rows"])

    @property
    def written(self) -> int:
        return int(self._written.get["rows"])
