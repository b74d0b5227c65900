"""Readings made ready for analysts: one current value per series and instant, and regular five-minute series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.numeric import trim_space
from tidewater.functions.time import event_instant, well_formed_time
from tidewater.functions.unicode import series_name

SLOT_MS = 300_000
SLOTS_PER_DAY = 288


def curation_reason() -> Column:
    """Why a reading cannot be curated: ``bad_time``, ``no_series``, or null when it can."""
    unnamed = F.coalesce(trim_space("tipo") == "", F.lit(True))
    return F.when(~well_formed_time("timestamp_origen"), "bad_time").when(unnamed, "no_series")


def curated_readings(usable: DataFrame) -> DataFrame:
    """One row per area, uniform series name and instant, from rows without a ``curation_reason``.

    The values are those of the latest arrival date; within a date the larger value, then the larger
    share wins. Candidates are reduced before the shuffle, so a reading repeated many times stays cheap.
    """
    latest = F.max(F.struct("processing_date", "valor", "porcentaje")).alias("latest")
    named = usable.withColumns({"serie": series_name("tipo"), "instant": event_instant("timestamp_origen")})
    current = named.groupBy("area_id", "serie", "instant").agg(latest, F.count(F.lit(1)).alias("readings"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("instant") / 86400).cast("int")).cast("string")
    return current.select(
        "area_id", "serie", "instant", "latest.valor", "latest.porcentaje", utc_day.alias("utc_date"), "readings"
    )


def fill_gaps(readings: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Mean value per series and five-minute instant, with gaps of up to ``max_minutes`` filled on a straight line.

    A series is cut into day-long pieces, each with the start of the next one, so neighbours are found
    without bringing a whole series into one task.
    """
    reach = max_minutes * 60_000 // SLOT_MS
    span = max(SLOTS_PER_DAY, reach)
    value = F.col("valor")
    at = F.unix_millis(event_instant("timestamp_origen"))
    counted = readings.where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")) & (at % SLOT_MS == 0))
    points = counted.groupBy("area_id", "tipo", F.floor(at / SLOT_MS).alias("slot")).agg(F.avg(value).alias("valor"))
    own = F.floor(F.col("slot") / span)
    pieces = F.when(F.col("slot") - own * span < reach, F.array(own, own - 1)).otherwise(F.array(own))
    in_order = Window.partitionBy("area_id", "tipo", "piece").orderBy("slot")
    followed = (
        points.withColumn("piece", F.explode(pieces))
        .withColumn("next", F.lead(F.struct("slot", "valor")).over(in_order))
        .where(F.col("piece") == own)
        .withColumn("gap", F.col("next.slot") - F.col("slot"))
    )
    steps = F.when(F.col("gap").between(2, reach), F.sequence(F.lit(0).cast("long"), F.col("gap") - 1))
    filled = followed.withColumn("step", F.explode(F.coalesce(steps, F.array(F.lit(0).cast("long")))))
    on_line = value + (F.col("next.valor") - value) * F.col("step") / F.col("gap")
    return filled.select(
        "area_id",
        "tipo",
        F.timestamp_millis((F.col("slot") + F.col("step")) * SLOT_MS).alias("instant"),
        F.when(F.col("step") == 0, value).otherwise(on_line).alias("valor"),
        (F.col("step") > 0).alias("filled"),
    )
