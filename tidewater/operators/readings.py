"""Analytics over landed energy readings (``tipo, valor, timestamp_origen, porcentaje, area_id, processing_date``).

Series titles are taken as stored (case, spaces and Unicode form count, null
is a group). Day and month keys are prefixes of the source time text unless a
function says it parses instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import period_key
from tidewater.functions.time import (
    event_instant,
    local_hour,
    utc_date,
    valid_date_prefix,
    well_formed_time,
)
from tidewater.functions.unicode import series_name
from tidewater.operators.topk import top_k_per_group

DEMAND_SERIES = ("Real", "Prevista", "Programada")
SLOTS_PER_DAY = 288


def dedup_daily_rollup(readings: DataFrame) -> DataFrame:
    """Daily rollup after keeping one copy of rows equal in every column."""
    distinct = readings.select("tipo", "valor", "timestamp_origen", "porcentaje", "area_id", "processing_date").distinct()
    return (
        distinct.select(period_key("timestamp_origen").alias("fecha"), "tipo", "valor", "porcentaje")
        .groupBy("fecha", "tipo")
        .agg(
            F.sum("valor").alias("valor_total"),
            F.avg("porcentaje").alias("porcentaje_promedio"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def utc_daily_rollup(readings: DataFrame) -> DataFrame:
    """Totals per UTC day of the parsed instant and series; malformed times are excluded."""
    return (
        readings.where(well_formed_time("timestamp_origen"))
        .select(utc_date("timestamp_origen").alias("utc_date"), "tipo", "valor", "porcentaje")
        .groupBy("utc_date", "tipo")
        .agg(
            F.sum("valor").alias("valor_total"),
            F.avg("porcentaje").alias("porcentaje_promedio"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean reading per series and local hour of day over the whole history."""
    return (
        readings.where(well_formed_time("timestamp_origen"))
        .select("tipo", local_hour("timestamp_origen").alias("hour"), "valor")
        .groupBy("tipo", "hour")
        .agg(F.avg("valor").alias("mean_valor"), F.count(F.lit(1)).alias("readings"))
    )


def series_gaps(readings: DataFrame) -> DataFrame:
    """Five-minute slots present, missing and repeated per area, series and UTC day."""
    return (
        readings.where(well_formed_time("timestamp_origen"))
        .select(
            "area_id",
            "tipo",
            utc_date("timestamp_origen").alias("utc_date"),
            F.unix_micros(event_instant("timestamp_origen")).alias("instant"),
        )
        .groupBy("area_id", "tipo", "utc_date")
        .agg(F.count_distinct("instant").alias("present_slots"), F.count(F.lit(1)).alias("rows"))
        .select(
            "area_id",
            "tipo",
            "utc_date",
            "present_slots",
            (F.lit(SLOTS_PER_DAY) - F.col("present_slots")).alias("missing_slots"),
            (F.col("rows") - F.col("present_slots")).alias("repeated_readings"),
        )
    )


def completeness_alerts(readings: DataFrame, series: str = "Real", max_missing_share: float = 0.1) -> DataFrame:
    """Area-days (UTC) of one series missing more than ``max_missing_share`` of their five-minute slots.

    These are the days to fetch again from the source. A slot is filled by any
    well-formed reading, null value included; days with no reading at all have no
    row to report and show up as gaps between reported days.
    """
    gaps = series_gaps(readings.where(F.col("tipo") == series))
    return gaps.select(
        "area_id",
        "utc_date",
        "present_slots",
        "missing_slots",
        (F.col("missing_slots") / F.lit(float(SLOTS_PER_DAY))).alias("missing_share"),
    ).where(F.col("missing_share") > max_missing_share)


def late_readings(readings: DataFrame, k: int = 1) -> DataFrame:
    """Per local event day: readings, those landed more than ``k`` days later, max delay, arrival dates."""
    day = valid_date_prefix("timestamp_origen")
    delay = F.datediff(F.try_to_date(F.col("processing_date"), "yyyy-MM-dd"), day)
    return (
        readings.select(day.alias("day"), delay.alias("delay"), "processing_date")
        .where(F.col("day").isNotNull())
        .groupBy(F.date_format("day", "yyyy-MM-dd").alias("fecha"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("delay") > k).alias("late_readings"),
            F.max("delay").alias("max_delay_days"),
            F.count_distinct("processing_date").alias("arrival_dates"),
        )
    )


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Lowest and highest reading per local day and series, and the earliest text holding the highest.

    The peak is found in the same aggregate: the minimum of (NaN first, -valor,
    time text) picks the largest value and, among equal values, the smallest text.
    """
    key = F.struct(
        (~F.isnan("valor")).cast("int").alias("not_nan"),
        (-F.col("valor")).alias("neg"),
        F.col("timestamp_origen").alias("ts"),
    )
    return (
        readings.where(F.col("valor").isNotNull())
        .select(period_key("timestamp_origen").alias("fecha"), "tipo", "valor", key.alias("key"))
        .groupBy("fecha", "tipo")
        .agg(F.min("valor").alias("min_valor"), F.max("valor").alias("max_valor"), F.min("key").alias("key"))
        .select("fecha", "tipo", "min_valor", "max_valor", F.col("key.ts").alias("peak_at"))
    )


def series_day_totals(readings: DataFrame, series: str) -> DataFrame:
    """Sum of non-null readings per local day for one series; all-null days are absent."""
    return (
        readings.where((F.col("tipo") == series) & F.col("timestamp_origen").isNotNull() & F.col("valor").isNotNull())
        .groupBy(period_key("timestamp_origen").alias("fecha"))
        .agg(F.sum("valor").alias("valor_total"))
    )


def peak_days(readings: DataFrame, series: str = "Real", k: int = 3) -> DataFrame:
    """The ``k`` days of each month with the largest totals of one series."""
    days = series_day_totals(readings, series).withColumn("month", F.substring("fecha", 1, 7))
    ranked = top_k_per_group(days, ["month"], [F.col("valor_total").desc(), F.col("fecha").asc()], k)
    return ranked.select("month", "rank", "fecha", "valor_total")


def rolling_7day(readings: DataFrame, series: str = "Real") -> DataFrame:
    """Seven-day moving average of one series' daily totals over the present days.

    Each day's total is sent to the seven window ends it belongs to and summed
    there, so the average is an ordinary keyed aggregate rather than a window
    over one ordered partition.
    """
    day = valid_date_prefix("timestamp_origen")
    days = (
        readings.where((F.col("tipo") == series) & F.col("valor").isNotNull())
        .select(day.alias("day"), "valor")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("valor").alias("valor_total"))
    )
    spread = days.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("end_day"), "valor_total"
    ).groupBy("end_day").agg(F.avg("valor_total").alias("avg_7d"), F.count(F.lit(1)).cast("int").alias("days_in_window"))
    return days.join(spread, days["day"] == spread["end_day"], "inner").select(
        F.date_format("day", "yyyy-MM-dd").alias("fecha"), "valor_total", "avg_7d", "days_in_window"
    )


def monthly_mix_share(readings: DataFrame) -> DataFrame:
    """Each generation series' share of its month's total generation (demand series excluded)."""
    gen = readings.where(
        F.col("tipo").isNotNull() & ~F.col("tipo").isin(*DEMAND_SERIES) & F.col("timestamp_origen").isNotNull()
    )
    per_series = (
        gen.where(F.col("valor").isNotNull())
        .groupBy(period_key("timestamp_origen", "month").alias("month"), "tipo")
        .agg(F.sum("valor").alias("valor_total"))
    )
    per_month = per_series.groupBy("month").agg(F.sum("valor_total").alias("month_total"))
    return per_series.join(per_month, "month").select(
        "month",
        "tipo",
        "valor_total",
        "month_total",
        F.when(F.col("month_total") != 0, F.col("valor_total") / F.col("month_total")).alias("share"),
    )


def forecast_accuracy(readings: DataFrame, actual: str = "Real", forecast: str = "Prevista") -> DataFrame:
    """Daily error of the forecast series against actual demand, paired per area and time text.

    Pairing is one aggregate keyed by (area, time) that averages each side, so no
    join of the two series is needed.
    """
    pairs = (
        readings.where(
            F.col("tipo").isin(actual, forecast) & F.col("valor").isNotNull() & F.col("timestamp_origen").isNotNull()
        )
        .groupBy("area_id", "timestamp_origen")
        .agg(
            F.avg(F.when(F.col("tipo") == actual, F.col("valor"))).alias("a"),
            F.avg(F.when(F.col("tipo") == forecast, F.col("valor"))).alias("f"),
        )
        .where(F.col("a").isNotNull() & F.col("f").isNotNull())
    )
    err = F.col("f") - F.col("a")
    return pairs.groupBy(period_key("timestamp_origen").alias("fecha")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(F.when(F.col("a") != 0, F.abs(err) / F.abs(F.col("a")))).alias("mape"),
    )


def series_inventory(readings: DataFrame) -> DataFrame:
    """Readings, source-time span (by instant) and arrival span per area and series."""
    micros = F.unix_micros(event_instant("timestamp_origen"))
    first = F.when(micros.isNotNull(), F.struct(micros.alias("k"), F.col("timestamp_origen").alias("ts")))
    last = F.when(micros.isNotNull(), F.struct((-micros).alias("k"), F.col("timestamp_origen").alias("ts")))
    return readings.groupBy("area_id", "tipo").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(first)["ts"].alias("first_time"),
        F.min(last)["ts"].alias("last_time"),
        F.min("processing_date").alias("first_arrival"),
        F.max("processing_date").alias("last_arrival"),
    )


def anomaly_readings(readings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their area/series/hour mean.

    The norms are one row per (area, series, hour); the join back to the readings
    is keyed on all three, so AQE can broadcast the norms when they are small and
    shuffle-join them otherwise.
    """
    counted = readings.where(F.col("valor").isNotNull() & well_formed_time("timestamp_origen")).select(
        "area_id", "tipo", "timestamp_origen", "valor", local_hour("timestamp_origen").alias("hour")
    )
    norms = (
        counted.groupBy("area_id", "tipo", "hour")
        .agg(F.avg("valor").alias("mean"), F.stddev_pop("valor").alias("std"))
        .where(F.col("std") > 0)
        .select(
            F.col("area_id").alias("n_area"), F.col("tipo").alias("n_tipo"), F.col("hour").alias("n_hour"), "mean", "std"
        )
    )
    joined = counted.join(
        norms,
        (F.col("area_id") == F.col("n_area")) & F.col("tipo").eqNullSafe(F.col("n_tipo")) & (F.col("hour") == F.col("n_hour")),
        "inner",
    )
    deviation = F.col("valor") - F.col("mean")
    return joined.where(F.abs(deviation) > threshold * F.col("std")).select(
        "area_id", "tipo", "timestamp_origen", "valor", "mean", "std", (deviation / F.col("std")).alias("z")
    )


def value_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile per month and series (rank error about n / accuracy)."""
    q = F.percentile_approx("valor", [0.5, 0.95, 0.99], accuracy)
    return (
        readings.where(F.col("valor").isNotNull())
        .groupBy(period_key("timestamp_origen", "month").alias("month"), "tipo")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("month", "tipo", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def distinct_readings_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct (area, series, time) readings per local day (HyperLogLog++)."""
    reading = F.to_json(F.struct("area_id", "tipo", "timestamp_origen"), {"ignoreNullFields": "false"})
    return (
        readings.where(F.col("timestamp_origen").isNotNull())
        .groupBy(period_key("timestamp_origen").alias("fecha"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(reading, rsd).alias("approx_distinct"))
    )


# Validation reasons for landed readings, in the order they are checked.
READING_REASONS = ("null_tipo", "blank_padded_tipo", "null_valor", "bad_timestamp", "bad_porcentaje", "valid")


def reading_reason() -> Column:
    """The first failed check of a reading, or ``valid``."""
    tipo = F.col("tipo")
    stripped = F.regexp_replace(tipo, r"(?U)^\s+|\s+$", "")
    pct = F.col("porcentaje")
    return (
        F.when(tipo.isNull(), F.lit("null_tipo"))
        .when((stripped != tipo) | (tipo == ""), F.lit("blank_padded_tipo"))
        .when(F.col("valor").isNull(), F.lit("null_valor"))
        .when(~well_formed_time("timestamp_origen"), F.lit("bad_timestamp"))
        .when(pct.isNotNull() & ((pct < 0) | (pct > 1)), F.lit("bad_porcentaje"))
        .otherwise(F.lit("valid"))
    )


FORECASTS = ("prevista", "programada")
DEMAND = "real"


def hourly_balance(readings: DataFrame) -> DataFrame:
    """Energy demanded and generated per area and UTC hour in MWh, and what the area had to import.

    Titles count as one series whatever their case, outer space and Unicode form. Repeated values of a
    series at an instant count once, several are averaged; an hour's energy is the mean power of its
    instants. Forecasts, readings without a proper time and values that are not finite are left out;
    an energy nobody reported is null.
    """
    titles = readings.select("tipo").where("tipo is not null").distinct().select(F.col("tipo").alias("title"), series_name("tipo").alias("serie"))
    named = titles.where(~F.col("serie").isin("", *FORECASTS))
    finite = F.col("valor").isNotNull() & ~F.isnan("valor") & (F.abs("valor") < float("inf"))
    timed = readings.where(finite).select("area_id", "tipo", "valor", event_instant("timestamp_origen").alias("instant")).where("instant is not null")
    values = timed.join(named, F.col("tipo") == F.col("title")).select("area_id", "serie", "instant", "valor").distinct()
    power = values.groupBy("area_id", "serie", "instant").agg(F.avg("valor").alias("mw"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("instant") / 3600) * 3600)
    energy = power.groupBy("area_id", "serie", hour.alias("hour")).agg(F.avg("mw").alias("mwh"))
    demand = F.col("serie") == DEMAND
    balance = energy.groupBy("area_id", "hour").agg(
        F.max(F.when(demand, F.col("mwh"))).alias("demand_mwh"),
        F.sum(F.when(~demand, F.col("mwh"))).alias("generation_mwh"),
        F.count_if(~demand).alias("series"),
    )
    return balance.withColumn("net_import_mwh", F.col("demand_mwh") - F.col("generation_mwh"))
