"""Energy-series jobs over the raw zone of readings (``demand_readings``) and the source documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import curation
from tidewater.operators import readings as readings_ops

from tidewater.operators.rollups import daily_parts, daily_rollup, monthly_rollup, order_by_keys, rollup_history
from tidewater.plans.lake import Lake
from tidewater.sinks.writers import write_processed
from tidewater.sources.files import load_table
from tidewater.session import cut_lineage

# Processed-zone table written by the daily and monthly rollups; the period key is text.
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("fecha", T.StringType()),
        T.StructField("tipo", T.StringType()),
        T.StructField("valor_total", T.DoubleType()),
        T.StructField("porcentaje_promedio", T.DoubleType()),
    ]
)
ROLLUP_COLUMNS = [f.name for f in ROLLUP_SCHEMA.fields]

# Daily totals per local-day prefix and series, over the readings table.
DAILY_ROLLUP_SQL = """
SELECT substring(timestamp_origen, 1, 10) AS fecha, tipo,
       sum(valor) AS valor_total, avg(porcentaje) AS porcentaje_promedio
FROM demand_readings
GROUP BY 1, 2
"""

# Monthly totals per month prefix and series, from the readings themselves.
MONTHLY_ROLLUP_SQL = """
SELECT substring(timestamp_origen, 1, 7) AS fecha, tipo,
       sum(valor) AS valor_total, avg(porcentaje) AS porcentaje_promedio
FROM demand_readings
GROUP BY 1, 2
"""


def _period_job(spark: SparkSession, tables_dir: str, job: str, grain: str, output: str | None) -> DataFrame:
    lake = Lake.open(spark, tables_dir, job)
    readings = lake.catalog_source("demand_readings")
    rollup = daily_rollup(readings) if grain == "day" else monthly_rollup(readings)
    # One pass over the readings: the (small) rollup is materialised once, then written
    # and returned. Returning it rather than the folders keeps an empty period key
    # apart from a null one; Hive-style folders store both as the default partition.
    rollup = cut_lineage(rollup)
    out = output or lake.path("processed", f"energy_consumption_{'daily' if grain == 'day' else 'monthly'}")
    write_processed(rollup, out, ["fecha"], small=True)
    return order_by_keys(rollup.select(*ROLLUP_COLUMNS), ["fecha", "tipo"])


def energy_daily_rollup(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Daily totals per series over the raw zone, written as Parquet partitioned by day.

    The day is the first 10 characters of the source time text (the source's
    local calendar date). The table goes to ``output``, or to a folder of the run's
    own; reruns overwrite, so they add nothing.
    """
    return _period_job(spark, tables_dir, "energy_daily_rollup", "day", output)


def energy_monthly_rollup(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Monthly totals per series, computed from the readings themselves and written to ``output`` if given."""
    return _period_job(spark, tables_dir, "energy_monthly_rollup", "month", output)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "demand_readings")


def energy_daily_rollup_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rollup after dropping exact repeats left by at-least-once delivery."""
    return readings_ops.dedup_daily_rollup(_readings(spark, tables_dir))


def energy_utc_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals by UTC day, parsing the source time with its offset."""
    return readings_ops.utc_daily_rollup(_readings(spark, tables_dir))


def energy_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average load profile per series by local hour of day."""
    return readings_ops.hourly_profile(_readings(spark, tables_dir))


def energy_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of each area's series per UTC day in five-minute slots."""
    return readings_ops.series_gaps(_readings(spark, tables_dir))


def energy_area_day_completeness_alerts(spark: SparkSession, tables_dir: str, series: str = "Real",
                                        max_missing_share: float = 0.1) -> DataFrame:
    """Area-days whose actual-demand series misses more than a tenth of its slots, to fetch again."""
    return readings_ops.completeness_alerts(_readings(spark, tables_dir), series, max_missing_share)


def late_readings_report(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """How late each event day's readings arrived, to judge when its rollup is final."""
    return readings_ops.late_readings(_readings(spark, tables_dir), k)


def energy_daily_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest reading per local day and series, and when the highest occurred."""
    return readings_ops.daily_extremes(_readings(spark, tables_dir))


def energy_peak_days(spark: SparkSession, tables_dir: str, series: str = "Real", k: int = 3) -> DataFrame:
    """Top days of each month by the total of one series."""
    return readings_ops.peak_days(_readings(spark, tables_dir), series, k)


def energy_rolling_7day(spark: SparkSession, tables_dir: str, series: str = "Real") -> DataFrame:
    """Seven-day moving average of one series' daily total."""
    return readings_ops.rolling_7day(_readings(spark, tables_dir), series)


def energy_monthly_mix_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each generation series in the month's total generation."""
    return readings_ops.monthly_mix_share(_readings(spark, tables_dir))


def energy_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily accuracy of forecast demand against actual demand."""
    return readings_ops.forecast_accuracy(_readings(spark, tables_dir))


def energy_series_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series per area with readings, source-time span and arrival span."""
    return readings_ops.series_inventory(_readings(spark, tables_dir))


def energy_anomaly_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from their area, series and hour-of-day norm."""
    return readings_ops.anomaly_readings(_readings(spark, tables_dir))


def energy_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile per month and series."""
    return readings_ops.value_quantiles(_readings(spark, tables_dir))


def energy_distinct_readings_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct readings per local day, counting redeliveries once."""
    return readings_ops.distinct_readings_approx(_readings(spark, tables_dir))


def energy_reading_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate readings into a clean table and a quarantine, and count rows per reason.

    One pass: rows are written once, split by outcome into ``outcome=clean`` and
    ``outcome=quarantine`` folders, while an observation counts every reason.
    """
    lake = Lake.open(spark, tables_dir, "energy_reading_validation")
    checked = _readings(spark, tables_dir).withColumn("reason", readings_ops.reading_reason())
    seen = Observation("reading_reasons")
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in readings_ops.READING_REASONS]
    (
        checked.observe(seen, *counts)
        .withColumn("outcome", F.when(F.col("reason") == "valid", "clean").otherwise("quarantine"))
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(lake.path("validated_readings"))
    )
    found = [(r, int(n)) for r, n in seen.get.items() if int(n) > 0]
    return spark.createDataFrame(found, "reason string, readings bigint")


def energy_curated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean readings table, partitioned by UTC day; unusable rows are quarantined with a reason."""
    lake = Lake.open(spark, tables_dir, "energy_curated_readings")
    checked = _readings(spark, tables_dir).withColumn("reason", curation.curation_reason())
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").partitionBy("reason").parquet(lake.path("quarantine"))
    curated = curation.curated_readings(checked.where(F.col("reason").isNull()))
    out = lake.path("curated_readings")
    write_processed(curated, out, ["utc_date"])
    return lake.read_processed(out, curated.schema).select(*curated.columns)


def energy_series_gap_fill(spark: SparkSession, tables_dir: str, max_minutes: int = 60) -> DataFrame:
    """Every area's series on a five-minute grid, gaps of up to an hour filled and marked."""
    return curation.fill_gaps(_readings(spark, tables_dir), max_minutes)


def energy_hourly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand against generation per area and UTC hour, and the energy each area had to import."""
    return readings_ops.hourly_balance(_readings(spark, tables_dir))


def energy_rollup_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every state of the daily rollup as readings arrived, written as Parquet to ``out``; a rerun replaces it."""
    out = out or Lake.open(spark, tables_dir, "energy_rollup_history").path("processed", "rollup_history")
    history = rollup_history(daily_parts(_readings(spark, tables_dir)))
    history.write.mode("overwrite").parquet(out)
    return spark.read.schema(history.schema).parquet(out)
