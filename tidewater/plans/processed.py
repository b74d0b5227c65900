"""One refresh of the whole processed zone from catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.rollups import RollupAudit, daily_rollup, monthly_rollup, stats_by_genre, stats_by_year
from tidewater.plans.energy import ROLLUP_SCHEMA
from tidewater.plans.games import GENRE_SCHEMA, YEAR_SCHEMA
from tidewater.plans.lake import Lake
from tidewater.sinks.writers import write_processed
from tidewater.sources.catalog import read_table

#: Output name -> (kind of raw table, rollup, partition column, schema, measure that adds up to the input's total).
ROLLUPS = {
    "energy_consumption_daily": ("readings", daily_rollup, "fecha", ROLLUP_SCHEMA, "valor_total"),
    "energy_consumption_monthly": ("readings", monthly_rollup, "fecha", ROLLUP_SCHEMA, "valor_total"),
    "games_by_year": ("games", stats_by_year, "release_year", YEAR_SCHEMA, "total_games"),
    "games_by_genre": ("games", stats_by_genre, "genre", GENRE_SCHEMA, "total_games"),
}


def refresh_processed_zone(spark: SparkSession, database: str, tables: dict[str, str], outputs: dict[str, str]) -> DataFrame:
    """Write every rollup to its path in ``outputs``, replacing what is there, and report what each now holds.

    ``tables`` names the raw tables of ``database`` for ``readings`` and ``games``. Returns
    (output, source_rows, row_count, total) per rollup, the last two read back from the written table.
    """
    report = []
    for output, (kind, rollup, key, schema, measure) in ROLLUPS.items():
        audit = RollupAudit(output)
        source = audit.observe_input(read_table(spark, database, tables[kind]))
        write_processed(rollup(source), outputs[output], [key], small=True)
        written = spark.read.schema(schema).parquet(outputs[output])
        rows, total = written.agg(F.count(F.lit(1)), F.sum(measure).cast("double")).first()
        report.append((output, audit.read, rows, total))
    return spark.createDataFrame(report, "output string, source_rows bigint, row_count bigint, total double")


def processed_zone_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the processed zone twice from the catalogued raw tables; the second run replaces the first."""
    lake = Lake.open(spark, tables_dir, "processed_zone_refresh")
    tables = {"readings": "demand_readings", "games": "raw_games"}
    for table in tables.values():
        lake.catalog_source(table)
    outputs = {name: lake.path("processed", name) for name in ROLLUPS}
    refresh_processed_zone(spark, lake.database, tables, outputs)
    report = refresh_processed_zone(spark, lake.database, tables, outputs)
    lake.drop_database()
    return report
