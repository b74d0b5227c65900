"""Ad-hoc SQL over catalogued lake zones, with partition pruning from parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.catalog import query_lake

# Every reading landed on one arrival date; the filter names the partition column, so only that folder is read.
READINGS_FOR_ARRIVAL_DATE = "SELECT * FROM {table} WHERE processing_date = :d"

# Every game landed under one release year; only that folder is read.
GAMES_FOR_RELEASE_YEAR = "SELECT * FROM {table} WHERE release_year = :y"

# Readings and mean value per arrival date and series over an arrival-date range (pruned to the range).
READINGS_BY_ARRIVAL_RANGE = """
SELECT processing_date, tipo, count(*) AS readings, avg(valor) AS mean_valor
FROM {table}
WHERE processing_date BETWEEN :start AND :end
GROUP BY processing_date, tipo
"""


def readings_for_arrival_date(spark: SparkSession, table: str, d: str) -> DataFrame:
    return query_lake(spark, READINGS_FOR_ARRIVAL_DATE.format(table=table), {"d": d})


def games_for_release_year(spark: SparkSession, table: str, y: str) -> DataFrame:
    return query_lake(spark, GAMES_FOR_RELEASE_YEAR.format(table=table), {"y": y})


def readings_by_arrival_range(spark: SparkSession, table: str, start: str, end: str) -> DataFrame:
    return query_lake(spark, READINGS_BY_ARRIVAL_RANGE.format(table=table), {"start": start, "end": end})
