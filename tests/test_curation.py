"""Curated readings, gap filling, replays, file loads and the processed-zone refresh."""

import os

import pytest

from tests.helpers import assert_same_rows, duck_rows
from tidewater.operators.curation import fill_gaps
from tidewater.plans import curation_sql, documents, energy, games, processed, streams_sql
from tidewater.session import workspace
from tidewater.sources.files import load_table, read_csv_records
from tidewater.streaming.day_table import DayTable


@pytest.mark.parametrize(
    "job,statement",
    [
        (energy.energy_curated_readings, curation_sql.CURATED_READINGS_SQL),
        (energy.energy_series_gap_fill, curation_sql.SERIES_GAP_FILL_SQL),
        (documents.energy_refetch_replay, curation_sql.REFETCH_REPLAY_SQL),
        (games.games_source_reconciliation, curation_sql.SOURCE_RECONCILIATION_SQL),
        (processed.processed_zone_refresh, curation_sql.PROCESSED_ZONE_REFRESH_SQL),
    ],
)
def test_jobs_equal_sql(spark, tables, job, statement):
    assert_same_rows(job(spark, tables).collect(), duck_rows(tables, statement))


def test_gaps_close_across_midnight_up_to_the_limit(spark):
    times = ["2024-01-01T23:50:00.000+00:00", "2024-01-02T00:50:00.000+00:00", "2024-01-02T01:55:00.000+00:00", "2024-01-02T02:01:00.000+00:00"]
    rows = [(1, None, t, float(12 * n)) for n, t in enumerate(times)] + [(1, None, times[0], float("nan"))]
    got = fill_gaps(spark.createDataFrame(rows, "area_id long, tipo string, timestamp_origen string, valor double")).orderBy("instant").collect()
    assert [(r.valor, r.filled) for r in got] == [(0.0, False), *((float(n), True) for n in range(1, 12)), (12.0, False), (24.0, False)]


def test_csv_fields_follow_each_header(spark, tmp_path):
    files = {"a": 'x,y\n1,"a ""b"", \nc"\n2\n,\n"",\n', "b": "batch,y,x\nb1,é;🙂,3\nb1\n"}
    for name, text in files.items():
        os.makedirs(tmp_path / f"f={name}")
        (tmp_path / f"f={name}" / "part.csv").write_text(text, encoding="utf-8")
    got = read_csv_records(spark, str(tmp_path), ["x", "y"], ["f"]).collect()
    want = [("a", "1", 'a "b", \nc'), ("a", "2", None), ("a", "", ""), ("a", "", ""), ("b", "3", "é;🙂"), ("b", None, None)]
    assert_same_rows(got, want)


def test_day_table_takes_a_batch_once(spark, tables):
    readings = load_table(spark, tables, "demand_readings")
    table = DayTable(spark, workspace(spark, "days"))
    table.merge(readings.where("area_id % 2 = 0"), 0)
    for _ in range(2):
        table.merge(readings.where("area_id % 2 = 1"), 1)
    assert_same_rows(table.read().collect(), duck_rows(tables, streams_sql.DAILY_ROLLUP_STREAMING_SQL))


def test_relabelling_leaves_fitting_years_alone(spark, tmp_path):
    rows = [("1", 0.0, 5, "Free", "Low", "2020"), ("2", None, None, "Deluxe", "New", "2021"), ("3", 70.0, 0, "Deluxe", "New", "2021")]
    zone = spark.createDataFrame(rows, "appid string, price double, recommendations long, price_category string, popularity string, release_year string")
    path = str(tmp_path / "zone")
    zone.write.partitionBy("release_year").parquet(path)
    untouched = sorted(os.listdir(f"{path}/release_year=2020"))
    games.relabel_games(spark, path, zone.schema)
    assert sorted(os.listdir(f"{path}/release_year=2020")) == untouched
    assert_same_rows(spark.read.schema(zone.schema).parquet(path).select(*zone.columns).collect(), [rows[0], ("2", None, None, "Free", "New", "2021"), rows[2]])


def test_relabelling_reaches_games_without_a_year(spark, tmp_path):
    from tidewater.plans.games import relabel_games

    columns = "appid string, price double, recommendations long, price_category string, popularity string, release_year string"
    games = spark.createDataFrame([("1", 0.0, 0, "Deluxe", "High", None), ("2", 0.0, 0, "Deluxe", "High", "2020")], columns)
    games.write.partitionBy("release_year").parquet(str(tmp_path / "games"))
    relabel_games(spark, str(tmp_path / "games"), games.schema)
    got = spark.read.schema(games.schema).parquet(str(tmp_path / "games")).select("appid", "price_category", "release_year").collect()
    assert sorted(map(tuple, got)) == [("1", "Free", None), ("2", "Free", "2020")]
