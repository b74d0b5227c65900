import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_rows
from tidewater.operators.rollups import daily_rollup, monthly_rollup, stats_by_genre, stats_by_year
from tidewater.plans import energy, games


def _readings(spark):
    # A month boundary, null measures and an empty series, as a flattened document gives them.
    rows = [
        ("Real", 100.0, "2024-01-31T23:50:00.000+01:00", 0.25),
        ("Real", 200.0, "2024-01-31T23:55:00.000+01:00", 0.75),
        ("Real", 50.0, "2024-02-01T00:00:00.000+01:00", None),
        ("Real", 25.0, "2024-02-02T00:00:00.000+01:00", 0.5),
        ("Prevista", None, "2024-01-31T23:55:00.000+01:00", 1.0),
    ]
    return spark.createDataFrame(rows, "tipo string, valor double, timestamp_origen string, porcentaje double")


def test_daily_and_monthly_golden(spark):
    daily = {(r.fecha, r.tipo): (r.valor_total, r.porcentaje_promedio) for r in daily_rollup(_readings(spark)).collect()}
    assert daily == {
        ("2024-01-31", "Prevista"): (None, 1.0),
        ("2024-01-31", "Real"): (300.0, 0.5),
        ("2024-02-01", "Real"): (50.0, None),
        ("2024-02-02", "Real"): (25.0, 0.5),
    }
    monthly = {(r.fecha, r.tipo): (r.valor_total, r.porcentaje_promedio) for r in monthly_rollup(_readings(spark)).collect()}
    assert monthly == {("2024-01", "Prevista"): (None, 1.0), ("2024-01", "Real"): (300.0, 0.5), ("2024-02", "Real"): (75.0, 0.5)}


def _games(spark):
    rows = [
        ("2021", "Action;Indie", 0.0, 0),
        ("2021", "Action", 9.5, 99),
        ("2022", "RPG; Indie", 10.0, 100),
        ("2022", "RPG;RPG", 30.0, 1000),
        ("unknown", "", 60.0, 10000),
        ("2023", ";Action", 0.0, 0),
        ("2023", None, None, None),
    ]
    return spark.createDataFrame(rows, "release_year string, genres string, price double, recommendations bigint")


def test_game_stats_golden(spark):
    by_year = {r.release_year: tuple(r)[1:] for r in stats_by_year(_games(spark)).collect()}
    assert by_year["2021"] == (2, 4.75, 99, 49.5)
    assert by_year["2023"] == (2, 0.0, 0, 0.0)
    by_genre = {r.genre: tuple(r)[1:] for r in stats_by_genre(_games(spark)).collect()}
    assert by_genre["RPG"] == (3, 70 / 3, 2100, 700.0)
    assert by_genre[""] == (2, 30.0, 10000, 5000.0)
    assert by_genre[" Indie"] == (1, 10.0, 100, 100.0)
    assert sum(v[0] for v in by_genre.values()) == 10


def test_energy_rollups_match_sql(spark, tables):
    assert_same_rows(energy.energy_daily_rollup(spark, tables).collect(), duck_rows(tables, energy.DAILY_ROLLUP_SQL))
    assert_same_rows(energy.energy_monthly_rollup(spark, tables).collect(), duck_rows(tables, energy.MONTHLY_ROLLUP_SQL))


def test_daily_rollup_sorted_and_rerun_idempotent(spark, tables):
    first = energy.energy_daily_rollup(spark, tables).collect()
    keys = [(r.fecha is not None, r.fecha or "", r.tipo is not None, r.tipo or "") for r in first]
    assert keys == sorted(keys)
    assert len(first) == len(energy.energy_daily_rollup(spark, tables).collect())


def test_games_rollups_match_sql(spark, tables):
    assert_same_rows(games.games_by_year(spark, tables).collect(), duck_rows(tables, games.GAMES_BY_YEAR_SQL))
    got = games.games_by_genre(spark, tables).collect()
    assert_same_rows(got, duck_rows(tables, games.GAMES_BY_GENRE_SQL))
    counts = [r.total_games for r in got]
    assert counts == sorted(counts, reverse=True)


def test_monthly_totals_equal_summed_daily_totals(spark, tables):
    import math
    from collections import defaultdict

    from tidewater.sources.files import load_table

    readings = load_table(spark, tables, "demand_readings")
    summed = defaultdict(float)
    seen = set()
    for r in daily_rollup(readings).collect():
        if r.valor_total is not None:
            key = (r.fecha[:7] if r.fecha is not None else None, r.tipo)
            summed[key] += r.valor_total
            seen.add(key)
    for r in monthly_rollup(readings).collect():
        key = (r.fecha, r.tipo)
        if r.valor_total is None:
            assert key not in seen
        else:
            assert math.isclose(r.valor_total, summed[key], rel_tol=1e-9, abs_tol=1e-6)


def test_rerun_overwrites_the_processed_table(spark, tables):
    from tidewater.plans.lake import Lake
    from tidewater.sinks.writers import write_processed

    lake = Lake.open(spark, tables, "overwrite_test")
    out = lake.path("processed", "daily")
    first = daily_rollup(_readings(spark))
    write_processed(first, out, ["fecha"], small=True)
    rerun = first.where("fecha = '2024-01-31'")
    write_processed(rerun, out, ["fecha"], small=True)
    back = spark.read.schema("fecha string, tipo string, valor_total double, porcentaje_promedio double").parquet(out)
    assert sorted(r.fecha for r in back.collect()) == ["2024-01-31", "2024-01-31"]


@pytest.mark.parametrize(
    "job, measure",
    [(energy.energy_daily_rollup, "valor_total"), (energy.energy_monthly_rollup, "valor_total"), (games.games_by_year, "total_games"), (games.games_by_genre, "total_games")],
)
def test_rollup_goes_to_the_chosen_path(spark, small_tables, tmp_path, job, measure):
    path = str(tmp_path / "rollup")
    for _ in range(2):  # a rerun replaces the table
        result = job(spark, small_tables, path)
    written = spark.read.parquet(path)
    total = F.sum(measure)
    assert written.count() == result.count()
    assert written.agg(total).first()[0] == pytest.approx(result.agg(total).first()[0])
