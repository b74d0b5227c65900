"""Physical-plan checks: the shapes the jobs rely on for scale."""

import pytest

from tidewater.operators import catalog, envelopes, readings
from tidewater.operators.rollups import daily_rollup, monthly_rollup, stats_by_genre, stats_by_year
from tidewater.plans.delivery import run_clock
from tidewater.sources.files import load_table


def _initial_plan(df) -> str:
    """The physical plan before adaptive re-planning (exchanges are all visible)."""
    plan = df._jdf.queryExecution().executedPlan()
    return plan.toString() if "AdaptiveSparkPlan" not in plan.nodeName() else plan.initialPlan().toString()


@pytest.mark.parametrize("rollup", [daily_rollup, monthly_rollup])
def test_period_rollup_is_one_exchange_with_partial_aggregation(spark, tables, rollup):
    plan = _initial_plan(rollup(load_table(spark, tables, "demand_readings")))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan and "partial_avg" in plan
    assert "ReadSchema: struct<tipo:string,valor:double,timestamp_origen:string,porcentaje:double>" in plan


@pytest.mark.parametrize("rollup", [stats_by_year, stats_by_genre])
def test_game_rollups_prune_columns(spark, tables, rollup):
    plan = _initial_plan(rollup(load_table(spark, tables, "raw_games")))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<" in plan and "name:" not in plan.split("ReadSchema: ")[1].split(">")[0]


def test_filters_reach_the_scan(spark, tables):
    plan = _initial_plan(readings.forecast_accuracy(load_table(spark, tables, "demand_readings")))
    assert "PushedFilters: [In(tipo, [Prevista,Real]), IsNotNull(valor), IsNotNull(timestamp_origen)]" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda s, t: daily_rollup(load_table(s, t, "demand_readings")),
        lambda s, t: readings.series_gaps(load_table(s, t, "demand_readings")),
        lambda s, t: readings.anomaly_readings(load_table(s, t, "demand_readings")),
        lambda s, t: catalog.top_in_genre(load_table(s, t, "raw_games")),
        lambda s, t: catalog.label_audit(load_table(s, t, "raw_games")),
        lambda s, t: envelopes.enrich_games(envelopes.decode_envelopes(load_table(s, t, "game_envelopes")),
                                            run_clock()),
        lambda s, t: envelopes.arrival_records(envelopes.decode_envelopes(load_table(s, t, "energy_envelopes")),
                                               run_clock()),
    ],
)
def test_no_python_evaluation(spark, tables, build):
    plan = _initial_plan(build(spark, tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_limits_before_each_shuffle(spark, tables):
    plan = _initial_plan(catalog.top_in_genre(load_table(spark, tables, "raw_games")))
    assert plan.count("WindowGroupLimit") >= 2


def test_parameterised_query_prunes_partitions(spark, tables):
    from tidewater.plans import adhoc
    from tidewater.plans.lake import Lake
    from tidewater.sources.catalog import register_table

    lake = Lake.open(spark, tables, "prune_test")
    # Readings made up for the test, landed under two arrival dates.
    df = spark.createDataFrame(
        [("Real", 1.0, "2024-03-30T00:00:00.000+01:00", None, 1, "2024-03-30"),
         ("Real", 2.0, "2024-03-31T00:00:00.000+01:00", 1.0, 1, "2024-03-31")],
        "tipo string, valor double, timestamp_origen string, porcentaje double, area_id bigint, processing_date string",
    )
    path = lake.path("raw")
    df.write.partitionBy("processing_date").parquet(path)
    table = register_table(spark, lake.database, "raw", path, "parquet", df.drop("processing_date").schema,
                           ["processing_date"])
    result = adhoc.readings_for_arrival_date(spark, table, "2024-03-31")
    assert "PartitionFilters: [isnotnull(processing_date" in _initial_plan(result)
    assert [(r.valor, r.processing_date) for r in result.collect()] == [(2.0, "2024-03-31")]
