import pytest

from tests.helpers import assert_same_rows, duck_rows
from tidewater.plans import energy
from tidewater.plans import energy_sql as sql

CASES = [
    (energy.energy_daily_rollup_dedup, sql.DEDUP_DAILY_ROLLUP_SQL),
    (energy.energy_utc_daily_rollup, sql.UTC_DAILY_ROLLUP_SQL),
    (energy.energy_hourly_profile, sql.HOURLY_PROFILE_SQL),
    (energy.energy_series_gaps, sql.SERIES_GAPS_SQL),
    (energy.late_readings_report, sql.LATE_READINGS_SQL),
    (energy.energy_daily_extremes, sql.DAILY_EXTREMES_SQL),
    (energy.energy_peak_days, sql.PEAK_DAYS_SQL),
    (energy.energy_rolling_7day, sql.ROLLING_7DAY_SQL),
    (energy.energy_monthly_mix_share, sql.MONTHLY_MIX_SHARE_SQL),
    (energy.energy_forecast_accuracy, sql.FORECAST_ACCURACY_SQL),
    (energy.energy_series_inventory, sql.SERIES_INVENTORY_SQL),
    (energy.energy_anomaly_readings, sql.ANOMALY_READINGS_SQL),
    (energy.energy_reading_validation, sql.READING_VALIDATION_SQL),
    (energy.energy_area_day_completeness_alerts, sql.COMPLETENESS_ALERTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, statement):
    assert_same_rows(job(spark, tables).collect(), duck_rows(tables, statement))


@pytest.mark.parametrize("job,statement", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_sql_on_odd_rows(spark, data_root, job, statement):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd).collect(), duck_rows(odd, statement))


def test_quantiles_within_rank_error(spark, tables):
    import duckdb

    got = energy.energy_value_quantiles_approx(spark, tables).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW demand_readings AS SELECT * FROM read_parquet('{tables}/demand_readings.parquet')")
    for r in got[:40]:
        vals = sorted(
            v
            for (v,) in con.execute(
                "SELECT valor FROM demand_readings WHERE valor IS NOT NULL AND substring(timestamp_origen,1,7) "
                "IS NOT DISTINCT FROM ? AND tipo IS NOT DISTINCT FROM ?",
                [r.month, r.tipo],
            ).fetchall()
        )
        assert r.n == len(vals)
        for q, got_v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            import math

            target = math.ceil(q * r.n)
            lo = max(1, target - int(0.01 * r.n)) - 1
            hi = min(r.n, target + int(0.01 * r.n))
            assert vals[lo] <= got_v <= vals[hi - 1]
        assert r.p50 <= r.p95 <= r.p99


def test_distinct_readings_within_five_percent(spark, tables):
    exact = dict(
        duck_rows(
            tables,
            "SELECT substring(timestamp_origen,1,10), count(DISTINCT (area_id, tipo, timestamp_origen)) "
            "FROM demand_readings WHERE timestamp_origen IS NOT NULL GROUP BY 1",
        )
    )
    for r in energy.energy_distinct_readings_approx(spark, tables).collect():
        assert abs(r.approx_distinct - exact[r.fecha]) <= 0.05 * exact[r.fecha]
        assert r.approx_distinct <= r.rows * 1.05
