import json

import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, duck_rows
from tidewater.plans import flows, games_sql


def test_energy_end_to_end_equals_direct_rollup(spark, tables):
    assert_same_rows(flows.energy_end_to_end(spark, tables).collect(), duck_rows(tables, flows.ENERGY_END_TO_END_SQL))


def test_games_end_to_end_equals_typed_rollup(spark, tables):
    got = flows.games_end_to_end(spark, tables).collect()
    assert_same_rows(got, duck_rows(tables, games_sql.GAMES_END_TO_END_SQL))
    years = [r.release_year for r in got]
    assert years == sorted(years)


def test_latest_upsert(spark, tables):
    assert_same_rows(flows.games_latest_upsert(spark, tables).collect(), duck_rows(tables, flows.GAMES_LATEST_UPSERT_SQL))


def test_publish_first_records_in_file_order(spark, tables):
    rows = sorted(pq.read_table(f"{tables}/game_rows.parquet").to_pylist(), key=lambda r: (r["source_file"], r["line_no"]))
    got = flows.games_publish_records(spark, tables, n=150).collect()
    assert sorted((r.source_file, r.line_no) for r in got) == [(r["source_file"], r["line_no"]) for r in rows[:150]]
    for r in got:
        if r.error_type is None:
            msg = json.loads(r.message)
            assert msg["price"] == r.price and msg["recommendations"] == r.recommendations
            assert msg["appid"] == r.appid and msg["genres"] == r.genres
            expected_key = "Unknown" if not r.genres else r.genres.split(";")[0]
            assert r.routing_key == expected_key
        else:
            assert r.price is None and r.message is None and r.routing_key is None


def test_rollup_audit_counts(spark, tables):
    got = {r.stage: r for r in flows.rollup_run_audit(spark, tables).collect()}
    (n,) = duck_rows(tables, "SELECT count(*) FROM demand_readings")[0]
    (g,) = duck_rows(tables, "SELECT count(*) FROM (SELECT DISTINCT substring(timestamp_origen,1,10), tipo FROM demand_readings)")[0]
    assert got["read"].row_count == n
    assert got["aggregated"].row_count == g
    assert got["written"].row_count == g
    assert "timestamp_origen:string" in got["read"].schema
