"""User transforms, withdrawn documents, balances and charts on rows where the answer is known."""

import os

import pytest
from pyspark.sql import types as T

from tests.helpers import assert_same_rows, duck_rows
from tidewater.operators.catalog import first_records, trending
from tidewater.operators.documents import withdraw_documents
from tidewater.operators.guard import guard_transform, python_transform
from tidewater.plans import curation_sql, documents, energy, games, games_sql

RECORD = T.StructType([T.StructField("record_id", T.StringType()), T.StructField("data", T.StringType())])


def test_guard_names_every_fault_of_a_python_transform(spark):
    sent = spark.createDataFrame([("a", "1"), ("b", "2"), ("b", "2"), ("c", "3"), ("d", "4"), ("e", "5"), ("e", "6"), (None, "7")], RECORD)
    faults = {"c": [], "d": [{"record_id": "d", "data": "x"}] * 2}

    def fn(record):
        if record["data"] == "6":
            return []
        return faults.get(record["record_id"], [record, {"record_id": "new", "data": ""}] if record["data"] == "1" else [record])

    guarded = guard_transform(sent, python_transform(fn, RECORD))
    got = {r.record_id: (r.sent, r.returned, r.error_type, r.accepted) for r in guarded.counts.collect()}
    assert got == {
        "a": (1, 1, None, 1), "b": (2, 2, None, 2), None: (1, 1, None, 1), "c": (1, 0, "lost", 0), "d": (1, 2, "repeated", 0),
        "e": (2, 1, "incomplete", 0), "new": (0, 1, "unknown_id", 0),
    }
    assert sorted(r.data for r in guarded.accepted.collect()) == ["1", "2", "2", "7"]
    assert sorted((r.data, r.error_type) for r in guarded.failed.collect()) == [("3", "lost"), ("4", "repeated"), ("5", "incomplete"), ("6", "incomplete")]


def test_guard_passes_a_faithful_transform(spark, tables):
    records = spark.read.parquet(f"{tables}/energy_envelopes.parquet")
    guarded = guard_transform(records, lambda df: df)
    assert guarded.failed.count() == 0 and guarded.accepted.count() == records.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", [
    (documents.energy_document_withdrawal, curation_sql.DOCUMENT_WITHDRAWAL_SQL),
    (energy.energy_rollup_history, curation_sql.ROLLUP_HISTORY_SQL),
    (games.games_trending, games_sql.TRENDING_SQL),
])
def test_jobs_match_sql(spark, data_root, folder, job, statement):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no odd rows beside the table folders")
    utc = "SET TimeZone = 'UTC'; " if "fetched_at" in statement else ""
    strip = lambda rows: [tuple(str(v)[:19] if hasattr(v, "year") else v for v in r) for r in rows]
    assert_same_rows(strip(job(spark, tables).collect()), strip(duck_rows(tables, utc + statement)))


def test_withdrawing_one_by_one_ends_the_same(spark, tables):
    readings = spark.read.parquet(f"{tables}/fetched_readings.parquet").where("tipo is not null and timestamp_origen is not null").cache()
    columns = ["area_id", "tipo", "timestamp_origen", "valor", "porcentaje", "doc_id"]
    bad = [r.doc_id for r in readings.select("doc_id").distinct().orderBy("doc_id").limit(3).collect()]
    step = readings
    for doc in reversed(bad):
        step = step.where(step["doc_id"] != doc)
    one = withdraw_documents(step, step["doc_id"] < 0).where("change != 'removed'").select(*columns)
    both = withdraw_documents(readings, readings["doc_id"].isin(bad)).where("change != 'removed'").select(*columns)
    assert_same_rows(one.collect(), both.collect())
    assert withdraw_documents(readings, readings["doc_id"] < 0).where("change != 'kept'").count() == 0


def test_hourly_balance_by_hand(spark):
    at = "2024-03-01T0{}:{}:00.000+01:00"
    rows = [(1, " REAL", 10.0, at.format(1, "00")), (1, "Real", 10.0, at.format(1, "00")), (1, "Real", 30.0, at.format(1, "05")),
            (1, "Eólica", 4.0, at.format(1, "00")), (1, "Eólica ", 8.0, at.format(1, "00")), (1, "Bombeo", -1.0, at.format(1, "10")),
            (1, "Prevista", 99.0, at.format(3, "00")), (2, "Real", float("nan"), at.format(1, "00")), (2, "Solar", 5.0, at.format(2, "00")), (2, "Real", 5.0, "2024-03-01")]
    from tidewater.operators.readings import hourly_balance

    got = hourly_balance(spark.createDataFrame(rows, "area_id long, tipo string, valor double, timestamp_origen string"))
    got = got.selectExpr("area_id", "unix_seconds(hour) % 86400 / 3600", "demand_mwh", "generation_mwh", "series", "net_import_mwh").collect()
    assert sorted(map(tuple, got)) == [(1, 0.0, 20.0, 5.0, 2, 15.0), (2, 1.0, None, 5.0, 1, None)]


def test_first_records_of_a_large_share_match_a_sort(spark):
    rows = spark.range(400_000).selectExpr("hash(id) % 1000 AS a", "id AS b").repartition(7)
    got = first_records(rows, 200_000, ["a", "b"])
    assert got.count() == 200_000
    assert got.exceptAll(rows.orderBy("a", "b").limit(200_000)).count() == 0


def test_trending_needs_growth_over_earlier_months(spark):
    rows = [("1", "x", 5, "2024-01-05"), ("1", "x", 9, "2024-03-05"), ("1", "x", 9, "2024-03-05"), ("2", "y", 9, "2024-01-01"),
            ("2", "y", 9, "2024-03-01"), ("3", "z", 50, "2024-03-01"), (None, "n", 1, "2024-03-01")]
    games_ = spark.createDataFrame(rows, "appid string, name string, recommendations long, processing_timestamp string")
    assert [tuple(r) for r in trending(games_).collect()] == [("2024-03", 1, "1", "x", 9, 4)]
