"""Growing folders: incremental rollup, discovery and compaction touch only what is new or small."""

import os

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tidewater.operators.maintenance import IncrementalDailyRollup, compact_table
from tidewater.operators.rollups import daily_parts, daily_rollup, rollup_history
from tidewater.plans.lake import Lake
from tidewater.sources.catalog import discover_table
from tidewater.sources.ledger import FileLedger

SCHEMA = "tipo string, valor double, timestamp_origen string, porcentaje double, processing_date string"


def _readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _land(df, zone):
    df.repartition(1).write.mode("append").partitionBy("processing_date").json(zone)


def _spoil(folder):
    """Swap the content of a folder's files for as many zeros, unnoticed by a listing: whoever opens them fails."""
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        before = os.stat(path)
        with open(path, "wb") as file:
            file.write(bytes(before.st_size))
        os.utime(path, ns=(before.st_atime_ns, before.st_mtime_ns))


def test_merge_reads_only_new_arrival_folders(spark, tmp_path):
    zone = str(tmp_path / "zone")
    early = _readings(spark, [("Real", 1.0, "2024-01-01T00:00", 0.5, "2024-01-02"), ("Real", None, "", None, "2024-01-02"),
                              (None, 2.0, None, 1.0, "2024-01-03"), ("Real", 4.0, "2024-01-02T00:00", None, "2024-01-03")])
    late = _readings(spark, [("Real", 8.0, "2024-01-01T01:00", 0.25, "2024-02-01"), ("Eólica", 3.0, "2024-01-05T01:00", 0.25, "2024-02-01")])
    _land(early, zone)
    rollup = IncrementalDailyRollup(spark, str(tmp_path / "rollup"))
    assert rollup.merge(zone, early.schema, before="2024-01-03") == ["2024-01-02"]
    assert rollup.merge(zone, early.schema) == ["2024-01-03"]
    _land(late, zone)
    for date in ("2024-01-02", "2024-01-03"):
        _spoil(os.path.join(zone, f"processing_date={date}"))
    assert rollup.merge(zone, early.schema) == ["2024-02-01"]
    assert rollup.merge(zone, early.schema) == []
    assert_same_rows(rollup.read().collect(), daily_rollup(early.union(late)).collect())


def test_merge_replaces_a_date_that_landed_again(spark, tmp_path):
    zone = str(tmp_path / "zone")
    first = _readings(spark, [("Real", 1.0, "2024-01-01T00:00", 0.5, "2024-01-02"), ("Real", 5.0, "2024-01-09T00:00", 0.5, "2024-01-02")])
    again = _readings(spark, [("Real", 7.0, "2024-01-01T00:00", 0.5, "2024-01-02")])
    _land(first, zone)
    rollup = IncrementalDailyRollup(spark, str(tmp_path / "rollup"))
    rollup.merge(zone, first.schema)
    again.write.mode("overwrite").partitionBy("processing_date").json(zone)
    rollup.merge(zone, first.schema)
    assert_same_rows(rollup.read().collect(), daily_rollup(again).collect())


def test_history_gives_the_rollup_of_every_date(spark, tables):
    readings = spark.read.parquet(f"{tables}/demand_readings.parquet")
    history = rollup_history(daily_parts(readings)).cache()
    for date in ("2023-01-20", "2024-03-31", "2030-01-01"):
        then = history.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))
        want = daily_rollup(readings.where(F.col("processing_date") <= date))
        assert_same_rows(then.select("fecha", "tipo", "valor_total", "porcentaje_promedio").collect(), want.collect())


def test_discovery_opens_new_files_only_and_still_widens(spark, tmp_path):
    lake = Lake.open(spark, str(tmp_path), "ledger_discovery")
    zone, ledger = str(tmp_path / "zone"), FileLedger(spark, str(tmp_path / "seen"))
    spark.createDataFrame([(1, "a", "2020")], "n long, s string, year string").write.partitionBy("year").json(zone)
    table = discover_table(spark, zone, lake.database, "t", ["year"], ledger=ledger)
    _spoil(os.path.join(zone, "year=2020"))
    spark.createDataFrame([(1.5, True, "2021")], "n double, extra boolean, year string").write.mode("append").partitionBy("year").json(zone)
    opened = ledger.new_files(zone).select("path").collect()
    assert len(opened) == 1 and "year=2021" in opened[0]["path"]
    discover_table(spark, zone, lake.database, "t", ["year"], ledger=ledger)
    assert dict(spark.table(table).dtypes) == {"n": "double", "s": "string", "extra": "boolean", "year": "string"}
    assert ledger.new_files(zone).count() == 0


def test_compaction_touches_only_folders_with_small_files(spark, tmp_path):
    lake = Lake.open(spark, str(tmp_path), "ledger_compaction")
    zone = str(tmp_path / "zone")
    rows = spark.range(400).select("id", F.when(F.col("id") % 2 == 0, "it's 1/2").otherwise("b").alias("part"))
    rows.where("part != 'b'").repartition(4).write.partitionBy("part").json(zone)
    rows.where("part = 'b'").repartition(1).write.mode("append").partitionBy("part").json(zone)
    table = discover_table(spark, zone, lake.database, "t", ["part"])
    assert compact_table(spark, table, "part", str(tmp_path / "packed")) == 1
    folders = {path.rsplit("/", 3)[-3] for path in spark.table(table).inputFiles()}
    assert folders == {"zone", "packed"} and len(spark.table(table).inputFiles()) == 2
    assert sorted(map(tuple, spark.table(table).select("id", "part").collect())) == sorted(map(tuple, rows.collect()))
    assert compact_table(spark, table, "part", str(tmp_path / "again")) == 0
