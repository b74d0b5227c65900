import base64
import datetime as dt
import json
from tidewater.plans.lake import Lake
from tidewater.sinks.current import CurrentTable
from tidewater.sources.files import read_record_stream
from tidewater.streaming import rollups as live

NOW = dt.datetime(2025, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2025, 1, 1, 0, 0)


def _env(i, payload, delay=0):
    data = payload if isinstance(payload, str) and payload.startswith("!") else base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload).decode()
    return (f"id-{i}", "Real", data, T0 + dt.timedelta(minutes=i + delay), "shard-0", str(i))


def _batches():
    # Delivery records made up for the test: readings, a redelivery, and undecodable payloads.
    reading = '{"tipo": "Real", "valor": %d.5, "timestamp_origen": "2024-01-0%dT00:00:00.000+01:00", "porcentaje": null}'
    first = [_env(i, reading % (i, 1 + i % 3)) for i in range(6)] + [_env(2, reading % (2, 3)), _env(90, "!!!")]
    second = [_env(i, reading % (i, 1 + i % 3)) for i in range(6, 10)] + [_env(91, b"\xff{"), _env(92, "{bad")]
    return first, second


def test_live_rollup_equals_batch(spark, tables):
    lake = Lake.open(spark, tables, "live_test")
    feed = lake.path("feed")
    schema = "tipo string, valor double, timestamp_origen string, porcentaje double, area_id bigint, processing_date string"
    # Readings made up for the test; the second file holds a late reading for an old day.
    one = [("Real", 1.0, "2024-01-01T00:00:00.000+01:00", 0.5, 1, "2024-01-01"),
           (None, 2.0, "2024-01-01T00:05:00.000+01:00", None, 1, "2024-01-01")]
    two = [("Real", 3.0, "2024-01-01T00:10:00.000+01:00", 1.0, 1, "2024-03-01"),
           ("Real", None, None, None, 1, "2024-03-01")]
    table = CurrentTable(spark, lake.database, "daily_live", lake.path("result"), live.KEYS["daily"], buckets=2)
    struct = spark.createDataFrame([], schema).schema
    for rows in (one, two):
        # Each file arrives before a (re)start of the query from the same checkpoint.
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        stream = read_record_stream(spark, feed, struct, max_files_per_trigger=1)
        live.start_live_rollup(live.daily_rollup_stream(stream), table, lake.path("cp")).awaitTermination()
    stream = read_record_stream(spark, feed, struct, max_files_per_trigger=1)
    live.start_live_rollup(live.daily_rollup_stream(stream), table, lake.path("cp")).awaitTermination()
    got = {(r.fecha, r.tipo): (r.valor_total, r.porcentaje_promedio, r.readings) for r in table.read().collect()}
    assert got == {("2024-01-01", "Real"): (4.0, 0.75, 2), ("2024-01-01", None): (2.0, None, 1),
                   (None, "Real"): (None, None, 1)}
