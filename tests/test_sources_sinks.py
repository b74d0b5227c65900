import json


from tidewater.operators.documents import DOCUMENT_SCHEMA, flatten_series
from tidewater.plans.lake import Lake
from tidewater.sinks.writers import MESSAGE_SCHEMA, publish_records, write_dead_letters, write_raw
from tidewater.sources.catalog import discover_table, query_lake
from tidewater.sources.files import read_csv_text, read_json_document


def test_json_documents_flatten(spark, tables, tmp_path):
    # A fetched document made up for the test: a month boundary, null measures and an empty series.
    doc = {"doc_id": 1, "area_id": 7, "widget": "demanda", "fetched_at": "2024-02-03T00:00:00Z", "included": [
        {"attributes": {"title": "Real", "values": [
            {"value": 100, "percentage": 0.25, "datetime": "2024-01-31T23:50:00.000+01:00"},
            {"value": 200, "percentage": 0.75, "datetime": "2024-01-31T23:55:00.000+01:00"},
            {"value": 50, "percentage": None, "datetime": "2024-02-01T00:00:00.000+01:00"},
            {"value": 25, "percentage": 0.5, "datetime": "2024-02-02T00:00:00.000+01:00"}]}},
        {"attributes": {"title": "Prevista", "values": [
            {"value": None, "percentage": 1.0, "datetime": "2024-01-31T23:55:00.000+01:00"}]}},
        {"attributes": {"title": "Programada", "values": []}}]}
    path = tmp_path / "doc.json"
    path.write_text(json.dumps(doc, indent=2))
    docs = read_json_document(spark, str(path), DOCUMENT_SCHEMA)
    rows = flatten_series(docs).collect()
    assert len(rows) == 5
    assert {(r.tipo, r.valor) for r in rows} == {("Real", 100.0), ("Real", 200.0), ("Real", 50.0), ("Real", 25.0),
                                                 ("Prevista", None)}


def test_csv_text_keeps_quotes_and_newlines(spark, tmp_path):
    # CSV rows made up for the test: doubled quotes, a quoted newline, empty fields and a short record.
    text = (
        "appid,name,release_year,release_date,genres,categories,price,recommendations,developer,publisher\n"
        '1,"Alpha, ""One""",2021,"Jan 5, 2021",Action;Indie,Single-player,0,0,DevA,PubA\n'
        '2,"Two\nLines",2021,"Mar 1, 2021",Action,Co-op,9.5,99,DevA,PubA\n'
        "5,Epsilon,,,,,60,10000,,\n"
        "6,Short\n"
    )
    (tmp_path / "games.csv").write_text(text)
    rows = read_csv_text(spark, str(tmp_path / "games.csv")).orderBy("record_no").collect()
    assert [r.appid for r in rows] == ["1", "2", "5", "6"]
    assert rows[0].name == 'Alpha, "One"' and rows[1].name == "Two\nLines"
    assert rows[3].release_year is None and rows[3].publisher is None
    assert all(r.source_file.endswith("games.csv") for r in rows)


def test_publish_and_zones(spark, tables):
    lake = Lake.open(spark, tables, "sink_test")
    df = spark.createDataFrame([("Real", 1.5, None), ("Prevista", None, "x")], "tipo string, valor double, note string")
    sent = publish_records(df, "tipo", ["tipo", "valor", "note"], lake.path("stream"))
    assert sent == 2
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(lake.path("stream")).collect()
    assert {m.key for m in messages} == {"Real", "Prevista"}
    assert {json.loads(m.value)["note"] for m in messages} == {None, "x"}

    landed = spark.createDataFrame([('{"a":1}', "2025-01-01"), ('{"a":2}', "2025-01-02")], "body string, day string")
    write_raw(landed, lake.path("raw"), "day")
    back = spark.read.schema("value string, day string").text(lake.path("raw")).collect()
    assert sorted((r.day, json.loads(r.value)["a"]) for r in back) == [("2025-01-01", 1), ("2025-01-02", 2)]
    bad = spark.createDataFrame([("r1", "!!!", "bad_base64")], "record_id string, data string, error_type string")
    write_dead_letters(bad, lake.path("errors"))
    assert spark.read.schema("record_id string, data string, error_type string").json(lake.path("errors")).collect()[0].data == "!!!"


def test_discovery_adds_columns_and_partitions(spark, tables):
    lake = Lake.open(spark, tables, "discover_test")
    path = lake.path("raw")
    spark.createDataFrame([('{"tipo":"Real","valor":1.0}', "2021")], "value string, year string").write.partitionBy(
        "year").text(path)
    table = discover_table(spark, path, lake.database, "raw", ["year"], fmt="json")
    assert {c.name for c in spark.catalog.listColumns(table.replace("`", ""))} == {"tipo", "valor", "year"}
    spark.createDataFrame([('{"tipo":"Real","valor":2.0,"extra":"x"}', "unknown")], "value string, year string").write.mode(
        "append").partitionBy("year").text(path)
    discover_table(spark, path, lake.database, "raw", ["year"], fmt="json")
    cols = {c.name: c for c in spark.catalog.listColumns(table.replace("`", ""))}
    assert set(cols) == {"tipo", "valor", "year", "extra"} and cols["year"].isPartition and cols["year"].dataType == "string"
    rows = query_lake(spark, f"SELECT year, valor FROM {table} WHERE year = :y", {"y": "2021"}).collect()
    assert [(r.year, r.valor) for r in rows] == [("2021", 1.0)]
    assert spark.table(table).count() == 2
