import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tidewater.operators import documents as docs_ops
from tidewater.plans import documents


def _docs(folder):
    return pq.read_table(f"{folder}/demand_docs.parquet").to_pylist()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_publish_flattens_every_value(spark, folder):
    got = documents.energy_publish_readings(spark, folder).collect()
    want = Counter()
    for d in _docs(folder):
        for s in d["included"] or []:
            for v in (s["attributes"]["values"] or []):
                want[(d["doc_id"], s["attributes"]["title"], v["value"], v["datetime"], v["percentage"])] += 1
    assert Counter((r.doc_id, r.tipo, r.valor, r.timestamp_origen, r.porcentaje) for r in got) == want
    for r in got[:500]:
        msg = json.loads(r.message)
        assert set(msg) == {"tipo", "valor", "timestamp_origen", "porcentaje"}
        assert (msg["tipo"], msg["valor"], msg["timestamp_origen"], msg["porcentaje"]) == (
            r.tipo, r.valor, r.timestamp_origen, r.porcentaje)
        assert r.message_key == r.tipo


def test_document_checks(spark, folder):
    got = {r.doc_id: r for r in documents.energy_document_validation(spark, folder).collect()}
    for d in _docs(folder):
        inc = d["included"] or []
        titles = [s["attributes"]["title"] for s in inc]
        vals = [v for s in inc for v in (s["attributes"]["values"] or [])]
        seen, repeated = set(), 0
        for t in titles:
            if t is not None:
                repeated += t in seen
                seen.add(t)
        r = got[d["doc_id"]]
        assert r.series == len(inc)
        assert r.readings == len(vals)
        assert r.empty_series == sum(1 for s in inc if not s["attributes"]["values"])
        assert r.untitled_series == sum(1 for t in titles if t is None)
        assert r.repeated_titles == repeated
        assert r.null_values == sum(1 for v in vals if v["value"] is None)
        assert r.null_percentages == sum(1 for v in vals if v["percentage"] is None)
        assert r.valid == (d["included"] is not None and len(inc) > 0 and r.empty_series == 0
                           and r.untitled_series == 0 and repeated == 0)


def test_latest_readings_keep_latest_fetch(spark, folder):
    got = {(r.area_id, r.tipo, r.timestamp_origen): r for r in documents.energy_latest_readings_upsert(spark, folder).collect()}
    best = {}
    for d in _docs(folder):
        for s in d["included"] or []:
            t = s["attributes"]["title"]
            for v in s["attributes"]["values"] or []:
                if t is None or v["datetime"] is None:
                    continue
                k = (d["area_id"], t, v["datetime"])
                if k not in best or d["fetched_at"] > best[k][0]:
                    best[k] = (d["fetched_at"], d["doc_id"])
    assert set(got) == set(best)
    for k, (fetched, _) in best.items():
        assert got[k].fetched_at.replace(tzinfo=None) == fetched.replace(tzinfo=None) or got[k].fetched_at == fetched


def test_latest_merge_is_order_free_and_idempotent(spark, tables):
    from pyspark.sql import functions as F

    from tidewater.plans.lake import Lake
    from tidewater.sinks.current import CurrentTable

    docs = documents._docs(spark, tables)
    readings = docs_ops.keyed_readings(docs)
    order = F.struct(F.unix_micros("fetched_at"), F.col("doc_id"))
    lake = Lake.open(spark, tables, "merge_order_test")
    keys = ["area_id", "tipo", "timestamp_origen"]
    one = CurrentTable(spark, lake.database, "one", lake.path("one"), keys)
    one.merge_latest(readings, order, "1")
    two = CurrentTable(spark, lake.database, "two", lake.path("two"), keys)
    newest_first = readings.where(F.col("doc_id") % 2 == 0)
    two.merge_latest(newest_first, order, "1")
    two.merge_latest(readings.where(F.col("doc_id") % 2 == 1), order, "2")
    two.merge_latest(readings.where(F.col("doc_id") % 2 == 1), order, "3")
    cols = ["area_id", "tipo", "timestamp_origen", "doc_id"]
    assert sorted(map(tuple, one.read().select(*cols).collect())) == sorted(map(tuple, two.read().select(*cols).collect()))


def test_document_checks_match_sql(spark, folder):
    from tests.helpers import assert_same_rows, duck_rows

    got = documents.energy_document_validation(spark, folder).collect()
    assert_same_rows(got, duck_rows(folder, documents.DOCUMENT_VALIDATION_SQL))
