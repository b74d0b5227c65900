import json
from collections import Counter

import pyarrow.parquet as pq

from tests.test_delivery import classify, game_fields
from tidewater.operators.replay import repair_errors
from tidewater.plans import replay


def test_replay_accounts_for_every_quarantined_record(spark, tables):
    got = replay.dead_letter_replay(spark, tables).collect()
    want = Counter()
    for stream, name in (("energy", "energy_envelopes"), ("games", "game_envelopes")):
        for row in pq.read_table(f"{tables}/{name}.parquet").to_pylist():
            err, value = classify(row["data"])
            if not err and stream == "games":
                err, _ = game_fields(value)
            if err:
                want[(stream, row["record_id"], err)] += 1
    assert Counter((r.stream, r.record_id, r.previous_error) for r in got) == want
    for r in got:
        if r.error_type is None:
            assert r.landed_under is not None
            json.loads(r.body)
        else:
            assert r.body is None


def test_repairs(spark):
    import base64

    def b64(raw):
        return base64.b64encode(raw).decode()

    # Broken payloads made up for the test: trailing comma, bare NaN, a lost opening brace, missing padding.
    rows = [
        ("1", b64(b'{"tipo": "Real",}'), "bad_json"),
        ("2", b64(b'{"tipo": "Real", "valor": NaN}'), "bad_json"),
        ("3", b64(b'\xff"tipo": "Real", "valor": 1}'), "bad_utf8"),
        ("4", base64.b64encode(b'{"a": 1}').decode().rstrip("="), "bad_base64"),
        ("5", "!!!", "bad_base64"),
        ("6", b64(b"{bad"), "bad_json"),
    ]
    df = spark.createDataFrame(rows, "record_id string, data string, error_type string")
    got = {r.record_id: r for r in repair_errors(df).selectExpr("record_id", "error_type", "to_json(payload) AS body").collect()}
    assert json.loads(got["1"].body) == {"tipo": "Real"}
    assert json.loads(got["2"].body) == {"tipo": "Real", "valor": None}
    assert json.loads(got["3"].body) == {"tipo": "Real", "valor": 1}
    assert json.loads(got["4"].body) == {"a": 1}
    assert got["5"].error_type == "bad_base64" and got["6"].error_type == "bad_json"
