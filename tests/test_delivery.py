import base64
import binascii
import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, duck_rows
from tidewater.plans import delivery

NOW = dt.datetime(2025, 7, 1, 12, 30, 15, 250000, tzinfo=dt.timezone.utc)


def _strict_object_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def classify(data):
    """Independent decoder: strict base64, UTF-8, JSON without NaN or repeated keys."""
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return "bad_base64", None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        return None, json.loads(text, object_pairs_hook=_strict_object_pairs, parse_constant=_reject_constant)
    except ValueError:
        return "bad_json", None


def game_fields(value):
    """Labels and partition key as the games transform assigns them, or bad_field."""
    if not isinstance(value, dict):
        return "bad_field", None
    try:
        p = float(value.get("price", 0))
        r = int(value.get("recommendations", 0)) if not isinstance(value.get("recommendations", 0), str) else int(
            value["recommendations"].strip()
        )
    except (TypeError, ValueError):
        return "bad_field", None
    cat = "Free" if p == 0 else "Budget" if p < 10 else "Standard" if p < 30 else "Premium" if p < 60 else "Deluxe"
    pop = "New" if r == 0 else "Low" if r < 100 else "Medium" if r < 1000 else "High" if r < 10000 else "Very High"
    year = value.get("release_year", "unknown")
    year = "unknown" if not year else (year if isinstance(year, str) else json.dumps(year) if not isinstance(year, bool) else str(year))
    return None, (cat, pop, year)


def _rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_energy_transform_replies(spark, tables):
    got = {r.record_id: r for r in delivery.energy_transform_envelopes(spark, tables, NOW).collect()}
    rows = _rows(tables, "energy_envelopes")
    assert len(delivery.energy_transform_envelopes(spark, tables, NOW).collect()) == len(rows)
    for row in rows:
        err, value = classify(row["data"])
        reply = got[row["record_id"]]
        if err:
            assert reply.result == "ProcessingFailed" and reply.out_data == row["data"] and reply.partition_keys is None
        else:
            assert reply.result == "Ok"
            decoded = base64.b64decode(reply.out_data, validate=True).decode("utf-8")
            assert decoded.endswith("\n") and json.loads(decoded[:-1]) == value
            assert reply.partition_keys == {"processing_date": "2025-07-01"}


def test_games_transform_replies(spark, tables):
    got = {r.record_id: r for r in delivery.games_transform_envelopes(spark, tables, NOW).collect()}
    for row in _rows(tables, "game_envelopes"):
        err, value = classify(row["data"])
        if not err:
            err, fields = game_fields(value)
        reply = got[row["record_id"]]
        if err:
            assert reply.result == "ProcessingFailed" and reply.out_data == row["data"], row["record_id"]
            continue
        cat, pop, year = fields
        body = json.loads(base64.b64decode(reply.out_data).decode("utf-8"))
        assert reply.partition_keys == {"release_year": year}
        assert body["price_category"] == cat and body["popularity"] == pop
        assert dt.datetime.fromisoformat(body["processing_timestamp"]) == NOW
        expected = {k: v for k, v in value.items() if k not in ("release_year", "processing_timestamp", "price_category", "popularity")}
        assert {k: v for k, v in body.items() if k not in ("processing_timestamp", "price_category", "popularity")} == expected


def test_dead_letter_summary(spark, tables):
    expected = defaultdict(lambda: [0, set()])
    for stream, name in (("energy", "energy_envelopes"), ("games", "game_envelopes")):
        for row in _rows(tables, name):
            err, value = classify(row["data"])
            if not err and stream == "games":
                err, _ = game_fields(value)
            if err:
                expected[(stream, err)][0] += 1
                expected[(stream, err)][1].add(row["record_id"])
    want = [(s, e, n, len(ids)) for (s, e), (n, ids) in expected.items()]
    assert_same_rows(delivery.dead_letter_summary(spark, tables).collect(), want)


def test_routing_key_skew(spark, tables):
    assert_same_rows(delivery.routing_key_skew(spark, tables).collect(), duck_rows(tables, delivery.ROUTING_KEY_SKEW_SQL))


def test_arrival_lag(spark, tables):
    import re

    shape = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}:\d{2}")
    acc = defaultdict(list)
    for row in _rows(tables, "energy_envelopes"):
        err, value = classify(row["data"])
        if err or not isinstance(value, dict):
            continue
        ts = value.get("timestamp_origen")
        if not isinstance(ts, str) or not shape.fullmatch(ts):
            continue
        lag = (row["arrival_ts"] - dt.datetime.fromisoformat(ts)).total_seconds()
        acc[row["arrival_ts"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d")].append(lag)
    want = [(d, len(v), sum(v) / len(v), max(v), sum(1 for x in v if x > 3600)) for d, v in acc.items()]
    assert_same_rows(delivery.stream_arrival_lag(spark, tables).collect(), want, rel=1e-6)


def test_schema_drift(spark, tables):
    acc = {}
    for row in _rows(tables, "game_envelopes"):
        err, value = classify(row["data"])
        if err or not isinstance(value, dict):
            continue
        for k, v in value.items():
            a = acc.setdefault(k, [0, 0, row["arrival_ts"], row["arrival_ts"]])
            a[0] += 1
            a[1] += v is None
            a[2] = min(a[2], row["arrival_ts"])
            a[3] = max(a[3], row["arrival_ts"])
    got = {r.field: (r.records, r.null_values, r.first_seen, r.last_seen) for r in delivery.games_schema_drift(spark, tables).collect()}
    assert set(got) == set(acc)
    for k, (n, nulls, first, last) in acc.items():
        assert got[k][:2] == (n, nulls)
        assert got[k][2].replace(tzinfo=None) == first.astimezone(dt.timezone.utc).replace(tzinfo=None) or got[k][2] == first


def test_custom_transform_keeps_every_record(spark, tables):
    out = delivery.custom_record_transform(spark, tables)
    counts = Counter((r.stream, r.record_id) for r in out.collect())
    want = Counter()
    for stream, name in (("energy", "energy_envelopes"), ("games", "game_envelopes")):
        for row in _rows(tables, name):
            want[(stream, row["record_id"])] += 1
    assert counts == want
