import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tidewater.functions.numeric import decimal_text_ok, integer_text_ok, parse_decimal_text, parse_integer_text
from tidewater.functions.text import clean_genre_tokens, period_key, routing_key, split_tokens
from tidewater.functions.time import event_instant, local_hour, utc_date, valid_date_prefix, well_formed_time
from tidewater.operators.envelopes import decode_envelopes, encode_envelopes, enrich_games
from tidewater.plans.delivery import run_clock


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "genres,key",
    [("Action;Indie", "Action"), ("RPG; Indie", "RPG"), ("", "Unknown"), (None, "Unknown"), (";Action", ""),
     ("Action", "Action")],
)
def test_routing_key(spark, genres, key):
    assert _one(spark, routing_key, genres) == key


@pytest.mark.parametrize("genres,tokens", [("", [""]), ("A;", ["A", ""]), ("A; B;A", ["A", " B", "A"]), (None, None)])
def test_split_tokens(spark, genres, tokens):
    assert _one(spark, split_tokens, genres) == tokens


def test_clean_tokens(spark):
    # NFKC folds the full-width letters; the non-breaking space is trimmed; duplicates collapse.
    assert _one(spark, clean_genre_tokens, " Action ;ＲＰＧ;action; rpg ;;") == ["action", "rpg"]


@pytest.mark.parametrize(
    "text,ok",
    [(" 4.99 ", True), ("Free", False), ("$4.99", False), ("1,99", False), ("1_000.5", True), ("1__0", False),
     ("nan", True), ("-inf", True), ("1e3", True), (".5", True), ("5.", True), ("", True), (None, True), ("1d", False)],
)
def test_decimal_text(spark, text, ok):
    assert _one(spark, decimal_text_ok, text) is ok


@pytest.mark.parametrize(
    "text,ok,value",
    [("12", True, 12), (" 12 ", True, 12), ("1.5", False, None), ("12k", False, None), ("1_000", True, 1000),
     ("", True, 0), (None, True, 0), ("+7", True, 7)],
)
def test_integer_text(spark, text, ok, value):
    assert _one(spark, integer_text_ok, text) is ok
    assert _one(spark, parse_integer_text, text) == value


def test_parse_decimal_text(spark):
    assert _one(spark, parse_decimal_text, " 4.99 ") == 4.99
    assert _one(spark, parse_decimal_text, "") == 0.0
    assert _one(spark, parse_decimal_text, "abc") is None


def test_time_helpers(spark):
    ts = "2024-02-01T00:05:00.000+01:00"
    assert _one(spark, period_key, ts) == "2024-02-01"
    assert _one(spark, utc_date, ts) == "2024-01-31"
    assert _one(spark, local_hour, ts) == 0
    assert _one(spark, lambda c: F.unix_seconds(event_instant(c)), ts) == int(
        dt.datetime(2024, 1, 31, 23, 5, tzinfo=dt.timezone.utc).timestamp())
    for bad in ("2024-02-01 00:05:00", "01/02/2024", "2024-02-01T00:05:00.000Z", " 2024-02-01T00:05:00.000+01:00", ""):
        assert _one(spark, well_formed_time, bad) is False
    assert _one(spark, valid_date_prefix, "2023-02-30T00:00") is None
    assert _one(spark, valid_date_prefix, "2023-02-28T00:00") == dt.date(2023, 2, 28)


def _b64(raw):
    return base64.b64encode(raw if isinstance(raw, bytes) else raw.encode()).decode()


# Payloads made up for the test, one per rule of the games transform.
GAME_CASES = [
    ("{}", None, ("Free", "New", "unknown")),
    ('{"price": -1, "recommendations": -1}', None, ("Budget", "Low", "unknown")),
    ('{"price": "9.5", "release_year": 2021}', None, ("Budget", "New", "2021")),
    ('{"price": 59.99, "recommendations": 99.9}', None, ("Premium", "Low", "unknown")),
    ('{"release_year": 0}', None, ("Free", "New", "unknown")),
    ('{"release_year": "0"}', None, ("Free", "New", "0")),
    ('{"release_year": ""}', None, ("Free", "New", "unknown")),
    ('{"popularity": "x"}', None, ("Free", "New", "unknown")),
    ('{"price": null}', "bad_field", None),
    ('{"recommendations": "12.9"}', "bad_field", None),
    ("[1]", "bad_field", None),
    ("{bad", "bad_json", None),
    (b"\xff", "bad_utf8", None),
]


def test_games_transform_cases(spark):
    rows = [(str(i), _b64(p)) for i, (p, _, _) in enumerate(GAME_CASES)] + [("bad64", "!!!"), ("pad", "YWJ")]
    df = spark.createDataFrame(rows, "record_id string, data string")
    now = dt.datetime(2025, 3, 2, 10, 4, 11, 503920, tzinfo=dt.timezone.utc)
    got = {r.record_id: r for r in enrich_games(decode_envelopes(df), run_clock(now)).collect()}
    for i, (payload, err, labels) in enumerate(GAME_CASES):
        r = got[str(i)]
        assert r.error_type == err, payload
        if labels:
            assert (r.price_category, r.popularity, r.release_year) == labels
            body = json.loads(r.body)
            assert "release_year" not in body
            assert body["processing_timestamp"] == "2025-03-02T10:04:11.503920+00:00"
            assert body["popularity"] == labels[1]
    assert got["bad64"].error_type == "bad_base64" and got["pad"].error_type == "bad_base64"
    assert json.loads(got["6"].body) == {"processing_timestamp": "2025-03-02T10:04:11.503920+00:00",
                                         "price_category": "Free", "popularity": "New"}
    extra = spark.createDataFrame([("x", _b64('{"extra": {"a": [1, 2]}, "name": null}'))], "record_id string, data string")
    body = json.loads(enrich_games(decode_envelopes(extra), run_clock(now)).first().body)
    assert body["extra"] == {"a": [1, 2]} and "name" in body and body["name"] is None


def test_replies_round_trip(spark):
    payload = '{"tipo": "Real", "valor": null, "timestamp_origen": "2024-01-31T23:50:00.000+01:00", "porcentaje": 0.25}'
    df = spark.createDataFrame([("1", _b64(payload * 1)), ("2", "!!!")], "record_id string, data string")
    dec = decode_envelopes(df).select("record_id", "data", "error_type", F.to_json("payload").alias("body"),
                                      F.lit("2025-01-01").alias("processing_date"))
    got = {r.record_id: r for r in encode_envelopes(dec, "processing_date").collect()}
    out = base64.b64decode(got["1"].out_data, validate=True).decode()
    assert "\n" not in got["1"].out_data and out.endswith("\n") and json.loads(out) == json.loads(payload)
    assert got["2"].result == "ProcessingFailed" and got["2"].out_data == "!!!" and got["2"].partition_keys is None
