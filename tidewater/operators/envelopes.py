"""Delivery envelopes: decode, enrich, classify and re-encode stream records.

An envelope is ``record_id`` plus base64 ``data``. Decoding gives a variant
payload or an ``error_type``; every row carries its original ``data`` so good
rows plus failed rows always equal the input. All steps are column
expressions, so the same functions serve batch jobs and streams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.codec import (
    BAD_FIELD,
    decode_error,
    decoded_json,
    encode_body,
    utc_day_text,
    utc_iso_text,
)
from tidewater.functions.labels import popularity, price_category
from tidewater.functions.numeric import parse_decimal_text
from tidewater.functions.time import event_instant, well_formed_time

OK = "Ok"
FAILED = "ProcessingFailed"

# Fields the games enrichment owns: removed from the body, then (except the year) set again.
ENRICHED_FIELDS = ("processing_timestamp", "price_category", "popularity")
YEAR_FIELD = "release_year"


def decode_envelopes(df: DataFrame, data_col: str = "data") -> DataFrame:
    """Add ``payload`` (variant) and ``error_type`` (null when the payload decodes)."""
    return df.withColumn("error_type", decode_error(data_col)).withColumn("payload", decoded_json(data_col))


def payload_object(payload: Column | str = "payload") -> Column:
    """The payload as ``map<string, variant>`` when it is a JSON object, else null."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.try_variant_get(p, "$", "map<string,variant>")


def payload_field(obj: Column, name: str, type_: str) -> Column:
    """A field of the object coerced to a type the way a lenient JSON reader would (numbers from numeric text)."""
    return F.try_variant_get(obj[name], "$", type_)


def price_field(obj: Column) -> Column:
    """The price of a game payload: a number, or text that reads as a decimal; null for anything else."""
    text = F.try_variant_get(obj["price"], "$", "string")
    kind = F.schema_of_variant(obj["price"])
    return F.when(kind == "STRING", F.when(F.trim(text) != "", parse_decimal_text(text))).when(kind != "BOOLEAN", payload_field(obj, "price", "double"))


def stamp_processing_time(clock: Column) -> Column:
    """The ingest stamp: ISO-8601 UTC text of the clock with microseconds."""
    return utc_iso_text(clock)


def processing_date_key(clock: Column) -> Column:
    """The raw-zone partition of the energy ingest: the clock's UTC date, not the reading's event date."""
    return utc_day_text(clock)


def arrival_records(decoded: DataFrame, clock: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Energy ingest: any JSON value passes unchanged, keyed by the UTC date of the clock.

    ``carry`` names extra input columns to keep beside the result.
    """
    good = F.col("error_type").isNull()
    return decoded.select(
        *carry,
        "record_id",
        "error_type",
        F.when(good, processing_date_key(clock)).alias("processing_date"),
        F.when(good, F.to_json("payload")).alias("body"),
        "data",
    )


def extract_partition_key(value: Column) -> Column:
    """Release-year partition text: missing, null, '', 0, false or other empty JSON values give ``unknown``."""
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    as_number = F.try_variant_get(value, "$", "double")
    falsy = (
        value.isNull()
        | F.is_variant_null(value)
        | ((kind == "STRING") & (as_text == ""))
        | ((kind == "BOOLEAN") & (as_text == "false"))
        | (kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)") & (as_number == 0))
        | (kind.startswith("ARRAY") & (F.to_json(value) == "[]"))
        | (kind.startswith("OBJECT") & (F.to_json(value) == "{}"))
    )
    text = (
        F.when(kind == "STRING", as_text)
        .when(kind == "BOOLEAN", F.when(as_text == "true", F.lit("True")).otherwise(F.lit("False")))
        .otherwise(F.to_json(value))
    )
    return F.when(falsy, F.lit("unknown")).otherwise(text)


def as_variant(c: Column) -> Column:
    """A scalar column as a variant value."""
    return F.variant_get(F.to_variant_object(F.struct(c.alias("v"))), "$.v", "variant")


def enrich_games(decoded: DataFrame, clock: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Games ingest: stamp, label and move the release year into the partition key.

    A payload that is not an object, or whose price or recommendations is present
    but null or not numeric (recommendations must be integral text or a number,
    truncated toward zero), is ``bad_field``. Missing figures count as zero.
    """
    obj = payload_object()
    price = price_field(obj)
    recs = payload_field(obj, "recommendations", "bigint")
    error = games_errors()
    p = F.coalesce(price, F.lit(0.0))
    r = F.coalesce(recs, F.lit(0).cast("bigint"))
    stamp = stamp_processing_time(clock)
    owned = [YEAR_FIELD, *ENRICHED_FIELDS]
    kept = F.map_filter(obj, lambda k, v: ~k.isin(*owned))
    added = F.create_map(
        F.lit("processing_timestamp"), as_variant(stamp),
        F.lit("price_category"), as_variant(price_category(p)),
        F.lit("popularity"), as_variant(popularity(r)),
    )
    good = error.isNull()
    return decoded.select(
        *carry,
        "record_id",
        error.alias("error_type"),
        F.when(good, extract_partition_key(obj[YEAR_FIELD])).alias("release_year"),
        F.when(good, price_category(p)).alias("price_category"),
        F.when(good, popularity(r)).alias("popularity"),
        F.when(good, F.to_json(F.map_concat(kept, added))).alias("body"),
        "data",
    )


def encode_envelopes(records: DataFrame, partition_col: str) -> DataFrame:
    """Transform replies: ``Ok`` with base64 body plus newline and partition keys, or ``ProcessingFailed``."""
    good = F.col("error_type").isNull()
    return records.select(
        "record_id",
        F.when(good, F.lit(OK)).otherwise(F.lit(FAILED)).alias("result"),
        F.when(good, encode_body("body")).otherwise(F.col("data")).alias("out_data"),
        F.when(good, F.create_map(F.lit(partition_col), F.col(partition_col))).alias("partition_keys"),
    )


def games_errors() -> Column:
    """Games classification of a decoded envelope: its decode failure, else ``bad_field`` for a payload that
    is not an object or whose price or recommendations is present but null or not numeric
    (recommendations must be integral text or a number, truncated toward zero)."""
    obj = payload_object()
    price_raw, recs_raw = obj["price"], obj["recommendations"]
    bad_price = price_raw.isNotNull() & (F.is_variant_null(price_raw) | price_field(obj).isNull())
    bad_recs = recs_raw.isNotNull() & (
        F.is_variant_null(recs_raw) | payload_field(obj, "recommendations", "bigint").isNull()
    )
    return F.coalesce(F.col("error_type"), F.when(obj.isNull() | bad_price | bad_recs, F.lit(BAD_FIELD)))


def dead_letter_summary(energy: DataFrame, games: DataFrame) -> DataFrame:
    """Failed records and distinct record ids per stream and error type."""
    e = decode_envelopes(energy).select(F.lit("energy").alias("stream"), "record_id", "error_type")
    g_dec = decode_envelopes(games)
    g = g_dec.select(F.lit("games").alias("stream"), "record_id", games_errors().alias("error_type"))
    return (
        e.unionByName(g)
        .where(F.col("error_type").isNotNull())
        .groupBy("stream", "error_type")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("record_id").alias("distinct_ids"))
    )


def dead_letter_trend(energy: DataFrame, games: DataFrame) -> DataFrame:
    """Per stream and UTC arrival day: records, failed records and the failure rate, with counts per reason.

    A sudden rise of one reason on one day points at a producer regression
    rather than stray bad records.
    """
    e = decode_envelopes(energy).select(F.lit("energy").alias("stream"), "arrival_ts", "error_type")
    g_dec = decode_envelopes(games)
    g = g_dec.select(F.lit("games").alias("stream"), "arrival_ts", games_errors().alias("error_type"))
    both = e.unionByName(g).withColumn("arrival_date", utc_day_text("arrival_ts"))
    failed = F.col("error_type").isNotNull()
    return both.groupBy("stream", "arrival_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(failed).alias("failed"),
        (F.count_if(failed) / F.count(F.lit(1))).alias("failure_rate"),
        *[F.count_if(F.col("error_type") == r).alias(r) for r in ("bad_base64", "bad_utf8", "bad_json", "bad_field")],
    )


def routing_key_skew(energy: DataFrame, games: DataFrame) -> DataFrame:
    """Records per routing key and shard, and each one's share of its stream."""
    both = energy.select(F.lit("energy").alias("stream"), "partition_key", "shard_id").unionByName(
        games.select(F.lit("games").alias("stream"), "partition_key", "shard_id")
    )
    per_key = both.groupBy("stream", "partition_key", "shard_id").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("stream").agg(F.sum("records").alias("__total"))
    return per_key.join(F.broadcast(totals), "stream").select(
        "stream", "partition_key", "shard_id", "records", (F.col("records") / F.col("__total")).alias("share")
    )


def arrival_lag(envelopes: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC arrival day: records, mean and max lag from source time to arrival, and late records."""
    decoded = decode_envelopes(envelopes)
    ts = F.try_variant_get(payload_object()["timestamp_origen"], "$", "string")
    lagged = decoded.select(
        "arrival_ts", ts.alias("ts")
    ).where(well_formed_time("ts"))
    lag = (F.unix_micros("arrival_ts") - F.unix_micros(event_instant("ts"))) / F.lit(1e6)
    return (
        lagged.select(utc_day_text("arrival_ts").alias("arrival_date"), lag.alias("lag"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("lag").alias("mean_lag_s"),
            F.max("lag").alias("max_lag_s"),
            F.count_if(F.col("lag") > late_after_s).alias("late_records"),
        )
    )


def schema_drift(envelopes: DataFrame) -> DataFrame:
    """Top-level fields of decoded objects: how often present and null, first and last seen."""
    decoded = decode_envelopes(envelopes).select("arrival_ts", payload_object().alias("obj"))
    fields = decoded.where(F.col("obj").isNotNull()).select("arrival_ts", F.explode("obj").alias("field", "value"))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.is_variant_null("value")).alias("null_values"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
    )


RecordTransform = Callable[[DataFrame], DataFrame]


def transform_records(envelopes: DataFrame, fn: RecordTransform) -> DataFrame:
    """Apply a user's one-in, one-out transform to decodable records and reply for every record.

    ``fn`` receives ``record_id`` and ``payload`` (variant) for records that decode
    and returns ``record_id``, ``body`` (JSON text) and ``partition_keys``
    (``map<string,string>``), one row per row it received; it is any DataFrame
    function, so it runs in the JVM like the rest of the plan. Records that do
    not decode get ``ProcessingFailed`` with their data unchanged.
    """
    decoded = decode_envelopes(envelopes)
    good = decoded.where(F.col("error_type").isNull()).select("record_id", "payload")
    out = fn(good).select(
        "record_id",
        F.lit(OK).alias("result"),
        encode_body("body").alias("out_data"),
        F.col("partition_keys").cast("map<string,string>"),
    )
    failed = decoded.where(F.col("error_type").isNotNull()).select(
        "record_id",
        F.lit(FAILED).alias("result"),
        F.col("data").alias("out_data"),
        F.lit(None).cast("map<string,string>").alias("partition_keys"),
    )
    return out.unionByName(failed)
