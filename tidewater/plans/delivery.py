"""Jobs over the delivery streams' records (``energy_envelopes``, ``game_envelopes``) read as tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import routing_key
from tidewater.operators import envelopes as env
from tidewater.operators.guard import RecordTransform, guard_transform
from tidewater.plans.lake import Lake
from tidewater.sources.files import load_table


# Records per stream, routing key and shard, with each one's share of its stream.
ROUTING_KEY_SKEW_SQL = """
WITH b AS (SELECT 'energy' AS stream, partition_key, shard_id FROM energy_envelopes
           UNION ALL SELECT 'games', partition_key, shard_id FROM game_envelopes)
SELECT stream, partition_key, shard_id, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY stream) AS share
FROM b GROUP BY 1, 2, 3
"""


def run_clock(now: dt.datetime | None = None) -> Column:
    """One fixed UTC instant for a whole run (the moment the job starts unless given)."""
    now = (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(now.timestamp()) * 1_000_000 + now.microsecond))


def energy_transform_envelopes(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Transform replies for energy records: status, re-encoded body, arrival-date partition key."""
    decoded = env.decode_envelopes(load_table(spark, tables_dir, "energy_envelopes"))
    return env.encode_envelopes(env.arrival_records(decoded, run_clock(now)), "processing_date")


def games_transform_envelopes(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Transform replies for game records: enriched body re-encoded and the release-year partition key."""
    decoded = env.decode_envelopes(load_table(spark, tables_dir, "game_envelopes"))
    return env.encode_envelopes(env.enrich_games(decoded, run_clock(now)), "release_year")


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per stream and error type, to decide what to replay."""
    return env.dead_letter_summary(
        load_table(spark, tables_dir, "energy_envelopes"), load_table(spark, tables_dir, "game_envelopes")
    )


def dead_letter_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and arrival day, how many delivered records failed to decode or validate, and why."""
    return env.dead_letter_trend(
        load_table(spark, tables_dir, "energy_envelopes"), load_table(spark, tables_dir, "game_envelopes")
    )


def routing_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly routing keys spread records over the streams' shards."""
    return env.routing_key_skew(
        load_table(spark, tables_dir, "energy_envelopes"), load_table(spark, tables_dir, "game_envelopes")
    )


def stream_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, how long energy readings took from source time to the stream."""
    return env.arrival_lag(load_table(spark, tables_dir, "energy_envelopes"))


def games_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields seen in streamed game records, with first and last sighting and null counts."""
    return env.schema_drift(load_table(spark, tables_dir, "game_envelopes"))


def normalise_series_record(records: DataFrame) -> DataFrame:
    """Example record transform for energy: trim the series title and partition by it.

    Non-object payloads pass through unchanged with no partition key.
    """
    obj = env.payload_object()
    title = F.try_variant_get(obj["tipo"], "$", "string")
    clean = F.regexp_replace(title, r"(?U)^\s+|\s+$", "")
    body = F.when(
        obj.isNotNull() & title.isNotNull(),
        F.to_json(F.map_concat(F.map_filter(obj, lambda k, v: k != "tipo"), F.create_map(F.lit("tipo"), env.as_variant(clean)))),
    ).otherwise(F.to_json("payload"))
    keys = F.when(title.isNotNull(), F.create_map(F.lit("series"), clean))
    return records.select("record_id", body.alias("body"), keys.alias("partition_keys"))


def route_by_first_genre(records: DataFrame) -> DataFrame:
    """Example record transform for games: keep the body, partition by the first genre token."""
    genres = F.try_variant_get(env.payload_object()["genres"], "$", "string")
    return records.select(
        "record_id",
        F.to_json("payload").alias("body"),
        F.create_map(F.lit("genre"), routing_key(genres)).alias("partition_keys"),
    )


def custom_record_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply user record transforms to both delivery streams; ids are kept and every record gets a reply."""
    energy = env.transform_records(load_table(spark, tables_dir, "energy_envelopes"), normalise_series_record)
    games = env.transform_records(load_table(spark, tables_dir, "game_envelopes"), route_by_first_genre)
    return energy.withColumn("stream", F.lit("energy")).unionByName(games.withColumn("stream", F.lit("games")))


def guarded_transform(spark: SparkSession, tables_dir: str, transform: RecordTransform) -> DataFrame:
    """Apply a user's transform to the energy stream's records and pass on only what came back as often as it was sent.

    The original records of all other ids are quarantined by error type. Returns the counts per record id.
    """
    lake = Lake.open(spark, tables_dir, "guarded_transform")
    guarded = guard_transform(load_table(spark, tables_dir, "energy_envelopes"), transform)
    guarded.accepted.write.mode("overwrite").parquet(lake.path("transformed"))
    guarded.failed.write.mode("overwrite").partitionBy("error_type").parquet(lake.path("quarantine"))
    return guarded.counts
