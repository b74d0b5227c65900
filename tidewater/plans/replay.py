"""Replay of the error zones through the ingest after a decoder fix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.envelopes import arrival_records, decode_envelopes, enrich_games
from tidewater.operators.replay import repair_errors
from tidewater.plans.delivery import run_clock
from tidewater.plans.lake import Lake
from tidewater.sources.files import load_table
from tidewater.streaming.ingest import IngestZones, land_batch
from tidewater.session import cut_lineage

ERROR_SCHEMA = "record_id string, data string, error_type string"
ENERGY_LOG = ["record_id", "processing_date", "body", "data"]
GAMES_LOG = ["record_id", "release_year", "price_category", "popularity", "body", "data"]


def _replay(spark, errors_path, classify, zones, key, log_cols, stream):
    errors = spark.read.schema(ERROR_SCHEMA).json(errors_path)
    repaired = repair_errors(errors)
    records = cut_lineage(classify(repaired))
    land_batch(records.drop("previous_error"), zones, key, log_cols)
    return records.select(
        F.lit(stream).alias("stream"), "record_id", "previous_error", "error_type",
        F.col(key).alias("landed_under"), "body",
    )


def dead_letter_replay(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Ingest both delivery tables, then replay their error zones through the repaired decoder.

    Replayed records that now pass land in a replay zone set beside the original
    zones; the rest stay quarantined there with their current reason. Returns one
    row per replayed record with its old and new outcome.
    """
    lake = Lake.open(spark, tables_dir, "dead_letter_replay")
    clock = run_clock(now)
    energy_zones, games_zones = IngestZones(lake.path("energy")), IngestZones(lake.path("games"))
    energy = arrival_records(decode_envelopes(load_table(spark, tables_dir, "energy_envelopes")), clock)
    land_batch(energy, energy_zones, "processing_date", ENERGY_LOG)
    games = enrich_games(decode_envelopes(load_table(spark, tables_dir, "game_envelopes")), clock)
    land_batch(games, games_zones, "release_year", GAMES_LOG)

    energy_replay = _replay(spark, energy_zones.errors, lambda r: arrival_records(r, clock, ("previous_error",)),
                            IngestZones(lake.path("energy_replay")), "processing_date", ENERGY_LOG, "energy")
    games_replay = _replay(spark, games_zones.errors, lambda r: enrich_games(r, clock, ("previous_error",)),
                           IngestZones(lake.path("games_replay")), "release_year", GAMES_LOG, "games")
    return energy_replay.unionByName(games_replay)
