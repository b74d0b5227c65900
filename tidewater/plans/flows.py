"""End-to-end flows: source -> keyed stream -> ingest -> raw zone -> catalog -> processed zone.

Each flow is the whole lake pipeline of one domain run as Spark jobs: a batch
publish, an available-now stream that decodes, enriches and lands records, a
catalog table over the raw zone, and the rollups written as Parquet.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import catalog as catalog_ops
from tidewater.operators import documents as docs_ops
from tidewater.operators.rollups import (
    RollupAudit,
    daily_rollup,
    monthly_rollup,
    order_by_keys,
    stats_by_genre,
    stats_by_year,
)
from tidewater.plans.documents import _docs
from tidewater.plans.lake import Lake
from tidewater.sinks.current import CurrentTable
from tidewater.sinks.writers import MESSAGE_SCHEMA, publish_records, write_processed
from tidewater.sources.catalog import discover_table, read_table
from tidewater.sources.files import load_table, read_record_stream
from tidewater.functions.stamps import stamp_micros
from tidewater.streaming.envelope_stream import messages_to_envelopes
from tidewater.streaming.ingest import IngestZones, await_all, start_arrival_ingest, start_enriched_ingest
from tidewater.session import cut_lineage

# Landed energy reading as the raw zone's JSON lines hold it.
READING_SCHEMA = T.StructType(
    [
        T.StructField("tipo", T.StringType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("timestamp_origen", T.StringType()),
        T.StructField("porcentaje", T.DoubleType()),
    ]
)

# Landed, enriched game record as the raw zone's JSON lines hold it (release year is the folder).
GAME_SCHEMA = T.StructType(
    [
        T.StructField("appid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("recommendations", T.LongType()),
        T.StructField("developer", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("processing_timestamp", T.StringType()),
        T.StructField("price_category", T.StringType()),
        T.StructField("popularity", T.StringType()),
    ]
)

log = logging.getLogger(__name__)


def _deliver(spark: SparkSession, stream_dir: str) -> DataFrame:
    return messages_to_envelopes(read_record_stream(spark, stream_dir, MESSAGE_SCHEMA))


def energy_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents -> keyed messages -> arrival ingest -> catalogued raw zone -> daily and monthly Parquet.

    Returns the daily rollup, which equals the daily rollup of the flattened readings.
    """
    lake = Lake.open(spark, tables_dir, "energy_end_to_end")
    stream_dir = lake.path("stream", "energy")
    readings = docs_ops.flatten_series(_docs(spark, tables_dir))
    publish_records(readings, "tipo", docs_ops.READING_FIELDS, stream_dir)

    zones = IngestZones(lake.path("energy"))
    discover_table(spark, zones.raw, lake.database, "energy_raw", ["processing_date"], fmt="json",
                   known_schema=READING_SCHEMA)
    await_all(start_arrival_ingest(_deliver(spark, stream_dir), zones))
    discover_table(spark, zones.raw, lake.database, "energy_raw", ["processing_date"], fmt="json",
                   known_schema=READING_SCHEMA)

    raw = read_table(spark, lake.database, "energy_raw")
    daily = cut_lineage(daily_rollup(raw))
    write_processed(daily, lake.path("processed", "energy_consumption_daily"), ["fecha"], small=True)
    write_processed(monthly_rollup(raw), lake.path("processed", "energy_consumption_monthly"), ["fecha"], small=True)
    return order_by_keys(daily, ["fecha", "tipo"])


def games_publish_records(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """The CSV records in file order (the first ``n`` if given), typed, routed and published as keyed JSON messages.

    Records whose numeric text does not parse are kept in the result with
    ``error_type = bad_field`` and are not published.
    """
    lake = Lake.open(spark, tables_dir, "games_publish_records")
    rows = catalog_ops.first_records(load_table(spark, tables_dir, "game_rows"), n, ["source_file", "line_no"])
    typed = cut_lineage(catalog_ops.game_messages(catalog_ops.normalize_records(rows)))
    good = typed.where(F.col("error_type").isNull())
    sent = publish_records(good, "routing_key", list(catalog_ops.CSV_FIELDS), lake.path("stream", "games"))
    log.info("published %d game records to %s", sent, lake.path("stream", "games"))
    return typed.select(
        "source_file", "line_no", *catalog_ops.CSV_FIELDS[:6], "price", "recommendations", "developer", "publisher",
        "routing_key", "message", "error_type",
    ).select(
        "source_file", "line_no", "appid", "name", "release_year", "release_date", "genres", "categories", "price",
        "recommendations", "developer", "publisher", "routing_key", "message", "error_type",
    )


def games_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV records -> typed messages -> enriched ingest -> catalogued raw zone -> by-year and by-genre Parquet.

    Records with non-numeric price or recommendations text are quarantined
    before publishing. Returns the by-year statistics.
    """
    lake = Lake.open(spark, tables_dir, "games_end_to_end")
    typed = catalog_ops.game_messages(catalog_ops.normalize_records(load_table(spark, tables_dir, "game_rows")))
    typed = cut_lineage(typed)
    typed.where(F.col("error_type").isNotNull()).write.mode("overwrite").parquet(lake.path("quarantine", "game_rows"))
    stream_dir = lake.path("stream", "games")
    publish_records(typed.where(F.col("error_type").isNull()), "routing_key", list(catalog_ops.CSV_FIELDS), stream_dir)

    zones = IngestZones(lake.path("games"))
    discover_table(spark, zones.raw, lake.database, "games_raw", ["release_year"], fmt="json", known_schema=GAME_SCHEMA)
    await_all(start_enriched_ingest(_deliver(spark, stream_dir), zones))
    discover_table(spark, zones.raw, lake.database, "games_raw", ["release_year"], fmt="json", known_schema=GAME_SCHEMA)

    raw = read_table(spark, lake.database, "games_raw")
    by_year = cut_lineage(stats_by_year(raw))
    write_processed(by_year, lake.path("processed", "games_by_year"), ["release_year"], small=True)
    write_processed(stats_by_genre(raw), lake.path("processed", "games_by_genre"), ["genre"], small=True)
    return order_by_keys(by_year, ["release_year"])


def games_latest_upsert(spark: SparkSession, tables_dir: str, table: CurrentTable | None = None) -> DataFrame:
    """Merge the games raw zone into a current-state table holding each game's latest landed version.

    The table is ``table``, which may hold games of earlier merges, or a new one.
    """
    if table is None:
        lake = Lake.open(spark, tables_dir, "games_latest_upsert")
        table = CurrentTable(spark, lake.database, "games_current", lake.path("games_current"), ["appid"])
    raw = load_table(spark, tables_dir, "raw_games").where(F.col("appid").isNotNull())
    table.merge_latest(raw, stamp_micros("processing_timestamp"))
    return table.read()


def rollup_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of one daily rollup run (read, aggregated, written) and the input schema.

    Counts are observed while the run reads and writes, so the audit adds no
    pass over the input; the written count is taken from the run's own output.
    """
    lake = Lake.open(spark, tables_dir, "rollup_run_audit")
    readings = lake.catalog_source("demand_readings")
    audit = RollupAudit("daily")
    rollup = audit.observe_output(daily_rollup(audit.observe_input(readings)))
    out = lake.path("processed", "energy_consumption_daily")
    write_processed(rollup, out, ["fecha"], small=True)
    written = spark.read.parquet(out).count()
    log.info("daily rollup run: read %d rows, aggregated %d groups, wrote %d rows; input schema %s",
             audit.read, audit.written, written, audit.schema)
    rows = [("read", audit.read, audit.schema), ("aggregated", audit.written, audit.schema),
            ("written", written, audit.schema)]
    return spark.createDataFrame(rows, "stage string, row_count bigint, schema string")


# Daily rollup of every reading in the source documents (what the energy flow must deliver).
ENERGY_END_TO_END_SQL = """
WITH s AS (SELECT unnest(included) AS s FROM demand_docs),
v AS (SELECT s.attributes.title AS tipo, unnest(s.attributes."values") AS v FROM s)
SELECT substring(v.datetime, 1, 10) AS fecha, tipo, sum(v.value) AS valor_total,
       avg(v.percentage) AS porcentaje_promedio
FROM v GROUP BY 1, 2
"""

# Latest landed version of each game.
GAMES_LATEST_UPSERT_SQL = """
SELECT appid, arg_max(name, processing_timestamp) AS name, arg_max(release_date, processing_timestamp) AS release_date,
       arg_max(genres, processing_timestamp) AS genres, arg_max(categories, processing_timestamp) AS categories,
       arg_max(price, processing_timestamp) AS price, arg_max(recommendations, processing_timestamp) AS recommendations,
       arg_max(developer, processing_timestamp) AS developer, arg_max(publisher, processing_timestamp) AS publisher,
       max(processing_timestamp) AS processing_timestamp,
       arg_max(price_category, processing_timestamp) AS price_category,
       arg_max(popularity, processing_timestamp) AS popularity, arg_max(release_year, processing_timestamp) AS release_year
FROM raw_games WHERE appid IS NOT NULL GROUP BY appid
"""
