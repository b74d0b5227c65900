"""Games-catalogue jobs over the raw zone (``raw_games``) and the CSV records (``game_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import catalog

from tidewater.operators.rollups import order_by_keys, order_by_measure, stats_by_genre, stats_by_year
from tidewater.plans.lake import Lake
from tidewater.sinks.writers import write_processed
from tidewater.sources.files import load_table, read_csv_records
from tidewater.session import cut_lineage


def _stats_schema(key: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("total_games", T.LongType()),
            T.StructField("avg_price", T.DoubleType()),
            T.StructField("total_recommendations", T.LongType()),
            T.StructField("avg_recommendations", T.DoubleType()),
        ]
    )


# Statistics per release year as stored text.
GAMES_BY_YEAR_SQL = """
SELECT release_year, count(*) AS total_games, avg(price) AS avg_price,
       CAST(sum(recommendations) AS BIGINT) AS total_recommendations,
       avg(recommendations) AS avg_recommendations
FROM raw_games
GROUP BY 1
"""

# Statistics per byte-exact genre token; the empty token is stored as the null partition.
GAMES_BY_GENRE_SQL = """
SELECT nullif(genre, '') AS genre, count(*) AS total_games, avg(price) AS avg_price,
       CAST(sum(recommendations) AS BIGINT) AS total_recommendations,
       avg(recommendations) AS avg_recommendations
FROM (SELECT unnest(string_split(genres, ';')) AS genre, price, recommendations
      FROM raw_games WHERE genres IS NOT NULL)
GROUP BY 1
"""

YEAR_SCHEMA = _stats_schema("release_year")
GENRE_SCHEMA = _stats_schema("genre")


def games_by_year(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per release year (stored text): game count, mean price, total and mean recommendations.

    The table goes to ``output``, replacing what is there, or to a folder of the run's own.
    """
    lake = Lake.open(spark, tables_dir, "games_by_year")
    games = lake.catalog_source("raw_games")
    out = output or lake.path("processed", "games_by_year")
    write_processed(stats_by_year(games), out, ["release_year"], small=True)
    result = lake.read_processed(out, YEAR_SCHEMA).select(*YEAR_SCHEMA.fieldNames())
    return order_by_keys(result, ["release_year"])


def games_by_genre(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per genre token, a game counting in full under each token; sorted by count descending.

    The empty token is stored in the null partition folder and reads back as null.
    The table goes to ``output``, replacing what is there, or to a folder of the run's own.
    """
    lake = Lake.open(spark, tables_dir, "games_by_genre")
    games = lake.catalog_source("raw_games")
    out = output or lake.path("processed", "games_by_genre")
    write_processed(stats_by_genre(games), out, ["genre"], small=True)
    result = lake.read_processed(out, GENRE_SCHEMA).select(*GENRE_SCHEMA.fieldNames())
    return order_by_measure(result, "total_games", ["genre"])


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "raw_games")


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "game_rows")


# Typed CSV snapshot columns; release_year is the (string) partition column.
SNAPSHOT_COLUMNS = [
    "source_file", "line_no", "appid", "name", "release_year", "release_date", "genres", "categories",
    "price", "recommendations", "developer", "publisher",
]


def games_csv_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count CSV records per file and reason (short, bad price, bad recommendations, valid).

    Failing records are written with their reason to a quarantine folder; the
    per-file counts are aggregated from the same checked rows.
    """
    lake = Lake.open(spark, tables_dir, "games_csv_validation")
    checked = _rows(spark, tables_dir).withColumn("reason", catalog.csv_reason())
    checked.where(F.col("reason") != "valid").write.mode("overwrite").partitionBy("reason").parquet(
        lake.path("quarantine", "game_rows")
    )
    return checked.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("records"))


def games_csv_typed_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Parquet snapshot of the CSV records partitioned by release year; bad numeric text set aside.

    Records are typed once and written in one pass, split by outcome: good
    records into the snapshot, the rest with their reason into a quarantine.
    """
    lake = Lake.open(spark, tables_dir, "games_csv_typed_snapshot")
    typed = cut_lineage(catalog.typed_snapshot(_rows(spark, tables_dir)))
    snapshot = lake.path("processed", "games_snapshot")
    good = typed.where(F.col("error_type").isNull()).select(*SNAPSHOT_COLUMNS)
    write_processed(good, snapshot, ["release_year"])
    bad = typed.where(F.col("error_type").isNotNull()).withColumn("reason", F.col("error_type"))
    bad.drop("price", "recommendations").write.mode("overwrite").parquet(lake.path("quarantine", "game_rows"))
    schema = T.StructType([good.schema[c] if c != "release_year" else T.StructField(c, T.StringType())
                           for c in SNAPSHOT_COLUMNS])
    return lake.read_processed(snapshot, schema).select(*SNAPSHOT_COLUMNS)


def games_duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games listed on more than one CSV record, with distinct versions and prices."""
    return catalog.duplicate_listings(_rows(spark, tables_dir))


def games_release_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases per parsed month of the free-text release date; unparsed dates in a null bucket."""
    return catalog.release_calendar(_rows(spark, tables_dir))


def games_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed games whose stored labels no longer match the labelling rules."""
    return catalog.label_audit(_raw(spark, tables_dir))


def games_year_category_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and mean price by release year and price category with subtotals."""
    return catalog.year_category_cube(_raw(spark, tables_dir))


def games_genre_clean_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-genre statistics over cleaned genre tokens."""
    return catalog.clean_genre_rollup(_raw(spark, tables_dir))


def games_genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two cleaned genres are listed on the same record."""
    return catalog.genre_pairs(_raw(spark, tables_dir))


def games_top_developers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top developers by recommendations at each game's latest landed figures."""
    return catalog.top_developers(_raw(spark, tables_dir), k)


def games_top_in_genre(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most recommended games within each genre token."""
    return catalog.top_in_genre(_raw(spark, tables_dir), k)


def games_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change in distinct games and mean price."""
    return catalog.yearly_trend(_raw(spark, tables_dir))


def games_distinct_developers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct developers per release year."""
    return catalog.distinct_developers_approx(_raw(spark, tables_dir))


def games_price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per genre token."""
    return catalog.price_quantiles(_raw(spark, tables_dir))


def games_heavy_hitter_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishers accounting for at least one percent of landed records."""
    return catalog.heavy_hitter_publishers(_raw(spark, tables_dir))


def games_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price versions per game with the interval each price held, kept as a history table."""
    lake = Lake.open(spark, tables_dir, "games_price_history")
    out = lake.path("processed", "games_price_history")
    history = catalog.price_history(_raw(spark, tables_dir))
    history.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def games_price_category_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between price categories at each game's price changes, counted per (from, to) pair."""
    return catalog.price_category_transitions(_raw(spark, tables_dir))


def games_developer_release_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each developer releases: count, first and last release, mean and longest gap in days."""
    return catalog.developer_release_cadence(_raw(spark, tables_dir))


def games_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV records and landed rows per game, with landed figures that no CSV record has."""
    return catalog.reconcile_sources(_rows(spark, tables_dir), _raw(spark, tables_dir))


def load_game_files(spark: SparkSession, path: str, table_path: str) -> None:
    """Load the CSV files under ``path/source_file=<name>/`` into a Parquet table of text records.

    Each file replaces its own partition, so loading it again adds nothing.
    """
    records = read_csv_records(spark, path, catalog.CSV_FIELDS, ["source_file"])
    records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(table_path)


def relabel_games(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Bring the labels of a zone partitioned by ``release_year`` up to the current rules, in place.

    Only years that hold a stale label are read in full and rewritten; their rows are kept aside
    before the first folder is replaced.
    """
    games = spark.read.schema(schema).parquet(path)
    labels = catalog.current_labels()
    fresh = F.lit(True)
    for name, label in labels.items():
        fresh = fresh & F.col(name).eqNullSafe(label)
    stale_years = games.where(~fresh).select(F.col("release_year").alias("year")).distinct()
    stale = F.col("release_year").eqNullSafe(F.col("year"))
    rewritten = cut_lineage(games.join(stale_years, stale, "left_semi").withColumns(labels))
    rewritten.hint("rebalance", "release_year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "release_year"
    ).parquet(path)


def games_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten games of each month whose recommendations grew most since they last landed."""
    return catalog.trending(load_table(spark, tables_dir, "raw_games"))
