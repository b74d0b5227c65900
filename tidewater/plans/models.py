"""Learned and clustered views of the lake: forecasts, classifiers, clusters and near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import clean_genre_tokens, period_key
from tidewater.functions.time import local_hour, well_formed_time
from tidewater.operators import learning
from tidewater.operators.catalog import latest_games
from tidewater.operators.clustering import kmeans
from tidewater.operators.similarity import near_duplicate_names
from tidewater.sources.files import load_table
from tidewater.session import cut_lineage


def energy_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean actual demand per area for the last quarter, forecast from earlier history."""
    return learning.demand_forecast(load_table(spark, tables_dir, "demand_readings"))


def games_popularity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity labels of later landings predicted by a model trained on earlier ones."""
    return learning.popularity_classifier(load_table(spark, tables_dir, "raw_games"))


def day_profiles(readings: DataFrame, series: str = "Real") -> DataFrame:
    """Normalised 24-hour profiles of complete area-days (hourly means divided by their mean)."""
    hourly = (
        readings.where((F.col("tipo") == series) & F.col("valor").isNotNull() & well_formed_time("timestamp_origen"))
        .groupBy("area_id", period_key("timestamp_origen").alias("fecha"), local_hour("timestamp_origen").alias("hour"))
        .agg(F.avg("valor").alias("m"))
    )
    days = hourly.groupBy("area_id", "fecha").agg(F.array_sort(F.collect_list(F.struct("hour", "m"))).alias("hs"))
    complete = days.where(
        (F.size("hs") == 24)
        & (F.transform("hs", lambda s: s["hour"]) == F.sequence(F.lit(0), F.lit(23)))
    ).withColumn("vals", F.transform("hs", lambda s: s["m"]))
    mean = F.aggregate("vals", F.lit(0.0), lambda a, x: a + x) / F.lit(24.0)
    return (
        complete.withColumn("mean", mean)
        .where(F.col("mean") != 0)
        .select("area_id", "fecha", F.transform("vals", lambda x: x / F.col("mean")).alias("vec"))
    )


def energy_day_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Area-days of actual demand grouped into ``k`` daily load shapes."""
    profiles = day_profiles(load_table(spark, tables_dir, "demand_readings"))
    return kmeans(profiles, "vec", k).select("area_id", "fecha", "cluster", "distance")


def genre_vectors(raw: DataFrame) -> DataFrame:
    """0/1 vectors over all cleaned genres for each game's latest landing; games without genres skipped."""
    games = latest_games(raw).select("appid", clean_genre_tokens("genres").alias("g")).where(F.size("g") > 0)
    games = cut_lineage(games)
    vocab = [r.t for r in games.select(F.explode("g").alias("t")).distinct().orderBy("t").collect()]
    index = F.create_map(*[x for i, t in enumerate(vocab) for x in (F.lit(t), F.lit(i))])
    positions = F.transform("g", lambda t: index[t])
    vec = F.transform(F.sequence(F.lit(0), F.lit(len(vocab) - 1)),
                      lambda i: F.when(F.array_contains(positions, i), F.lit(1.0)).otherwise(F.lit(0.0)))
    return games.select("appid", vec.alias("vec"))


def games_genre_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Games segmented into ``k`` clusters by their genre sets."""
    vectors = genre_vectors(load_table(spark, tables_dir, "raw_games"))
    return kmeans(vectors, "vec", k).select("appid", "cluster", "distance")


def games_near_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of games by the same developer with nearly identical names."""
    return near_duplicate_names(load_table(spark, tables_dir, "raw_games"))
