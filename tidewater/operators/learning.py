"""Models learned from the lake's tables with Spark: demand forecast and popularity classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.stamps import stamp_micros
from tidewater.functions.text import period_key, split_tokens
from tidewater.functions.time import local_hour, well_formed_time
from tidewater.operators.catalog import release_month
from tidewater.session import cut_lineage


def hourly_actuals(readings: DataFrame, series: str = "Real") -> DataFrame:
    """Mean reading per (area, local day, local hour) of one series, well-formed times only."""
    return (
        readings.where((F.col("tipo") == series) & F.col("valor").isNotNull() & well_formed_time("timestamp_origen"))
        .groupBy("area_id", period_key("timestamp_origen").alias("fecha"), local_hour("timestamp_origen").alias("hour"))
        .agg(F.avg("valor").alias("actual"))
    )


def _calendar(df: DataFrame) -> DataFrame:
    day = F.try_to_date("fecha")
    return df.withColumn("dow", F.dayofweek(day)).withColumn("month", F.month(day))


def fit_calendar_profile(train: DataFrame) -> dict[str, DataFrame]:
    """Learn a multiplicative calendar profile from training hours.

    base: mean per (area, hour); month and weekday factors: mean ratio of actual
    to the base per (area, month) and per (area, weekday); fallbacks per hour
    and per month over all areas cover areas or months the training lacks.
    Every piece is a small grouped aggregate of the training rows.
    """
    t = _calendar(train)
    base = t.groupBy("area_id", "hour").agg(F.avg("actual").alias("base"))
    hour_all = t.groupBy("hour").agg(F.avg("actual").alias("base_all"))
    ratio = t.join(base, ["area_id", "hour"]).withColumn(
        "r", F.when(F.col("base") != 0, F.col("actual") / F.col("base"))
    )
    month = ratio.groupBy("area_id", "month").agg(F.avg("r").alias("f_month"))
    month_all = ratio.groupBy("month").agg(F.avg("r").alias("f_month_all"))
    dow = ratio.join(month, ["area_id", "month"]).withColumn(
        "r2", F.when(F.col("f_month") != 0, F.col("r") / F.col("f_month"))
    ).groupBy(
        "area_id", "dow"
    ).agg(F.avg("r2").alias("f_dow"))
    return {"base": base, "hour_all": hour_all, "month": month, "month_all": month_all, "dow": dow}


def predict_calendar_profile(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Predicted value per row from area, day and hour: base x month factor x weekday factor."""
    r = _calendar(rows)
    joined = (
        r.join(model["base"], ["area_id", "hour"], "left")
        .join(model["hour_all"], ["hour"], "left")
        .join(model["month"], ["area_id", "month"], "left")
        .join(model["month_all"], ["month"], "left")
        .join(model["dow"], ["area_id", "dow"], "left")
    )
    pred = (
        F.coalesce(F.col("base"), F.col("base_all"))
        * F.coalesce(F.col("f_month"), F.col("f_month_all"), F.lit(1.0))
        * F.coalesce(F.col("f_dow"), F.lit(1.0))
    )
    return joined.withColumn("predicted", pred).drop("dow", "month", "base", "base_all", "f_month", "f_month_all", "f_dow")


def demand_forecast(readings: DataFrame, split: str = "2024-10-01", series: str = "Real") -> DataFrame:
    """Hourly mean demand per area forecast for days from ``split`` by a profile learned on earlier days."""
    actuals = cut_lineage(hourly_actuals(readings, series))
    model = fit_calendar_profile(actuals.where(F.col("fecha") < split))
    test = actuals.where(F.col("fecha") >= split)
    return predict_calendar_profile(model, test).select(
        "area_id", "fecha", F.col("hour").cast("int").alias("hour"), "actual", "predicted"
    )


POPULARITY_FEATURES = ("price", "genres", "categories", "release_year", "release_date", "developer", "publisher")


def popularity_features(games: DataFrame) -> DataFrame:
    """Numeric and token features from the allowed columns only."""
    month = release_month("release_date")
    year = F.when(F.col("release_year").rlike(r"^\d{4}$"), F.col("release_year").cast("double"))
    return games.select(
        "*",
        F.coalesce(F.col("price"), F.lit(0.0)).alias("f_price"),
        F.when(F.isnan(F.coalesce(F.col("price"), F.lit(0.0))), F.lit(1.0)).otherwise(F.lit(0.0)).alias("f_price_nan"),
        F.coalesce(year, F.lit(0.0)).alias("f_year"),
        F.coalesce(F.substring(month, 6, 2).cast("double"), F.lit(0.0)).alias("f_month"),
        F.coalesce(F.size(split_tokens("genres")).cast("double"), F.lit(0.0)).alias("f_genre_n"),
        F.coalesce(F.size(split_tokens("categories")).cast("double"), F.lit(0.0)).alias("f_cat_n"),
        F.coalesce(split_tokens("genres"), F.array().cast("array<string>")).alias("t_genres"),
        F.coalesce(split_tokens("categories"), F.array().cast("array<string>")).alias("t_categories"),
        F.coalesce(F.col("developer"), F.lit("")).alias("s_developer"),
        F.coalesce(F.col("publisher"), F.lit("")).alias("s_publisher"),
    ).withColumn("f_price", F.when(F.isnan("f_price"), F.lit(-1.0)).otherwise(F.col("f_price")))


def popularity_classifier(games: DataFrame, split: str = "2025-05-01T00:00:00Z", seed: int = 7) -> DataFrame:
    """Train on landings before ``split`` and predict the popularity label of later landings."""
    rows = popularity_features(games.where(F.col("appid").isNotNull())).withColumn(
        "__t", stamp_micros("processing_timestamp")
    )
    for studio in ("developer", "publisher"):
        sizes = rows.groupBy(f"s_{studio}").agg(F.count(F.lit(1)).cast("double").alias(f"f_{studio}_n"))
        rows = rows.join(sizes, f"s_{studio}", "left")
    cut = F.unix_micros(F.to_timestamp(F.lit(split)))
    train = rows.where(F.col("__t") < cut)
    test = rows.where(F.col("__t") >= cut)
    label = StringIndexer(inputCol="popularity", outputCol="label", handleInvalid="keep")
    genres = HashingTF(inputCol="t_genres", outputCol="v_genres", numFeatures=64)
    cats = HashingTF(inputCol="t_categories", outputCol="v_categories", numFeatures=64)
    assemble = VectorAssembler(
        inputCols=["f_price", "f_price_nan", "f_year", "f_month", "f_genre_n", "f_cat_n", "f_developer_n", "f_publisher_n",
                   "v_genres", "v_categories"],
        outputCol="features",
    )
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, maxDepth=10, seed=seed)
    model = Pipeline(stages=[label, genres, cats, assemble, forest]).fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_label.transform(scored).select("appid", "processing_timestamp", "popularity", "predicted")
