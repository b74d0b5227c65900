"""A streamed daily rollup kept as Parquet day partitions.

Each micro-batch adds its sums to those of the days it touches and writes these days anew under
its own batch number; readers take the latest version of each day. A batch that is processed
again starts from the version before it, so it adds nothing twice, and a crash leaves every day whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import period_key

# ``day`` names the folder; fecha itself stays in the rows, which keeps an empty one apart from null.
DAY_SCHEMA = (
    "fecha string, tipo string, valor_total double, share_total double, shares bigint, readings bigint, day string, batch bigint"
)
SUMS = ("valor_total", "share_total", "shares", "readings")


class DayTable:
    """Daily totals per series under ``path``, one version folder per day and batch that touched it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        spark.createDataFrame([], DAY_SCHEMA).write.mode("ignore").partitionBy("day", "batch").parquet(path)

    def _latest(self, before: int | None = None) -> DataFrame:
        versions = self.spark.read.schema(DAY_SCHEMA).parquet(self.path)
        if before is not None:
            versions = versions.where(F.col("batch") < before)
        return versions.join(versions.groupBy("day").agg(F.max("batch").alias("batch")), ["day", "batch"], "left_semi")

    def merge(self, readings: DataFrame, batch: int) -> None:
        """Add a batch of readings to the days it touches."""
        fecha = period_key("timestamp_origen")
        added = readings.groupBy(fecha.alias("fecha"), "tipo").agg(
            F.sum("valor").alias("valor_total"),
            F.sum("porcentaje").alias("share_total"),
            F.count("porcentaje").alias("shares"),
            F.count(F.lit(1)).alias("readings"),
        )
        added = added.withColumn("day", F.coalesce(F.concat(F.lit("day "), "fecha"), F.lit("none"))).persist()
        try:
            held = self._latest(before=batch).drop("batch").join(added.select("day").distinct(), "day", "left_semi")
            merged = held.unionByName(added).groupBy("day", "fecha", "tipo").agg(*[F.sum(c).alias(c) for c in SUMS])
            merged.withColumn("batch", F.lit(batch)).repartition(
                self.spark.sparkContext.defaultParallelism, "day"
            ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(self.path)
        finally:
            added.unpersist()

    def read(self) -> DataFrame:
        """(fecha, tipo, valor_total, porcentaje_promedio, readings) as of the last batch."""
        mean = F.when(F.col("shares") > 0, F.col("share_total") / F.col("shares"))
        return self._latest().select("fecha", "tipo", "valor_total", mean.alias("porcentaje_promedio"), "readings")


def start_day_rollup(readings: DataFrame, table: DayTable, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of ``readings`` into ``table`` until the stream has no more input."""
    return (
        readings.writeStream.foreachBatch(table.merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
