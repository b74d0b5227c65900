"""Lake maintenance: catalog inventory, compaction and incremental rollup merges."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.rollups import PART_SCHEMA, daily_parts, rollup_of_parts
from tidewater.session import cut_lineage
from tidewater.sources.ledger import FileLedger, folder_value, list_files, read_if_exists


def catalog_columns(spark: SparkSession, full_name: str) -> DataFrame:
    """One row per column of a catalog table: name, type and whether it is a partition column."""
    cols = spark.catalog.listColumns(full_name.replace("`", ""))
    rows = [(c.name, c.dataType, bool(c.isPartition)) for c in cols]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean")


def partition_folders(spark: SparkSession, full_name: str) -> list[str]:
    """The folders a table's files lie in, wherever its partitions point."""
    return sorted({unquote(path).rsplit("/", 1)[0] for path in spark.table(full_name).inputFiles()})


def compact_table(
    spark: SparkSession,
    full_name: str,
    partition_col: str,
    new_root: str,
    fmt: str = "json",
    target_bytes: int = 128 * 1024 * 1024,
) -> int:
    """Rewrite the partitions that hold several small files into files near ``target_bytes``.

    File sizes come from a listing; partitions with fewer than two files below half the target are
    neither read nor changed. The others are written below ``new_root`` by one job, one task per
    file, and then pointed at their new folders one by one, so readers see a partition's
    old or new files, never a mixture. The old files are left in place for their owner to
    expire. Returns the number of files written.
    """
    folders = partition_folders(spark, full_name)
    if not folders:
        return 0
    small = F.count_if(F.col("size") < target_bytes / 2)
    listed = list_files(spark, folders).groupBy(folder_value(F.col("path"), partition_col).alias("part"))
    plan = listed.agg(F.greatest(F.lit(1), F.ceil(F.sum("size") / target_bytes)).cast("int").alias("files"), small.alias("small"))
    # the catalog is told about each partition by name, so their names are needed here
    files = {row["part"]: row["files"] for row in plan.where("small > 1").collect()}
    if not files:
        return 0
    table = spark.table(full_name)
    sizes = F.broadcast(spark.createDataFrame(list(files.items()), "__part string, files int"))
    wanted = table[partition_col].isin([v for v in files if v is not None])
    if None in files:
        wanted = wanted | table[partition_col].isNull()
    bucket = F.pmod(F.xxhash64(*[c for c in table.columns if c != partition_col]), F.col("files"))
    planned = table.where(wanted).join(sizes, table[partition_col].eqNullSafe(sizes["__part"])).withColumn("__bucket", bucket)
    planned.repartition(sum(files.values()), partition_col, "__bucket").select(*table.columns).write.mode("errorifexists").partitionBy(
        partition_col
    ).format(fmt).save(new_root)
    written = list_files(spark, new_root).select(folder_value(F.col("path"), partition_col).alias("part"), F.regexp_extract("path", "^(.*)/", 1).alias("folder"))
    counted = written.groupBy("part", "folder").count().collect()
    for row in counted:
        value = "null" if row["part"] is None else "'" + row["part"].replace("\\", "\\\\").replace("'", "\\'") + "'"
        spark.sql(f"ALTER TABLE {full_name} PARTITION (`{partition_col}` = {value}) SET LOCATION '{row['folder']}'")
    spark.sql(f"REFRESH TABLE {full_name}")
    return sum(row["count"] for row in counted)


def _encode_day(fecha):
    """Partition folder name for a day key that keeps null and empty keys apart."""
    return F.when(fecha.isNull(), F.lit("null")).when(fecha == "", F.lit("empty")).otherwise(F.concat(F.lit("d"), fecha))


class IncrementalDailyRollup:
    """Daily per-series rollup kept current as readings land, in any order and on any arrival date.

    Sums and counts are kept per arrival date. A merge lists the raw zone, reads only the arrival
    folders with new or changed files, and adds up the kept sums of the local days they touch.
    Days and arrival dates are replaced, never added to, and the files are recorded last: a merge
    that is repeated, or that broke off half way, ends with the same table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.days = f"{root.rstrip('/')}/days"
        self.parts = f"{root.rstrip('/')}/parts"
        self.ledger = FileLedger(spark, f"{root.rstrip('/')}/merged_files")

    def _replace(self, rows: DataFrame, path: str, key: str) -> None:
        rows.repartition(key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)

    def merge(self, zone: str, schema: T.StructType, fmt: str = "json", before: str | None = None) -> list[str]:
        """Bring the table up to date with the ``processing_date=<date>/`` folders of ``zone``; returns the dates read.

        ``schema`` holds the record columns. With ``before``, later arrival dates are left for another merge.
        """
        arrival = folder_value(F.col("path"), "processing_date")
        files = self.ledger.new_files(zone).where(arrival < before if before else F.lit(True))
        new = files.groupBy(arrival.alias("date"), F.regexp_extract("path", "^(.*)/", 1).alias("folder")).count().collect()
        if not new:
            return []
        dates = sorted({row["date"] for row in new})
        record = T.StructType([*(f for f in schema.fields if f.name != "processing_date"), T.StructField("processing_date", T.StringType())])
        landed = self.spark.read.schema(record).option("basePath", zone).format(fmt).load([row["folder"] for row in new])
        fresh = cut_lineage(daily_parts(landed).withColumn("day", _encode_day(F.col("fecha"))))
        kept = read_if_exists(self.spark, self.parts, f"day string, {PART_SCHEMA}, processing_date string")
        replaced = F.col("processing_date").isin(dates)
        touched = cut_lineage(fresh.select("day").union(kept.where(replaced).select("day")).distinct())
        parts = kept.where(~replaced).join(touched, "day", "left_semi").unionByName(fresh)
        gone = touched.select("day", F.lit(0).cast("bigint").alias("readings"))  # a day may have lost all its readings
        days = rollup_of_parts(parts).withColumn("day", _encode_day(F.col("fecha"))).unionByName(gone, allowMissingColumns=True)
        self._replace(days, self.days, "day")
        self._replace(fresh, self.parts, "processing_date")
        self.ledger.record(files, self.ledger.next_run())
        return dates

    def read(self) -> DataFrame:
        """The daily rollup: totals and mean share per (fecha, tipo)."""
        return self.spark.read.parquet(self.days).where("readings > 0").select("fecha", "tipo", "valor_total", "porcentaje_promedio")
