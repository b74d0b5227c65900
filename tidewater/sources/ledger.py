"""Which files of a growing folder earlier runs have dealt with.

Files are known by path, size and time of change, so a file written again counts as new.
Listing them opens none.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

FILE_SCHEMA = "path string, size bigint, changed timestamp"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder with its declared columns; no rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def list_files(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """(path, size, changed) of all files below ``folders``; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
    return files.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("changed"))


def folder_value(path: Column, name: str) -> Column:
    """The value of a ``name=value`` folder in a file's path; null for the folder that stands for null."""
    text = F.regexp_extract(path, f"/{name}=([^/]*)/", 1)
    return F.when(text != NULL_FOLDER, F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))))


class FileLedger:
    """The files of earlier runs, kept as a table at ``path``.

    A run takes the new files, does its work in a way that may be repeated, and records them last.
    A run that broke off leaves no record; the next one takes its files again under the same number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def seen(self) -> DataFrame:
        return read_if_exists(self.spark, self.path, FILE_SCHEMA + ", run bigint")

    def next_run(self) -> int:
        """Number of the run that would be recorded next, from 1."""
        return (self.seen().agg(F.max("run")).first()[0] or 0) + 1

    def new_files(self, folder: str) -> DataFrame:
        """(path, size, changed) of the files of ``folder`` that no run has recorded, as of now."""
        return cut_lineage(list_files(self.spark, folder).join(self.seen(), ["path", "size", "changed"], "left_anti"))

    def record(self, files: DataFrame, run: int) -> None:
        files.select("path", "size", "changed", F.lit(run).cast("bigint").alias("run")).write.mode("append").parquet(self.path)
