"""Per-run lake layout: a working folder, a catalog database and its source tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.session import workspace
from tidewater.sources.catalog import ensure_database, read_table, register_table
from tidewater.sources.files import load_table


@dataclass
class Lake:
    """One job run's folders and catalog database.

    Every run gets its own folder under the shared checkpoint folder and its own
    database, so concurrent or repeated runs never see each other's tables.
    """

    spark: SparkSession
    tables_dir: str
    root: str
    database: str
    registered: dict[str, str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str, job: str) -> Lake:
        root = workspace(spark, job)
        database = f"lake_{job}_{uuid.uuid4().hex[:8]}"
        ensure_database(spark, database, f"{root}/catalog")
        return cls(spark, tables_dir.rstrip("/"), root, database)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def source(self, name: str) -> DataFrame:
        """An input table read directly from its file."""
        return load_table(self.spark, self.tables_dir, name)

    def catalog_source(self, name: str, partition_cols: tuple[str, ...] = ()) -> DataFrame:
        """An input table registered in this run's database and read through the catalog."""
        if name not in self.registered:
            schema = self.source(name).schema
            self.registered[name] = register_table(
                self.spark,
                self.database,
                name,
                f"{self.tables_dir}/{name}.parquet",
                "parquet",
                schema,
                partition_cols,
            )
        return read_table(self.spark, self.database, name)

    def read_processed(self, path: str, schema: T.StructType) -> DataFrame:
        """Read back a processed Parquet table with its declared (string) partition types."""
        return self.spark.read.schema(schema).parquet(path)

    def drop_database(self) -> None:
        """Remove this run's catalog entries; the files they point at stay."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")
        self.registered.clear()
