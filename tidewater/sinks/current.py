"""A current-state table: one row per key, kept up to date by merges.

Rows are spread over ``buckets`` hash buckets of the key, each a partition of a
catalog table with its own location. A merge reads only the buckets its
incoming rows touch, writes their merged contents to a new version folder and
then points each touched partition at it. A key lives in exactly one bucket, so
every key is always read from one complete version, and untouched buckets are
never rewritten. Writing a version is idempotent: replaying a merge whose
version is already published changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.catalog import _quote

BUCKET = "bucket"


def _null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class CurrentTable:
    """Keyed table in the catalog whose touched buckets move to new version folders on every merge."""

    def __init__(self, spark: SparkSession, database: str, table: str, root: str, keys: Sequence[str],
                 buckets: int = 32):
        self.spark = spark
        self.database, self.table = database, table
        self.full_name = f"{_quote(database)}.{_quote(table)}"
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.table, self.database)

    def read(self) -> DataFrame:
        """Current rows (without the bucket column)."""
        return self.spark.table(self.full_name).drop(BUCKET)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int"))

    def _partition_location(self, bucket: int) -> str | None:
        try:
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full_name} PARTITION ({BUCKET} = {bucket})").collect()
        except Exception:
            return None
        for r in rows:
            if r.col_name == "Location":
                return r.data_type.rstrip("/")
        return None

    def _create(self, schema_df: DataFrame) -> None:
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema_df.schema.fields
                         if f.name != BUCKET)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({cols}, {BUCKET} int) USING parquet "
            f"PARTITIONED BY ({BUCKET}) LOCATION '{self.root}/_base'"
        )

    def _merge(self, updates: DataFrame, version: str, combine) -> None:
        incoming = self._with_bucket(updates).persist()
        try:
            self._merge_persisted(incoming, version, combine)
        finally:
            incoming.unpersist()

    def _merge_persisted(self, incoming: DataFrame, version: str, combine) -> None:
        touched = sorted(r[0] for r in incoming.select(BUCKET).distinct().collect())
        if not touched:
            return
        target = f"{self.root}/v={version}"
        if not self.exists():
            self._create(incoming)
        existing = {int(r[0].split("=", 1)[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()}
        # Buckets are swapped in sorted order after the version is fully written, so the first
        # touched bucket tells whether this version was already written; a replay then only swaps.
        first = touched[0]
        written = first in existing and (self._partition_location(first) or "").startswith(target)
        if not written:
            current = self.spark.table(self.full_name).where(F.col(BUCKET).isin(*touched))
            merged = combine(current, incoming.select(*current.columns))
            merged.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(target)
        for b in touched:
            where = f"{target}/{BUCKET}={b}"
            if b in existing:
                self.spark.sql(f"ALTER TABLE {self.full_name} PARTITION ({BUCKET} = {b}) SET LOCATION '{where}'")
            else:
                self.spark.sql(f"ALTER TABLE {self.full_name} ADD PARTITION ({BUCKET} = {b}) LOCATION '{where}'")
        self.spark.sql(f"REFRESH TABLE {self.full_name}")

    def replace_rows(self, updates: DataFrame, version: str) -> None:
        """Rows of ``updates`` replace rows with the same key; other rows stay."""

        def combine(current: DataFrame, incoming: DataFrame) -> DataFrame:
            kept = current.join(incoming, _null_safe_match(current, incoming, self.keys), "left_anti")
            return kept.unionByName(incoming)

        self._merge(updates, version, combine)

    def merge_latest(self, updates: DataFrame, order: Column, version: str | None = None) -> None:
        """Keep, per key, the row with the largest ``order`` among current and incoming rows.

        ``order`` is an expression over the row's columns. Older rows never
        overwrite newer ones, so merging the same batch again, or batches in any
        order, gives the same table. Every merge is a version of its own unless the
        caller names one, as a stream does for each micro-batch it may replay.
        """
        version = version or uuid.uuid4().hex

        def combine(current: DataFrame, incoming: DataFrame) -> DataFrame:
            both = current.unionByName(incoming)
            cols = both.columns
            packed = both.select(*self.keys, order.alias("__order"), F.struct(*cols).alias("__row"))
            latest = packed.groupBy(*self.keys).agg(F.max_by("__row", "__order").alias("__row"))
            return latest.select("__row.*")

        self._merge(updates, version, combine)
