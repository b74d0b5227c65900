"""Catalog tables over the lake's zones.

Partition columns are always declared as strings: a year folder ``2021`` or a
day folder ``2024-01-01`` must read back as text, never as int or date.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sources.ledger import FileLedger


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    fmt: str,
    schema: T.StructType,
    partition_cols: Iterable[str] = (),
    options: dict[str, str] | None = None,
) -> str:
    """Create an external table over ``path`` (if absent) and discover its partitions.

    ``schema`` holds the record columns; each partition column is added as a
    string. Returns the qualified table name.
    """
    partition_cols = list(partition_cols)
    full = f"{_quote(database)}.{_quote(table)}"
    record = T.StructType([f for f in schema.fields if f.name not in partition_cols])
    columns = _ddl_columns(record)
    if partition_cols:
        columns += ", " + ", ".join(f"{_quote(p)} string" for p in partition_cols)
    parts = f" PARTITIONED BY ({', '.join(_quote(p) for p in partition_cols)})" if partition_cols else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING {fmt}{opts}{parts} LOCATION '{path}'")
    refresh_partitions(spark, full, partition_cols)
    return full


def refresh_partitions(spark: SparkSession, full_name: str, partition_cols: Iterable[str]) -> None:
    """Pick up partition folders added since the last refresh and drop cached file listings.

    A table registered before its first write has no folder yet; it simply has
    no partitions until the next refresh.
    """
    if list(partition_cols):
        try:
            spark.sql(f"ALTER TABLE {full_name} RECOVER PARTITIONS")
        except Exception as err:
            if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
                raise
    spark.sql(f"REFRESH TABLE {full_name}")


def add_new_columns(spark: SparkSession, full_name: str, inferred: T.StructType) -> list[str]:
    """Add columns seen in ``inferred`` but missing from the table; existing ones are kept as they are."""
    known = {f.name.lower() for f in spark.table(full_name).schema.fields}
    new = [f for f in inferred.fields if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {full_name} ADD COLUMNS ({_ddl_columns(T.StructType(new))})")
    return [f.name for f in new]


def widened(known: T.DataType, seen: T.DataType) -> T.DataType:
    """The narrowest type that reads values of both: integers widen to doubles, anything else that differs to text."""
    if known == seen or isinstance(seen, T.NullType):
        return known
    if isinstance(known, T.NumericType) and isinstance(seen, T.NumericType):
        return T.DoubleType() if {type(known), type(seen)} - {T.ByteType, T.ShortType, T.IntegerType, T.LongType} else T.LongType()
    return T.StringType()


def widen_columns(spark: SparkSession, database: str, table: str, inferred: T.StructType, partition_cols: Iterable[str]) -> bool:
    """Give columns whose new values no longer fit a wider type; returns whether any changed.

    The catalog cannot retype a column, so the table entry is replaced; its files stay.
    """
    full = f"{_quote(database)}.{_quote(table)}"
    fields = {f.name.lower(): f.dataType for f in inferred.fields}
    current = spark.table(full).schema
    wanted = T.StructType([T.StructField(f.name, widened(f.dataType, fields.get(f.name.lower(), f.dataType))) for f in current.fields])
    if all(a.dataType == b.dataType for a, b in zip(current.fields, wanted.fields)):
        return False
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
    spark.sql(f"DROP TABLE {full}")
    register_table(spark, database, table, details["Location"], details["Provider"], wanted, partition_cols)
    return True


def infer_record_schema(spark: SparkSession, path: str, fmt: str, partition_cols: Iterable[str], files: list[str] | None = None) -> T.StructType:
    """Schema of the records under ``path`` (of some of its ``files``, if given), without the folder-derived partition columns."""
    partition_cols = set(partition_cols)
    inferred = spark.read.format(fmt).option("basePath", path).load(files or path).schema
    return T.StructType([f for f in inferred.fields if f.name not in partition_cols])


def discover_table(
    spark: SparkSession,
    path: str,
    database: str,
    table: str,
    partition_cols: Iterable[str] = (),
    fmt: str = "json",
    known_schema: T.StructType | None = None,
    ledger: FileLedger | None = None,
) -> str:
    """Infer the record schema under ``path`` and register or refresh the table.

    On the first call the table is created with string partition columns. Later
    calls add newly seen record fields as columns, widen columns whose values outgrew
    their type, and discover new partitions.
    ``known_schema`` lets a caller register before any file has landed. With a ``ledger``,
    only files that no earlier call has seen are opened.
    """
    partition_cols = list(partition_cols)
    full = f"{_quote(database)}.{_quote(table)}"
    exists = spark.catalog.tableExists(full)
    inferred = None
    new = ledger.new_files(path) if ledger else None
    files = [row["path"] for row in new.select("path").collect()] if ledger else None
    if (exists or known_schema is None) and files != []:
        inferred = infer_record_schema(spark, path, fmt, partition_cols, files)
    if not exists:
        register_table(spark, database, table, path, fmt, known_schema or inferred or T.StructType(), partition_cols)
    else:
        if inferred:
            add_new_columns(spark, full, inferred)
            if known_schema is None:
                widen_columns(spark, database, table, inferred, partition_cols)
        refresh_partitions(spark, full, partition_cols)
    if ledger and inferred:
        ledger.record(new, ledger.next_run())
    return full


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Scan a catalog table, partition columns included."""
    return spark.table(f"{_quote(database)}.{_quote(table)}")


def query_lake(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run ad-hoc SQL over lake tables with named parameters (``:name``).

    Filters on partition columns prune folders before any file is opened.
    """
    return spark.sql(sql, args=args or {})
