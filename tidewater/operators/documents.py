"""Energy source documents: nested series of readings, one document per fetch.

A document holds ``included``, an array of series, each with
``attributes.title`` and ``attributes.values`` (value, percentage, datetime).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sinks.writers import to_json_object

READING = T.StructType(
    [
        T.StructField("value", T.DoubleType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("datetime", T.StringType()),
    ]
)
SERIES = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField(
            "attributes",
            T.StructType(
                [
                    T.StructField("title", T.StringType()),
                    T.StructField("last_update", T.StringType()),
                    T.StructField("values", T.ArrayType(READING)),
                ]
            ),
        ),
    ]
)
# Explicit schema of a fetched series document.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("widget", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("included", T.ArrayType(SERIES)),
    ]
)

READING_FIELDS = ["tipo", "valor", "timestamp_origen", "porcentaje"]


def flatten_series(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per reading: series title carried down, fields renamed; empty or null lists give no rows."""
    series = docs.select(*keep, F.explode("included").alias("s"))
    readings = series.select(*keep, F.col("s.attributes.title").alias("tipo"),
                             F.explode("s.attributes.values").alias("v"))
    return readings.select(
        *keep,
        "tipo",
        F.col("v.value").alias("valor"),
        F.col("v.datetime").alias("timestamp_origen"),
        F.col("v.percentage").alias("porcentaje"),
    )


def reading_messages(readings: DataFrame) -> DataFrame:
    """Keyed JSON messages of readings: the series title as key, the four reading fields as the object."""
    return readings.withColumn("message_key", F.col("tipo")).withColumn("message", to_json_object(READING_FIELDS))


CHECK_COLUMNS = ["series", "readings", "empty_series", "untitled_series", "repeated_titles", "null_values",
                 "null_percentages", "valid"]


def with_document_checks(docs: DataFrame) -> DataFrame:
    """The documents with their checks added: series and reading counts, empty/untitled/repeated series,
    null measures and validity. Every check is an array expression over the row itself."""
    inc = F.coalesce(F.col("included"), F.array().cast(T.ArrayType(SERIES)))
    titles = F.filter(F.transform(inc, lambda s: s["attributes"]["title"]), lambda t: t.isNotNull())
    values = F.flatten(F.transform(inc, lambda s: F.coalesce(s["attributes"]["values"], F.array().cast(T.ArrayType(READING)))))
    checked = docs.select(
        "*",
        F.size(inc).cast("int").alias("series"),
        F.size(values).cast("bigint").alias("readings"),
        F.size(F.filter(inc, lambda s: F.coalesce(F.size(s["attributes"]["values"]), F.lit(0)) <= 0)).cast("int").alias(
            "empty_series"
        ),
        F.size(F.filter(inc, lambda s: s["attributes"]["title"].isNull())).cast("int").alias("untitled_series"),
        (F.size(titles) - F.size(F.array_distinct(titles))).cast("int").alias("repeated_titles"),
        F.size(F.filter(values, lambda v: v["value"].isNull())).cast("bigint").alias("null_values"),
        F.size(F.filter(values, lambda v: v["percentage"].isNull())).cast("bigint").alias("null_percentages"),
    )
    valid = (
        F.col("included").isNotNull()
        & (F.col("series") > 0)
        & (F.col("empty_series") == 0)
        & (F.col("untitled_series") == 0)
        & (F.col("repeated_titles") == 0)
    )
    return checked.withColumn("valid", valid)


def document_checks(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and its checks."""
    return with_document_checks(docs).select("doc_id", *CHECK_COLUMNS)


def keyed_readings(docs: DataFrame) -> DataFrame:
    """Readings keyed by (area, series, time) with the document that carried them."""
    flat = flatten_series(docs, ("doc_id", "area_id", "fetched_at"))
    return flat.where(F.col("tipo").isNotNull() & F.col("timestamp_origen").isNotNull()).select(
        "area_id", "tipo", "timestamp_origen", "valor", "porcentaje", "doc_id", "fetched_at"
    )


def merge_fetches(landed: DataFrame, fetched: DataFrame) -> DataFrame:
    """The latest fetched reading per (area, series, time) of both tables, with what the merge did to it.

    At equal fetch times the larger document id, then value, then share wins. ``change`` is ``inserted``
    for a reading that had not landed, ``kept`` for one that landed just so, else ``replaced``. One
    aggregate decides it all, so the order and the batches in which documents come make no difference.
    """
    keys = ["area_id", "tipo", "timestamp_origen"]
    version = F.struct("fetched_at", "doc_id", "valor", "porcentaje")
    both = landed.select(*keys, version.alias("version"), F.lit(True).alias("landed")).union(
        fetched.select(*keys, version.alias("version"), F.lit(False))
    )
    held = F.max(F.when(F.col("landed"), F.col("version")))
    merged = both.groupBy(*keys).agg(F.max("version").alias("now"), held.alias("before"))
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("before").eqNullSafe(F.col("now")), "kept").otherwise("replaced")
    return merged.select(*keys, "now.valor", "now.porcentaje", "now.doc_id", "now.fetched_at", change.alias("change"))


def withdraw_documents(readings: DataFrame, withdrawn: Column) -> DataFrame:
    """The current reading per (area, series, time) once the documents of ``withdrawn`` don't count.

    Versions rank as in ``merge_fetches``. ``change`` is ``kept`` where the current reading stays,
    ``restored`` where a withdrawn one hid it, and ``removed`` (with null values) where no version is left.
    """
    version = F.struct("fetched_at", "doc_id", "valor", "porcentaje")
    left = readings.groupBy("area_id", "tipo", "timestamp_origen").agg(
        F.max(version).alias("before"), F.max(F.when(~F.coalesce(withdrawn, F.lit(False)), version)).alias("now")
    )
    change = F.when(F.col("now").isNull(), "removed").when(F.col("now").eqNullSafe(F.col("before")), "kept").otherwise("restored")
    return left.select("area_id", "tipo", "timestamp_origen", "now.valor", "now.porcentaje", "now.doc_id", "now.fetched_at", change.alias("change"))
