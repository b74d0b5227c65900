"""Jobs over the energy source documents (``demand_docs``)."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import documents as docs_ops
from tidewater.plans.lake import Lake
from tidewater.sinks.current import CurrentTable
from tidewater.sinks.writers import publish_records
from tidewater.session import cut_lineage
from tidewater.sources.files import load_table, read_json_document

log = logging.getLogger(__name__)

# Per-document checks of the source documents, with list functions over the nested series.
DOCUMENT_VALIDATION_SQL = """
WITH d AS (
  SELECT doc_id, included,
         coalesce(included, []) AS inc,
         list_filter(list_transform(coalesce(included, []), lambda s: s.attributes.title), lambda t: t IS NOT NULL) AS titles
  FROM demand_docs
), c AS (
  SELECT doc_id, included,
         CAST(len(inc) AS INTEGER) AS series,
         CAST(coalesce(list_sum(list_transform(inc, lambda s: coalesce(len(s.attributes."values"), 0))), 0) AS BIGINT)
           AS readings,
         CAST(len(list_filter(inc, lambda s: coalesce(len(s.attributes."values"), 0) = 0)) AS INTEGER) AS empty_series,
         CAST(len(list_filter(inc, lambda s: s.attributes.title IS NULL)) AS INTEGER) AS untitled_series,
         CAST(len(titles) - len(list_distinct(titles)) AS INTEGER) AS repeated_titles,
         CAST(coalesce(list_sum(list_transform(inc, lambda s: len(list_filter(coalesce(s.attributes."values", []),
           lambda v: v.value IS NULL)))), 0) AS BIGINT) AS null_values,
         CAST(coalesce(list_sum(list_transform(inc, lambda s: len(list_filter(coalesce(s.attributes."values", []),
           lambda v: v.percentage IS NULL)))), 0) AS BIGINT) AS null_percentages
  FROM d
)
SELECT doc_id, series, readings, empty_series, untitled_series, repeated_titles, null_values, null_percentages,
       included IS NOT NULL AND series > 0 AND empty_series = 0 AND untitled_series = 0 AND repeated_titles = 0
         AS valid
FROM c
"""


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents read with the explicit nested schema, never inferred."""
    docs = load_table(spark, tables_dir, "demand_docs")
    return docs.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in docs_ops.DOCUMENT_SCHEMA.fields])


def energy_publish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten documents to one reading per row and publish each as a keyed JSON message.

    Messages are appended where the record stream reads them; the number sent
    is counted while writing. Returns the flattened readings with their messages.
    """
    lake = Lake.open(spark, tables_dir, "energy_publish_readings")
    flat = docs_ops.reading_messages(docs_ops.flatten_series(_docs(spark, tables_dir)))
    sent = publish_records(flat, "message_key", docs_ops.READING_FIELDS, lake.path("stream", "energy"))
    log.info("published %d energy readings to %s", sent, lake.path("stream", "energy"))
    return flat.select("doc_id", "message_key", "tipo", "valor", "timestamp_origen", "porcentaje", "message")


def energy_document_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every document before flattening and keep invalid ones apart from valid ones.

    The checks are array expressions over each document, so they are computed
    in the same projection that writes the documents, split into ``valid=true``
    and ``valid=false`` (quarantine) folders; no join or shuffle is needed.
    """
    lake = Lake.open(spark, tables_dir, "energy_document_validation")
    checked = docs_ops.with_document_checks(_docs(spark, tables_dir))
    checked.write.mode("overwrite").partitionBy("valid").parquet(lake.path("documents"))
    return checked.select("doc_id", *docs_ops.CHECK_COLUMNS)


def energy_latest_readings_upsert(spark: SparkSession, tables_dir: str, table: CurrentTable | None = None) -> DataFrame:
    """Merge documents into a current readings table where a later fetch replaces an earlier value.

    The merge keeps, per (area, series, time), the reading of the latest fetch;
    an older fetch never overwrites a newer one, so re-merging changes nothing.
    The table is ``table``, which may hold readings of earlier merges, or a new one.
    """
    if table is None:
        lake = Lake.open(spark, tables_dir, "energy_latest_readings_upsert")
        table = CurrentTable(spark, lake.database, "current_readings", lake.path("current_readings"),
                             ["area_id", "tipo", "timestamp_origen"])
    order = F.struct(F.unix_micros("fetched_at"), F.col("doc_id"))
    table.merge_latest(docs_ops.keyed_readings(_docs(spark, tables_dir)), order)
    return table.read()


def load_document_files(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Readings of all JSON document files under ``path/doc_id=<id>/``, plus one row per malformed file.

    A malformed file gives no reading, even if part of it parses: it is listed as ``bad_json`` and its
    text goes to ``quarantine``. Files are parsed once.
    """
    file_schema = T.StructType([f for f in docs_ops.DOCUMENT_SCHEMA.fields if f.name in ("doc_id", "area_id", "included")])
    docs = cut_lineage(read_json_document(spark, path, file_schema))
    bad = docs.where(F.col("malformed").isNotNull()).select("doc_id", F.lit("bad_json").alias("error_type"), "malformed")
    bad.write.mode("overwrite").partitionBy("error_type").json(quarantine)
    good = docs_ops.flatten_series(docs.where(F.col("malformed").isNull()), ("doc_id", "area_id"))
    both = good.withColumn("error_type", F.lit(None).cast("string")).unionByName(bad.drop("malformed"), allowMissingColumns=True)
    return both.select("doc_id", "error_type", "area_id", "tipo", "valor", "timestamp_origen", "porcentaje")


def energy_refetch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay fetched documents into the landed readings, so that each reading holds its latest fetched value.

    Writes the merged readings table and sets readings without a series or time aside.
    """
    lake = Lake.open(spark, tables_dir, "energy_refetch_replay")
    columns = ["area_id", "tipo", "timestamp_origen", "valor", "porcentaje", "doc_id", "fetched_at"]
    landed = lake.source("fetched_readings").select(*columns)
    fetched = docs_ops.flatten_series(_docs(spark, tables_dir), ("doc_id", "area_id", "fetched_at")).select(*columns)
    keyed = F.col("tipo").isNotNull() & F.col("timestamp_origen").isNotNull()
    landed.union(fetched).where(~keyed).write.mode("overwrite").parquet(lake.path("quarantine", "readings"))
    out = lake.path("readings")
    docs_ops.merge_fetches(landed.where(keyed), fetched.where(keyed)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def energy_document_withdrawal(spark: SparkSession, tables_dir: str, withdrawn: Column | None = None) -> DataFrame:
    """The landed readings without faulty documents: each falls back to its latest remaining fetch.

    ``withdrawn`` tells the documents by their columns, by default every seventh id. The corrected table
    is written; the withdrawn readings are kept beside it, so that they can be restored, and so are
    readings without a series or time. Returns every reading with what the withdrawal did to it.
    """
    lake = Lake.open(spark, tables_dir, "energy_document_withdrawal")
    withdrawn = F.col("doc_id") % 7 == 0 if withdrawn is None else withdrawn
    readings = lake.source("fetched_readings")
    keyed = F.col("tipo").isNotNull() & F.col("timestamp_origen").isNotNull()
    readings.where(~keyed).write.mode("overwrite").parquet(lake.path("quarantine", "readings"))
    readings.where(withdrawn).write.mode("overwrite").parquet(lake.path("withdrawn"))
    changes = cut_lineage(docs_ops.withdraw_documents(readings.where(keyed), withdrawn))
    changes.where("change != 'removed'").drop("change").write.mode("overwrite").parquet(lake.path("readings"))
    return changes
