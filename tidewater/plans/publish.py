"""Publishing source files to the record streams, each file once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import catalog as catalog_ops
from tidewater.operators import documents as docs_ops
from tidewater.session import cut_lineage
from tidewater.sources.files import read_csv_records, read_json_document
from tidewater.sources.ledger import FileLedger, read_if_exists

MESSAGES = "source string, key string, value string"


def _game_messages(spark: SparkSession, files: list[str], folder: str, quarantine: str) -> DataFrame:
    records = read_csv_records(spark, files, catalog_ops.CSV_FIELDS, ["source_file"], base=folder)
    typed = cut_lineage(catalog_ops.game_messages(catalog_ops.normalize_records(records)))
    typed.where("error_type is not null").write.mode("overwrite").parquet(quarantine)
    return typed.where("error_type is null").select(F.col("source_file").alias("source"), F.col("routing_key").alias("key"), F.col("message").alias("value"))


def _reading_messages(spark: SparkSession, files: list[str], folder: str, quarantine: str) -> DataFrame:
    schema = T.StructType([f for f in docs_ops.DOCUMENT_SCHEMA.fields if f.name in ("doc_id", "included")])
    docs = cut_lineage(read_json_document(spark, files, schema, base=folder))
    docs.where("malformed is not null").write.mode("overwrite").parquet(quarantine)
    messages = docs_ops.reading_messages(docs_ops.flatten_series(docs.where("malformed is null")))
    return messages.select(F.col("doc_id").cast("string").alias("source"), F.col("message_key").alias("key"), F.col("message").alias("value"))


READERS = {"games": _game_messages, "energy": _reading_messages}


def publish_new_files(spark: SparkSession, stream: str, folder: str, root: str) -> int:
    """Publish the files of ``folder`` that no earlier run has sent; returns how many messages went out.

    ``games`` takes headed CSV files under ``source_file=<name>/``, ``energy`` JSON documents under
    ``doc_id=<id>/``. Messages land under ``root/stream/run=<n>/``, where the record stream reads them,
    and what can't be sent under ``root/quarantine``. Files are recorded last, and a run that broke off
    is written again under its own number, so every file is sent exactly once.
    """
    ledger = FileLedger(spark, f"{root}/sent_files")
    new = ledger.new_files(folder)
    files = [row["path"] for row in new.select("path").collect()]
    if not files:
        return 0
    run = ledger.next_run()
    sent = Observation("published")
    messages = READERS[stream](spark, files, folder, f"{root}/quarantine/run={run}")
    messages.observe(sent, F.count(F.lit(1)).alias("messages")).write.mode("overwrite").parquet(f"{root}/stream/run={run}")
    ledger.record(new, run)
    return int(sent.get["messages"])


def published(spark: SparkSession, stream: str, root: str) -> DataFrame:
    """(stream, source, routing_key, message) of everything published so far."""
    named: list[Column] = [F.lit(stream).alias("stream"), F.col("source"), F.col("key").alias("routing_key"), F.col("value").alias("message")]
    return read_if_exists(spark, f"{root}/stream", MESSAGES).select(*named)
