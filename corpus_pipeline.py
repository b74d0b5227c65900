"""From raw documents to training tokens in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents the one before it
kept; ``run`` writes and rereads the documents between stages, so a lost executor never
costs more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import jobs, mixing, pair_bpe, secret_scan, simhash
from tidewater.llm.links import settle
from tidewater.llm.perplexity import QualityFilter


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents no more surprising than trusted text of their language."""
    return QualityFilter(docs, jobs.trusted_documents(spark, tables_dir)).keep(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.one_of_each(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with secrets replaced by a mark; ``n_chars`` follows the text."""
    return secret_scan.redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A draw of documents that lifts small sources, languages and topics; some come more than once."""
    return mixing.draw(docs, mixing.text_form(F.col("text")), F.char_length("text"), jobs.MIX_POWER)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of every document, ready for training shards."""
    encoded = docs.select("doc_id", "lang", "source", pair_bpe.encode(F.col("text"), jobs.tokenizer_file()).alias("tokens"))
    return encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
