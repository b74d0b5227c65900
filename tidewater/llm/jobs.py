"""Training-data jobs over a folder of tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import archives, hash_tree, line_rules, mixing, pair_bpe, perplexity, repeats, secret_scan, simhash, token_spans, top_scores, vector_duplicates
from tidewater.session import workspace

SHINGLE_WORDS, MAX_BITS = 4, 4
ARCHIVE_DATE = "2025-01-01T00:00:00Z"
MIX_POWER = 0.9


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Content of the byte-level BPE file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def piece_model(folder: str | None = None) -> bytes:
    """Content of the sentencepiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and report every record as read back."""
    path = workspace(spark, "archives")
    archives.write_archives(archives.plan_records(table(spark, tables_dir, "pages")), path, ARCHIVE_DATE)
    return archives.read_pages(spark, path)


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, components and survivors among embeddings of the same label."""
    return vector_duplicates.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether its language allows it."""
    return perplexity.QualityFilter(table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir)).verdicts()


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_scores.top_inner_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def text_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards over two regions of two racks, and where each document goes when a region with a ninth is added."""
    tree = hash_tree.even_tree(regions=2, racks=2, shards=2)
    placed = hash_tree.place(table(spark, tables_dir, "documents"), tree, hash_tree.with_new_region(tree, "region2", 8))
    return placed.withColumn("law", F.lit("key"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that also stand elsewhere."""
    left = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return left.select(*repeats.removal_columns(), F.octet_length("kept").cast("long").alias("kept_bytes"), repeats.kept_text().alias("text"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell weight, draw probability and drawn copies of every document in a mix that lifts small sources, languages and topics."""
    docs = table(spark, tables_dir, "documents")
    mix = mixing.mixed(docs, mixing.text_form(F.col("text")), F.char_length("text"), MIX_POWER)
    return mix.select("doc_id", "source", "lang", "topic", "weight", "probability", "sampled", "copies")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document with digests of its token ids and of the text decoded from them."""
    return token_digests(table(spark, tables_dir, "documents"), tokenizer_file())


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    encoded = docs.select("doc_id", pair_bpe.encode(F.col("text"), tokenizer).alias("tokens"))
    return encoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(pair_bpe.decode(F.col("tokens"), tokenizer).cast("binary"), 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.KINDS.index("random"))
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(F.col("secrets")).alias("spans"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's words and lines, and whether it is kept once its failing lines are gone."""
    return line_rules.line_report(table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs of ids are in the corpus."""
    return token_spans.align_documents(table(spark, tables_dir, "documents"), tokenizer_file(), piece_model())
