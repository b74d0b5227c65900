"""File readers for the lake's inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import cut_lineage


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_json_document(spark: SparkSession, path: str | list[str], schema: T.StructType, base: str | None = None) -> DataFrame:
    """Whole-file JSON documents (one object per file) read with an explicit nested schema.

    A file that does not parse keeps its text in ``malformed``, null for all others, so
    callers can set it aside instead of losing it.

    Each file is one task; scale comes from many files, not from splitting one.
    """
    kept = T.StructType([*schema.fields, T.StructField("malformed", T.StringType())])
    reader = spark.read.schema(kept).option("multiLine", "true").option("mode", "PERMISSIVE")
    if base:  # ``path`` lists files below it, whose folders name columns
        reader = reader.option("basePath", base)
    return reader.option("columnNameOfCorruptRecord", "malformed").json(path)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A headed UTF-8 CSV as text columns, with file order kept in ``source_file`` / ``record_no``.

    Doubled quotes escape quotes and quoted fields may span lines (``multi_line``).
    ``record_no`` increases in file order within a file, which is what ordering by
    file position needs; files with no quoted newlines can set ``multi_line=False``
    so that large files split across tasks.
    """
    df = (
        spark.read.option("header", "true")
        .option("multiLine", "true" if multi_line else "false")
        .option("escape", '"')
        .option("quote", '"')
        .option("inferSchema", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return df.withColumn("source_file", F.col("_metadata.file_path")).withColumn(
        "record_no", F.monotonically_increasing_id()
    )


def csv_record_text(spark: SparkSession, path: str | list[str], folders: Sequence[str] = (), base: str | None = None) -> DataFrame:
    """(*folders, file, record, text) for the non-empty records of CSV files, numbered from 1 in file order.

    Large files are read in blocks by many tasks. Whether a block starts inside a quoted field follows
    from the number of quotes before it, so each block counts its quotes, and the sums over the
    blocks before tell where its records start. Quotes stand only around fields and, doubled, in them.
    """
    schema = ", ".join(f"`{c}` string" for c in ("value", *folders))
    reader = spark.read.schema(schema).option("lineSep", "\n")
    lines = (reader.option("basePath", base) if base else reader).text(path)
    block = ["file", "block"]
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    placed = lines.select(
        *folders, "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), quotes.alias("quotes"),
    )
    in_block = Window.partitionBy(*block).orderBy("place")
    before = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = placed.withColumn("odd", before % 2)
    # lines that start a record if the block starts outside quotes, and if it starts inside
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("outside", F.count_if(F.col("odd") == 0).over(upto)).withColumn("inside", F.count_if(F.col("odd") == 1).over(upto))
    sums = placed.groupBy(*block).agg(F.sum("quotes").alias("quotes"), F.max("outside").alias("outside"), F.max("inside").alias("inside"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = sums.withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("open") == 0, F.col("outside")).otherwise(F.col("inside"))
    blocks = opened.withColumn("starts", starts).select(*block, "open", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("first"))
    record = F.col("first") + F.when(F.col("open") == 0, F.col("outside")).otherwise(F.col("inside"))
    numbered = placed.join(blocks, block).select(*folders, "file", record.alias("record"), F.struct("block", "place", "value").alias("line"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("line")), lambda line: line["value"]), "\n")
    records = numbered.groupBy(*folders, "file", "record").agg(F.regexp_replace(joined, "\\r\\z", "").alias("text"))
    return records.where("text != ''")


def read_csv_records(
    spark: SparkSession, path: str | list[str], columns: Sequence[str], folders: Sequence[str] = (), base: str | None = None
) -> DataFrame:
    """Records of headed UTF-8 CSV files as text, each column found by its name in the file's own header.

    Files may order their columns differently or hold more of them. A field the record lacks is null and an
    empty one ``''``; the plain CSV reader makes both null. ``folders`` names ``<name>=<value>/`` levels below
    ``path`` (or below ``base``, when ``path`` lists files) to return as text. Large files are split across tasks.
    """
    field = r'''("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'''
    cells = F.regexp_extract_all(F.concat("text", F.lit(",")), F.lit(field), F.lit(1))
    plain = F.transform(
        cells, lambda c: F.when(c.startswith('"'), F.replace(F.substring(c, F.lit(2), F.char_length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c)
    )
    parsed = cut_lineage(csv_record_text(spark, path, folders, base).select(*folders, "file", "record", plain.alias("__cells")))
    headers = parsed.groupBy("file").agg(F.min("record").alias("__top"), F.min_by("__cells", "record").alias("__names"))
    records = parsed.join(headers, "file").where(F.col("record") > F.col("__top"))
    by_name = lambda c: F.get("__cells", F.array_position("__names", F.lit(c)).cast("int") - 1)
    return records.select(*folders, *[by_name(c).alias(c) for c in columns])


def read_record_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
) -> DataFrame:
    """A streaming DataFrame over a landing folder that producers append files to.

    Later steps accept any streaming DataFrame with the same columns, so a message
    bus source can replace the folder without touching them.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(path)
