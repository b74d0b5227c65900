"""WARC archives of web pages, written and read by Spark.

A page is one WARC record. A payload above the segment size is stored in numbered
segments (the format's own continuation records), so archives are a table of
(record id, segment number) rows and neither side has to build a whole record.
Digests of segmented payloads are carried from segment to segment.

Records end with two line breaks and the next one begins with the version line; that
sequence separates the rows when reading. A payload that holds a version line is cut inside
it, so the sequence never occurs within a record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
VERSION = "WARC/1.1\r\n"
SEGMENT_CHARS = 1 << 20
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 100_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _fields(*pairs: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK)) for name, value in pairs])


def plan_records(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, size, digest and, for repeats of a payload, the page they refer to.

    Of equal payloads of at least ``revisit_bytes`` the row with the largest page_id
    is the response; shorter ones are all responses. A null html is an empty payload.
    """
    sized = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("bytes"), F.sha1(F.col("payload").cast("binary")).alias("digest")
    )
    copies = sized.filter(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("origin"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    repeat = F.col("page_id").isNull() | (F.col("page_id") != F.col("origin"))
    return sized.join(copies, "digest", "left").withColumn("refers_to", F.when(repeat, F.col("origin"))).drop("origin")


def write_archives(records: DataFrame, path: str, date: str, segment_chars: int = SEGMENT_CHARS) -> None:
    """Write planned records as gzip-compressed WARC files of a bounded number of records."""
    text = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(""))
    pieces = F.split(text, r"(?<=W)(?=ARC/1\.1\r\n)", -1)
    cut = lambda p: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.char_length(p) / segment_chars) - 1, F.lit(0)).cast("int")),
        lambda i: F.substring(p, i * segment_chars + 1, F.lit(segment_chars)),
    )
    segments = records.select(
        "page_id", "url", "bytes", "digest", "refers_to", F.flatten(F.transform(pieces, cut)).alias("parts")
    ).select("*", F.size("parts").alias("n_parts"), F.posexplode("parts").alias("at", "part"))
    first = F.col("at") == 0
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("digest"), F.lit(">"))
    own = F.concat(F.expr("substring(urn, 1, char_length(urn) - 1)"), F.when(first, ">").otherwise(F.concat(F.lit(":"), F.col("at"), F.lit(">"))))
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(BREAK * 2))).otherwise("")
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    block = segments.withColumn("urn", urn(F.col("page_id"))).withColumn("block", F.concat(http, "part"))
    header = _fields(
        ("WARC-Type", kind),
        ("WARC-Record-ID", own),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(F.col("refers_to").isNotNull(), PROFILE)),
        ("WARC-Refers-To", F.when(F.col("refers_to").isNotNull(), urn(F.col("refers_to")))),
        ("WARC-Segment-Number", F.when(F.col("n_parts") > 1, F.col("at") + 1)),
        ("WARC-Segment-Origin-ID", F.when(~first, F.col("urn"))),
        ("WARC-Segment-Total-Length", F.when((F.col("n_parts") > 1) & (F.col("at") + 1 == F.col("n_parts")), F.col("bytes"))),
        ("Content-Type", F.when(first, "application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    rows = block.select(F.concat(F.lit(VERSION), header, F.lit(BREAK), "block").alias("value"))
    rows.write.option("lineSep", BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Archive records as rows: record (id without segment), segment number, type, page, declared size and digest, payload bytes."""
    rows = spark.read.option("lineSep", BREAK * 2 + VERSION).text(path)
    split = F.locate(BREAK * 2, F.col("value"))
    parted = rows.select(F.substring("value", F.lit(1), split + 1).alias("head"), F.expr("substring(value, locate('\r\n\r\n', value) + 4)").cast("binary").alias("rest"))
    field = lambda name, pattern: F.nullif(F.regexp_extract("head", rf"(?:^|\n){name}: {pattern}\r\n", 1), F.lit(""))
    page = r"<urn:page:(-?\d*):[0-9a-f]{40}>"
    sized = parted.select(
        F.coalesce(field("WARC-Segment-Origin-ID", "<(.*)>"), field("WARC-Record-ID", "<(.*)>")).alias("record"),
        F.coalesce(field("WARC-Segment-Number", r"(\d+)"), F.lit("1")).cast("int").alias("segment"),
        field("WARC-Segment-Number", r"(\d+)").isNotNull().alias("segmented"),
        field("WARC-Type", "(.*)").alias("type"),
        field("WARC-Record-ID", page).cast("long").alias("page_id"),
        field("WARC-Refers-To", page).cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:(.*)").alias("declared"),
        F.expr("substring(rest, 1, int(regexp_extract(head, '(?:^|\\n)Content-Length: (\\\\d+)\\r\\n', 1)))").alias("block"),
    )
    http = F.when(F.col("segment") == 1, F.locate(BREAK * 2, F.decode("block", "ISO-8859-1")) + 3).otherwise(0)
    said = F.regexp_extract(F.decode(F.substring("block", 1, 200), "ISO-8859-1"), r"Content-Length: (\d+)", 1)
    return sized.withColumn("bytes", F.when(F.col("segment") == 1, said.cast("long"))).withColumn("skip", http).select(
        "record", "segment", "segmented", "type", "page_id", "refers_to", "declared", "bytes", F.expr("substring(block, skip + 1)").alias("payload")
    )


def _carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and size per record from its segments in order; only the running digest is held."""
    record, seen, copies, digest, size = None, 0, 0, hashlib.sha1(), 0

    def result():
        return pa.RecordBatch.from_pydict({"record": [record] * copies, "digest": [digest.hexdigest()] * copies, "size": pa.array([size] * copies, pa.int64())})

    for batch in batches:
        for name, segment, payload in zip(*(batch[c] for c in ("record", "segment", "payload"))):
            name, segment = name.as_py(), segment.as_py()
            if name != record:
                if record is not None:
                    yield result()
                record, seen, copies, digest, size = name, 0, 0, hashlib.sha1(), 0
            copies += segment == 1
            if segment > seen:
                data = payload.as_buffer()
                digest.update(data)
                size, seen = size + data.size, segment
    if record is not None:
        yield result()


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) per archived page.

    Size and digest of a response are taken from its payload as read; a revisit holds none
    and states those of the payload it repeats.
    """
    segments = read_segments(spark, path)
    whole = segments.filter("not segmented").select(
        "page_id",
        F.when(F.col("type") == "revisit", F.col("bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.col("declared")).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )
    parts = segments.filter("segmented").select("record", "segment", "payload")
    carried = parts.repartition("record").sortWithinPartitions("record", "segment").mapInArrow(_carry, "record string, digest string, size long")
    page = F.nullif(F.regexp_extract("record", r"urn:page:(-?\d*):", 1), F.lit("")).cast("long")
    joined = carried.select(page.alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    return whole.unionByName(joined)
