"""Near duplicates by 64-bit similarity fingerprints over word shingles.

Every text gets one fingerprint: each bit is the majority vote of that bit over
the hashes of the text's shingles. Two texts are linked when their fingerprints
differ in at most ``max_bits`` bits.

Linked pairs are found through a byte-position index. Fingerprints that differ in
d bits agree in at least 8 - d of their 8 bytes, so a pair must share one of a
few sets of byte positions (``position_sets``); those sets are the posting keys.
Within a posting the shared bytes of each pair are tallied, pairs below the
guaranteed number are dropped and the rest is verified bit by bit. Equal
fingerprints are indexed once, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.links import components, deal_cells, numbered, pairs_in_runs, roots, settle, whole_cells

HASH_SEED = 42
BYTES = 8
POSTING_BLOCK = 4000
HASH_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one text as a signed 64-bit integer; zero when it has no word.

    A-Z are lower-cased and words end at ASCII white space. A text shorter than a
    shingle hashes its whole word sequence.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(len(words) - shingle_words + 1, 1)
    stops = ends[min(shingle_words, len(words)) - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, last, HASH_CHUNK):
        spans = zip(starts[at : min(at + HASH_CHUNK, last)].tolist(), stops[at : at + HASH_CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Column of fingerprints, computed in Arrow batches."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def position_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any two fingerprints within ``max_bits`` bits agree on all of at least one set."""
    shared = BYTES - max_bits
    if shared < 1:
        raise ValueError("at most 7 differing bits can be found through shared bytes")
    size = min(3, shared)
    open_sets = {frozenset(c) for c in combinations(range(BYTES), shared)}
    chosen = []
    while open_sets:
        best = max(combinations(range(BYTES), size), key=lambda c: sum(o.issuperset(c) for o in open_sets))
        chosen.append(best)
        open_sets = {o for o in open_sets if not o.issuperset(best)}
    return chosen


def _link_postings(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_cells(batches, ["posting", "lo", "hi"]):
            prints = table["fingerprint"].to_numpy()
            found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for i, j in pairs_in_runs(group):
                differ = (prints[i] ^ prints[j]).view(np.uint64)
                shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
                near = shared >= BYTES - max_bits
                i, j, differ = i[near], j[near], differ[near]
                near = np.bitwise_count(differ) <= max_bits
                found_a.append(prints[i[near]])
                found_b.append(prints[j[near]])
                if sum(map(len, found_a)) > 1 << 20:
                    a, b = roots(np.concatenate(found_a), np.concatenate(found_b))
                    found_a, found_b = [a], [b]
            a, b = roots(np.concatenate(found_a), np.concatenate(found_b))
            keep = a != b
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])

    return run


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    block: int = POSTING_BLOCK,
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the smallest
    id reachable over links, the row's own when it has none. Null and blank texts
    share fingerprint zero and are linked like any other; repeated rows each come
    back; rows with a null id belong to the component of their text. Other columns
    of ``docs`` are ignored.
    """
    marked = settle(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    byte = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)) for p in range(BYTES)]
    postings = [
        sum((byte[p] * F.lit(256**k) for k, p in enumerate(chosen)), F.lit(n * 256 ** len(chosen)).cast("long"))
        for n, chosen in enumerate(position_sets(max_bits))
    ]
    posted = prints.select("fingerprint", F.explode(F.array(*postings)).alias("posting"))
    links = deal_cells(posted, ["posting"], "fingerprint", block).mapInArrow(_link_postings(max_bits), "a long, b long")
    joined = components(links).withColumnRenamed("node", "fingerprint")
    named = prints.join(joined, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = named.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(of_print, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document per group of near duplicates: the one with the smallest ``doc_id``.

    Rows are told apart by id and text. Repeated rows collapse into one, and a row without
    an id stays only where its whole group has none. All columns are kept, whatever their names.
    """
    plain, name = numbered(docs)
    doc_id, text = name["doc_id"], name["text"]
    keyed = plain.withColumn("row", F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash")))
    groups = near_duplicates(keyed.select("row", text), shingle_words, max_bits, id_col="row", text_col=text)
    extra = groups.filter("row != component_id").select("row").distinct()
    kept = keyed.join(extra, "row", "left_anti")
    repeated = groups.groupBy("row").count().filter("count > 1").select("row", F.lit(True).alias("again"))
    if not repeated.isEmpty():
        marked = kept.join(repeated, "row", "left")
        kept = marked.filter("again is null").unionByName(marked.filter("again").dropDuplicates(["row"]))
    return kept.select(*plain.columns).toDF(*docs.columns)
