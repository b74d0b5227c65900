"""Near-duplicate vectors through learned binary codes.

Iterative quantisation learns rotations under which the signs of the rotated,
centred vectors lose the least, so the bits are balanced and close vectors get
close codes. The code is cut into chunks, each the key of one table; vectors
that share a chunk (and a label) are candidates and are compared in full with the
original vectors in double precision.

A pair meets in several tables and is counted in the first one only, so counts
need no distinct pairs and leave each task as one row per vector. Equal vectors are
indexed once, with the number of their copies, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.links import components, deal_cells, pairs_in_runs, roots, settle, whole_cells

TABLES, CHUNK_BITS = 12, 10
SAMPLE_VALUES = 2_000_000
CELL_BLOCK = 2000


def matrix(lists: pa.Array, dim: int) -> np.ndarray:
    """Number lists as the rows of a double matrix, short ones filled up with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lists), dim))
    out[np.arange(dim) < lengths[:, None]] = values
    return out


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_rotations(sample: np.ndarray, bits: int, iterations: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection): signs of (x - mean) @ projection are the code bits.

    Each rotation starts at random and alternates between the nearest binary codes
    and the rotation that best fits them. A code longer than the vectors takes
    several rotations from different starts.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(0)
    centred = sample - mean
    dim = sample.shape[1]
    parts = []
    for _ in range(-(-bits // dim)):
        rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
        for _ in range(iterations):
            codes = np.where(centred @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(centred.T @ codes)
            rotation = left @ right
        parts.append(rotation)
    return mean, np.concatenate(parts, axis=1)[:, :bits]


def _encoder(mean: np.ndarray, projection: np.ndarray, tables: int, width: int):
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            rows = unit_rows(matrix(vectors, len(mean)))
            bits = ((rows - mean) @ projection >= 0).reshape(-1, tables, width)
            chunks = (bits @ (1 << np.arange(width))).astype(np.int32)
            offsets = np.arange(0, chunks.size + 1, tables, dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(chunks.ravel()))

    return encode


def _compare(min_cosine: float, dim: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_cells(batches, ["label", "spot", "chunk", "lo", "hi"]):
            ids, own, spot = (table[c].to_numpy() for c in ("vec_id", "own", "spot"))
            across = table["lo"].to_numpy() != table["hi"].to_numpy()
            codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(-1, tables)
            copies = table["copies"].to_numpy()
            rows = unit_rows(matrix(table["embedding"].combine_chunks(), dim))
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            links = np.zeros(len(ids), np.int64)
            for i, j in pairs_in_runs(group, 1 << 15):
                fresh = (ids[i] != ids[j]) & ~(across[i] & (own[i] == own[j]))
                i, j = i[fresh], j[fresh]
                first = (codes[i] == codes[j]).argmax(1) == spot[i]
                i, j = i[first], j[first]
                near = np.einsum("ij,ij->i", rows[i], rows[j]) >= min_cosine
                i, j = i[near], j[near]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                a.append(ids[i])
                b.append(ids[j])
                if sum(map(len, a)) > 1 << 20:
                    a, b = ([x] for x in roots(np.concatenate(a), np.concatenate(b)))
            nodes, top = roots(np.concatenate(a), np.concatenate(b))
            linked = np.flatnonzero(links)
            total = np.zeros(len(nodes), np.int64)
            np.add.at(total, np.searchsorted(nodes, ids[linked]), links[linked])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(top), pa.array(total)], ["a", "b", "links"])

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    tables: int = TABLES,
    chunk_bits: int = CHUNK_BITS,
    sample_values: int = SAMPLE_VALUES,
    block: int = CELL_BLOCK,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least
    ``min_cosine``; no pair below it is ever linked, and a pair is missed only when
    all ``tables`` chunks of its codes differ (about 2 % at a cosine of 0.93, none
    to speak of from 0.97). Vectors that are null, zero, or hold null or non-finite
    components, and those without a label or id, link with nothing. Rows repeated in
    full count once; a vec_id with several vectors has the links of all of them. Vectors
    of different lengths are compared as if filled up with zeros.

    The rotations are learned on a sample of about ``sample_values`` numbers.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    twin = ["label", "print", "proof"]
    usable = vectors.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    ).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", F.xxhash64("embedding").alias("print"), F.xxhash64(F.lit(1), "embedding").alias("proof"))
    everyone = vectors.select("vec_id")
    dim, size = usable.agg(F.max(F.size("embedding")), F.count(F.lit(1))).first()
    if dim is None:
        return everyone.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    wanted = max(sample_values // dim, 1)
    drawn = F.pmod(F.xxhash64(F.lit(2), "vec_id"), F.lit(1 << 30)) < int(max(wanted / size, 0) * (1 << 30)) + 1
    picked = usable.filter(drawn).limit(2 * wanted).select("embedding").toArrow()
    mean, projection = learn_rotations(unit_rows(matrix(picked["embedding"].combine_chunks(), dim)), tables * chunk_bits)

    members = usable.select("vec_id", *twin).distinct()
    twins = settle(members.groupBy(*twin).agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "twins")
    single = usable.groupBy(*twin).agg(F.first("embedding").alias("embedding")).join(twins, twin)
    coded = single.select(F.col("first").alias("vec_id"), "label", "copies", "embedding", _encoder(mean, projection, tables, chunk_bits)(F.col("embedding")).alias("codes"))
    posted = coded.select("*", F.posexplode("codes").alias("spot", "chunk"))
    dealt = deal_cells(posted, ["label", "spot", "chunk"], "vec_id", block)
    found = settle(dealt.mapInArrow(_compare(min_cosine, dim, tables), "a long, b long, links long"), "vector-links")

    named = members.join(twins, twin).select("vec_id", "first", "copies")
    lowest = named.groupBy("vec_id").agg(F.min("first").alias("low"), F.max("first").alias("high"))
    several = named.join(lowest.filter("low != high"), "vec_id").select(F.col("first").alias("a"), F.col("low").alias("b"))
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    joined = components(found.select("a", "b").union(several)).withColumnRenamed("node", "first")
    linked = (
        named.join(counts, "first", "left")
        .join(joined, "first", "left")
        .groupBy("vec_id")
        .agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.min(F.coalesce("root", "first")).alias("root"))
    )
    component = F.coalesce("root", "vec_id")
    return everyone.join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )
