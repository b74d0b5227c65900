"""Exact top-k search by integer inner product with score bounds.

Every dimension is a query term whose posting list holds all vectors. Rows are
dealt to shards, each row to one; the queries pass by every shard in a stream, and
the shards' best rows are merged. Within a shard each term has a bound on what it can
add. Terms are taken by falling bound: the essential ones are traversed
for all vectors, and the others are probed only for vectors that can still
reach the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 20_000
SEED_ROWS = 256
PROBE_TERMS = 8


def _ranked(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_shard(rows: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` rows of a shard with the highest inner product, ties to the smaller id.

    ``rows`` has a line per term. The query's own id is no candidate. Contributions
    are measured from each term's least one, which makes them non-negative.
    """
    other = np.flatnonzero(ids != query_id)
    seed = other[:SEED_ROWS]
    if len(seed) < k:
        scores = query @ rows[:, other]
        best = _ranked(scores, ids[other], k)
        return ids[other[best]], scores[best]
    low, high = query * rows.min(1), query * rows.max(1)
    low, high = np.minimum(low, high), np.maximum(low, high)
    order = np.argsort(low - high, kind="stable")
    rest = np.concatenate([np.cumsum(high[order][::-1])[::-1], [0]])
    enough = np.sort(query @ rows[:, seed])[-k]
    essential = max(int(np.searchsorted(np.cumsum((high - low)[order]), enough - low.sum(), side="right")), PROBE_TERMS)
    essential = min(essential, len(order))
    at = order[:essential]
    scores = query[at] @ rows[at]
    alive = other[scores[other] + rest[essential] >= enough]
    scores = scores[alive]
    for start in range(essential, len(order), PROBE_TERMS):
        at = order[start : start + PROBE_TERMS]
        scores = scores + query[at] @ rows[np.ix_(at, alive)]
        keep = scores + rest[min(start + PROBE_TERMS, len(order))] >= enough
        alive, scores = alive[keep], scores[keep]
    best = _ranked(scores, ids[alive], k)
    return ids[alive[best]], scores[best]


def _matrix(lists: pa.ListArray, dim: int) -> np.ndarray:
    """A line per list, cut or filled up with zeros to ``dim`` terms."""
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), max(dim, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out[:, :dim]


def _search_shards(k: int):
    """Search of shards whose rows come first and whose queries follow, so that only the rows are held."""

    def answer(queries: pa.RecordBatch, rows: np.ndarray, floats: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        asked = _matrix(queries["terms"], len(rows))
        if float(np.abs(asked).max(initial=0)) * np.abs(floats).max(initial=0) * len(rows) < 2**52:
            asked, rows = asked.astype(np.float64), floats  # sums stay exact below 2**53, and floats are much faster
        query_ids = queries["vec_id"].to_numpy()
        found, scores = zip(*(search_shard(rows, ids, query, query_id, k) for query_id, query in zip(query_ids, asked)))
        columns = np.repeat(query_ids, [len(x) for x in found]), np.concatenate(found), np.concatenate(scores).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, rows, floats, ids = None, [], None, None, None
        for batch in batches:
            shards, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, stop in pairwise([0, *cuts.tolist(), len(shards)]):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if shards[start] != shard:
                    shard, held, rows = shards[start], [], None
                if not asks[start]:
                    held.append(part)
                elif held or rows is not None:
                    if rows is None:
                        dim = max(int(np.diff(p["terms"].offsets.to_numpy()).max()) for p in held)
                        rows = np.ascontiguousarray(np.concatenate([_matrix(p["terms"], dim) for p in held]).T)
                        floats = rows.astype(np.float64)
                        ids, held = np.concatenate([p["vec_id"].to_numpy() for p in held]), []
                    yield answer(part, rows, floats, ids)

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best rows of ``vectors`` (vec_id, embedding).

    Components count as floor(scale * x). Queries are the rows for which
    ``is_query`` holds; all other rows are candidates. Equal scores rank by
    vec_id. Vectors that are null or hold null or non-finite components take no
    part, and neither do rows without an id; missing dimensions count as zero.
    Rows that repeat an id are each a candidate and share one answer as a query.
    Scores are exact while they fit 63 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select("vec_id", terms.alias("terms"), is_query.alias("asks"))
    queries = usable.filter("asks").dropDuplicates(["vec_id"])
    shards = -(-usable.count() // shard_rows) or 1
    held = usable.select("vec_id", "terms", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vec_id", "terms"), F.lit(shards)).cast("int").alias("shard"))
    asked = queries.select("vec_id", "terms", "asks", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    dealt = held.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "asks")
    found = dealt.mapInArrow(_search_shards(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
