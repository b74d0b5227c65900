"""Iterative (Lloyd) k-means over vector columns, run as DataFrame jobs.

Points stay on the executors: each iteration assigns every point to its
nearest centre with array expressions and aggregates per (cluster, dimension)
to get new centres. Only the k centres (k x dimensions numbers) travel to the
driver. The loop ends when the assignment no longer changes, so at the end each
centre is the mean of its members and every point is with its nearest centre.
An empty cluster is re-seeded with the point farthest from its own centre.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tidewater.session import cut_lineage


def _distance(vec: Column, centre: Sequence[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centre])
    sq = F.zip_with(vec, c, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def assign(points: DataFrame, vec_col: str, centres: list[list[float]]) -> DataFrame:
    """Add ``cluster`` (index of the nearest centre, lowest index on ties) and ``distance``."""
    d = F.array(*[_distance(F.col(vec_col), c) for c in centres])
    nearest = F.array_position(d, F.array_min(d)) - 1
    return points.withColumn("__d", d).withColumn("cluster", nearest.cast("int")).withColumn(
        "distance", F.element_at("__d", F.col("cluster") + 1)
    ).drop("__d")


def _centres(assigned: DataFrame, vec_col: str, k: int, dim: int) -> dict[int, list[float]]:
    sums = (
        assigned.select("cluster", F.posexplode(vec_col).alias("i", "x"))
        .groupBy("cluster", "i")
        .agg(F.avg("x").alias("m"))
        .collect()
    )
    out: dict[int, list[float]] = {}
    for r in sums:
        out.setdefault(r.cluster, [0.0] * dim)[r.i] = r.m
    return out


def _initial_centres(points: DataFrame, vec_col: str, k: int) -> list[list[float]]:
    """k distinct vectors picked by a fixed hash order (deterministic, spread over the data)."""
    distinct = points.select(vec_col).distinct()
    picked = distinct.orderBy(F.xxhash64(F.to_json(F.col(vec_col)))).limit(k).collect()
    return [list(r[0]) for r in picked]


def kmeans(points: DataFrame, vec_col: str, k: int, max_iter: int = 100) -> DataFrame:
    """Cluster the points; returns them with ``cluster`` (0..k-1) and ``distance`` to their centre."""
    points = cut_lineage(points)
    first = points.select(vec_col).first()
    if first is None:
        return points.withColumn("cluster", F.lit(None).cast("int")).withColumn("distance", F.lit(None).cast("double"))
    dim = len(first[0])
    centres = _initial_centres(points, vec_col, k)
    previous = None
    for _ in range(max_iter):
        assigned = assign(points, vec_col, centres)
        means = _centres(assigned, vec_col, len(centres), dim)
        empty = [c for c in range(len(centres)) if c not in means]
        if empty:
            far = assigned.orderBy(F.col("distance").desc()).limit(len(empty)).collect()
            for c, row in zip(empty, far):
                means[c] = list(row[vec_col])
        new_centres = [means[c] for c in range(len(centres))]
        point_hash = F.pmod(F.xxhash64(*[F.col(c) for c in points.columns]), F.lit(2147483647))
        signature = assigned.select(F.sum(point_hash * (F.col("cluster") + 1))).first()[0]
        if new_centres == centres or (signature == previous and not empty):
            centres = new_centres
            break
        previous = signature
        centres = new_centres
    else:
        raise RuntimeError(f"k-means did not settle within {max_iter} iterations; allow more")
    return assign(points, vec_col, centres)
