"""Shared pieces of the similarity operators: dealing groups to tasks, pairing inside them, joining links.

Candidates meet because they share a key. A key can be hot, so a group above a
stated size is cut into blocks and every pair of blocks becomes a cell of its
own; no task ever holds a whole hot group. Inside a cell pairs are compared in
numpy, and what leaves the task is at most one row per member (its local root),
never the pairs themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import workspace

PAIR_CHUNK = 1 << 18
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from the files.

    Cuts the lineage like a checkpoint, but runs the plan a single time and
    keeps the columns compressed; lost executors only cost a re-read. The plan's
    shuffle files have served once it is written, so Spark removes them then and
    a job of many steps holds those of one step at a time.
    """
    spark = df.sparkSession
    path = workspace(spark, f"{name}-{uuid.uuid4().hex[:6]}")
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its columns renamed c0, c1, ..., and the new name of each.

    Steps that add columns of their own work on such a table, so no column of the caller's clashes with them.
    """
    names = [f"c{n}" for n in range(len(docs.columns))]
    return docs.toDF(*names), dict(zip(docs.columns, names))


def deal_cells(rows: DataFrame, keys: list[str], member: str, block: int) -> DataFrame:
    """Partition and sort ``rows`` by cell: ``keys`` plus the block pair (``lo``, ``hi``), with the row's own block in ``own``.

    Groups of up to ``block`` rows are one cell (0, 0). A larger group is split
    by a hash of ``member`` and each row goes to the cell of its block with every
    block, so any two members meet in at least one cell.
    """
    hot = (
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > block)
        .select(*keys, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    )
    n = F.coalesce("blocks", F.lit(1))
    dealt = (
        rows.join(hot, keys, "left")
        .withColumn("own", F.pmod(F.xxhash64(member), n).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), n - 1)))
        .withColumn("lo", F.least("own", "with"))
        .withColumn("hi", F.greatest("own", "with"))
        .drop("with", "blocks")
    )
    cell = [*keys, "lo", "hi"]
    return dealt.repartition(*cell).sortWithinPartitions(*cell)


def whole_cells(batches: Iterator[pa.RecordBatch], cell: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted record batches so that no cell is cut; yields tables with a run number per row."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        run = _runs(table, cell)
        cut = int(np.searchsorted(run, run[-1]))
        if cut:
            yield table.slice(0, cut), run[:cut]
        rest = table.slice(cut).combine_chunks()
    if rest is not None and rest.num_rows:
        yield rest, _runs(rest, cell)


def _runs(table: pa.Table, cell: list[str]) -> np.ndarray:
    change = np.zeros(table.num_rows, dtype=bool)
    for name in cell:
        values = table[name].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.cumsum(change)


def pairs_in_runs(run: np.ndarray, chunk: int = PAIR_CHUNK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of rows in the same run, in chunks of bounded size."""
    ends = np.searchsorted(run, run, side="right")
    left = np.arange(len(run))
    shift = 1
    held: list[np.ndarray] = []
    size = 0
    while len(left):
        left = left[left + shift < ends[left]]
        held.append(np.stack([left, left + shift]))
        size += len(left)
        if size >= chunk or not len(left):
            both = np.concatenate(held, axis=1)
            if both.shape[1]:
                yield both[0], both[1]
            held, size = [], 0
        shift += 1


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The linked nodes and the smallest node each reaches over the links (a[i], b[i])."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node reachable.

    Alternates two star steps: every node first hangs its larger neighbours,
    then its smaller ones, under the smallest node it knows. Chains shorten by a
    factor each round, so the number of rounds grows with the logarithm of the
    longest one. Both steps are a partial aggregate and a join, which adaptive
    execution splits for hubs.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = settle(edges, "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("m"))
        near = hung.join(low, "a")
        edges = settle(
            near.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .filter("a != b")
            .distinct(),
            "links",
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(tops.select("node", F.col("node").alias("root")))
