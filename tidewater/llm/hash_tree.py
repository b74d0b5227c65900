"""Stable sharding over a tree of regions, racks and shards.

A key descends the tree: at each node every child draws a number from the hash of
(key, child's path), scaled by the child's weight, and the smallest draw wins. A
child's draw depends on nothing but the key and its own weight, so when a weight
changes or a subtree is added, keys move only into or out of that subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = dict[str, "Tree | tuple[int, float]"]

ROWS_PER_BUCKET = 20_000


def even_tree(regions: int, racks: int, shards: int, weight: float = 1.0) -> Tree:
    """A tree of equal shards, numbered from 0 in order of region, rack and place."""
    return {
        f"region{r}": {
            f"rack{k}": {f"shard{s}": ((r * racks + k) * shards + s, weight) for s in range(shards)} for k in range(racks)
        }
        for r in range(regions)
    }


def with_new_region(tree: Tree, name: str, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` plus a region of one rack and one shard; keys can only move into it."""
    if name in tree:
        raise ValueError(f"the tree already has a region {name}")
    return tree | {name: {"rack0": {"shard0": (shard, weight)}}}


def _weight(node) -> float:
    return node[1] if isinstance(node, tuple) else sum(_weight(child) for child in node.values())


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """Number of the shard that ``key`` descends to; a null key has one fixed shard."""
    children = [(f"{path}/{name}", child) for name, child in sorted(tree.items()) if _weight(child) > 0]
    if not children:
        raise ValueError(f"no shard with a weight above zero under {path or 'the root'}")
    draws = []
    for n, (name, child) in enumerate(children):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(1)) / F.lit(float(2**53 + 1))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(_weight(child)))).alias("draw"), F.lit(n).alias("child")))
    won = F.array_min(F.array(*draws))["child"] if len(draws) > 1 else F.lit(0)
    below = [F.lit(child[0]) if isinstance(child, tuple) else shard_of(key, child, name) for name, child in children]
    out = below[-1]
    for n in range(len(below) - 2, -1, -1):
        out = F.when(won == n, below[n]).otherwise(out)
    return out.cast("int")


def place(docs: DataFrame, tree: Tree, grown: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every document, and its shard in the ``grown`` tree.

    Returns id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``,
    ``slot`` (0, 1, 2, ... within the shard) and ``grown_shard``. A null text counts
    as empty. Repeated rows share a shard and take a slot each. Slots are numbered in
    hashed buckets whose offsets come from their counts, so no task sorts a shard.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    buckets = max(8, docs.count() // ROWS_PER_BUCKET)
    key = F.col("id")
    placed = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    ).select(
        "*",
        shard_of(key, tree).alias("shard"),
        shard_of(key, grown).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit("slot"), "text_crc32"), F.lit(buckets)).alias("bucket"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("id", "text_crc32", "size"))
    return (
        placed.withColumn("inside", inside)
        .join(offsets, ["shard", "bucket"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("inside") - 1).alias("slot"), "grown_shard")
    )
