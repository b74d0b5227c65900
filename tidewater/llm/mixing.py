"""Mixing documents to target shares by raking.

Token counts are summed into cells of (source, language, topic). Iterative
proportional fitting scales the cells in turn until their sums match the target
share of every source, every language and every topic. A cell's fitted weight over
its tokens says how much of it the mix wants; scaled to a budget of tokens, that is
how many copies of each of its documents are expected in the draw. Rare cells can be
wanted more than once, so they never thin out the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.links import numbered, settle

MARGINS = ("source", "lang", "topic")
SWEEPS_PER_ROUND = 4
TOLERANCE = 1e-4
MAX_ROUNDS = 25
ADDED = ("topic", "weight", "probability", "sampled", "copies")


def text_form(text: Column) -> Column:
    """Coarse topic of a document by its form: ``records``, ``notes``, ``articles`` or ``long_reads``."""
    size = F.char_length(F.coalesce(text, F.lit("")))
    return (
        F.when(F.contains(text, F.lit(" | ")), "records").when(size < 500, "notes").when(size < 5000, "articles").otherwise("long_reads")
    )


def tempered_cells(docs: DataFrame, tokens: Column, power: float) -> DataFrame:
    """Cells with their tokens and, per margin, a target share in proportion to the margin's tokens to ``power``.

    A power of 1 keeps the natural mix, 0 makes all values of a margin equal.
    """
    cells = settle(docs.groupBy(*MARGINS).agg(F.sum(tokens).cast("double").alias("tokens")).filter("tokens > 0"), "cells")
    targets = cells
    for name in MARGINS:
        sums = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
        total = sums.agg(F.sum("size")).first()[0] or 1.0
        share = sums.select("value", (F.col("size") / total).alias("target_" + name))
        targets = targets.join(share, F.col(name).eqNullSafe(F.col("value"))).drop("value")
    return targets


def rake(cells: DataFrame, tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``cells`` with ``weight``: the fitted share of each cell; weights sum to one.

    Sweeps go on until no margin is off its target by more than ``tolerance``.
    Targets that no weights can meet (a source with a single language, say) have no
    such point; fitting then ends when a round changes no margin any more, and the last
    margin fitted is met exactly.
    """
    tokens = cells.agg(F.sum("tokens")).first()[0] or 1.0
    fitted = settle(cells.withColumn("weight", F.col("tokens") / tokens), "cells")
    before = None
    for _ in range(max_rounds):
        for _ in range(SWEEPS_PER_ROUND):
            for name in MARGINS:
                total = F.sum("weight").over(Window.partitionBy(name))
                fitted = fitted.withColumn("weight", F.col("weight") * F.col("target_" + name) / total)
        fitted = settle(fitted, "cells")
        off = [
            fitted.groupBy(name).agg(F.abs(F.sum("weight") - F.first("target_" + name)).alias("off")).agg(F.max("off")).first()[0] or 0.0
            for name in MARGINS[:-1]
        ]
        if max(off) <= tolerance or (before is not None and max(abs(a - b) for a, b in zip(off, before)) <= tolerance / 10):
            break
        before = off
    return fitted


def _rated(docs: DataFrame, topic: Column, tokens: Column, power: float, seed: int, budget: float | None) -> DataFrame:
    """``docs`` under numbered names plus the columns ADDED."""
    plain, name = numbered(docs)
    marked = docs.select("*", F.col("source"), F.col("lang"), topic, tokens).toDF(*plain.columns, *MARGINS, "tokens")
    cells = rake(tempered_cells(marked, F.col("tokens"), power))
    budget = budget or cells.agg(F.sum("tokens")).first()[0] or 0.0
    wanted = (F.col("weight") / F.col("tokens") * F.lit(float(budget))).alias("wanted")
    rates = cells.select(*[F.col(m).alias("cell_" + m) for m in MARGINS], "weight", wanted)
    same = [F.col(m).eqNullSafe(F.col("cell_" + m)) for m in MARGINS]
    rated = marked.join(rates, same[0] & same[1] & same[2], "left")
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), name["doc_id"], name["text"]), 11) / F.lit(float(2**53))
    wanted = F.coalesce(F.when(F.col("tokens") > 0, F.col("wanted")), F.lit(0.0))
    copies = F.greatest(F.ceil(wanted - drawn), F.lit(0)).cast("int")
    return rated.select(
        *plain.columns,
        "topic",
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.least(wanted, F.lit(1.0)).alias("probability"),
        (copies > 0).alias("sampled"),
        copies.alias("copies"),
    )


def mixed(docs: DataFrame, topic: Column, tokens: Column, power: float = 0.9, seed: int = 11, budget: float | None = None) -> DataFrame:
    """``docs`` plus ``topic``, ``weight`` (its cell's share of the mix), ``probability``, ``sampled`` and ``copies``.

    The draw is expected to hold ``budget`` tokens, by default as many as ``docs``. A document
    wanted 2.3 times comes twice or, in three of ten cases, three times; ``probability`` is
    that of at least one copy. The draw is a hash of id and text, so a rerun draws the same documents and repeated rows
    share their fate. Documents without tokens carry no weight and are not drawn. Null
    sources and languages are values like any other. Columns of ``docs`` named like the five results are replaced.
    """
    _, name = numbered(docs)
    own = [F.col(n).alias(c) for c, n in name.items() if c not in ADDED]
    return _rated(docs, topic, tokens, power, seed, budget).select(*own, *ADDED)


def draw(docs: DataFrame, topic: Column, tokens: Column, power: float = 0.9, seed: int = 11, budget: float | None = None) -> DataFrame:
    """The documents that ``mixed`` draws, each in as many rows as it has copies, with all their columns, whatever their names."""
    plain, _ = numbered(docs)
    rated = _rated(docs, topic, tokens, power, seed, budget)
    return rated.select(*plain.columns, F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*plain.columns).toDF(*docs.columns)
