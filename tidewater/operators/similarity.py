"""Near-duplicate game names within a developer, by MinHash banding over 3-character shingles.

Names are compared by the Jaccard index of their shingle sets. Each name gets
``bands x rows`` min-hashes; names of the same developer that agree on every
min-hash of at least one band become candidates, and candidates are then
scored exactly. With 20 bands of 5 rows a pair at similarity 0.8 is found with
probability above 0.999, while most pairs below 0.5 never meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.unicode import nfkc
from tidewater.session import cut_lineage

BANDS = 20
ROWS = 5


def normalised_name(name_col: str = "name") -> F.Column:
    """NFKC form, lower-cased, runs of white space made one space, ends trimmed."""
    norm = F.regexp_replace(F.lower(nfkc(F.col(name_col))), r"(?U)\s+", " ")
    return F.regexp_replace(norm, r"(?U)^\s+|\s+$", "")


def name_shingles(norm_col: str = "norm") -> F.Column:
    """Distinct 3-character shingles of a normalised name; names under three characters are one shingle."""
    norm = F.col(norm_col)
    grams = F.transform(F.sequence(F.lit(1), F.length(norm) - 2), lambda i: F.substring(norm, i, 3))
    return F.when(F.length(norm) < 3, F.array(norm)).otherwise(F.array_distinct(grams))


def near_duplicate_names(raw: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs of different games by one developer whose names reach ``threshold`` Jaccard similarity."""
    games = cut_lineage(
        raw.where(F.col("appid").isNotNull() & F.col("developer").isNotNull() & F.col("name").isNotNull())
        .select("appid", "developer", normalised_name("name").alias("norm"))
        .distinct()
    )
    a, b = games.alias("a"), games.alias("b")
    equal = a.join(b, ["developer", "norm"]).where("a.appid < b.appid").select(
        F.col("a.appid").alias("appid_a"), F.col("b.appid").alias("appid_b"), "developer", F.lit(1.0).alias("similarity")
    )
    near = (
        similar_names(games.select("developer", "norm").distinct(), threshold, bands, rows)
        .join(games.select("developer", F.col("norm").alias("norm_a"), F.col("appid").alias("x")), ["developer", "norm_a"])
        .join(games.select("developer", F.col("norm").alias("norm_b"), F.col("appid").alias("y")), ["developer", "norm_b"])
        .where("x != y")
        .select(F.least("x", "y").alias("appid_a"), F.greatest("x", "y").alias("appid_b"), "developer", "similarity")
    )
    return equal.union(near).groupBy("appid_a", "appid_b", "developer").agg(F.max("similarity").alias("similarity"))


def similar_names(names: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """Pairs of different normalised names of one developer that reach ``threshold``, from distinct (developer, norm).

    Candidates are scored where they meet, so that only similar pairs are shuffled on.
    """
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.transform(
            F.sequence(b * rows, b * rows + rows - 1),
            lambda h: F.array_min(F.transform("sh", lambda s: F.xxhash64(s, h))),
        )),
    )
    signed = cut_lineage(
        names.withColumn("sh", name_shingles("norm")).select("developer", "norm", F.size("sh").alias("n"), buckets.alias("buckets"))
    ).select("developer", "norm", "n", F.explode("buckets").alias("bucket"))
    a, b = signed.alias("a"), signed.alias("b")
    # The table of buckets is far larger than Spark's estimate, so it must not be broadcast. The smaller set over
    # the larger one is the most a pair's similarity can be.
    candidates = a.join(b.hint("merge"), ["developer", "bucket"]).where(
        (F.col("a.norm") < F.col("b.norm")) & (F.least("a.n", "b.n") / F.greatest("a.n", "b.n") >= threshold)
    )
    shared = F.size(F.array_intersect(name_shingles("a.norm"), name_shingles("b.norm")))
    # a list of one, so that the shared shingles are counted once and not once per mention
    similarity = F.transform(F.array(shared), lambda s: s / (F.col("a.n") + F.col("b.n") - s))[0]
    return (
        candidates.select("developer", F.col("a.norm").alias("norm_a"), F.col("b.norm").alias("norm_b"), similarity.alias("similarity"))
        .where(F.col("similarity") >= threshold)
        .distinct()
    )
