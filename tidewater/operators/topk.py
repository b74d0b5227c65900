"""Top-k per group that stays balanced when one group holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: Column | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), ranked 1..k.

    Two stages: each group is first cut to its top ``k`` within ``salt_buckets``
    sub-groups (hashed on ``salt_col``), so a hot group is ranked by many tasks;
    the final ranking then sees at most ``k * salt_buckets`` rows per group.
    """
    group = [F.col(c) for c in group_cols]
    if salt_col is not None and salt_buckets > 1:
        salted = df.withColumn("__salt", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
        first = Window.partitionBy(*group, F.col("__salt")).orderBy(*order)
        df = salted.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k).drop("__r", "__salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
