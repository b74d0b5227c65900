"""Previous and next rows in key-then-time order, without one task per key.

Windows partitioned by key put every row of a key in one task, so a key holding
a third of the rows is sorted by one task. Here rows are range-partitioned on
(key, order): a hot key is cut into many balanced partitions. Neighbours are
taken with windows over each physical partition, and the first (or last) row of
a partition borrows its neighbour from the previous (or next) non-empty
partition through a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

PID = "__pid"


def _ranged(df: DataFrame, sort_cols: Sequence[str], partitions: int) -> DataFrame:
    """Rows range-partitioned and numbered by partition, materialised so the numbering is stable."""
    ranged = df.repartitionByRange(partitions, *sort_cols).withColumn(PID, F.spark_partition_id())
    return cut_lineage(ranged)


def _edge_rows(ranged: DataFrame, sort_cols: Sequence[str], cols: Sequence[str], last: bool) -> DataFrame:
    """One row per partition: its last (or first) row's ``cols``, carried to the next (or previous) partition.

    Each partition id is paired with the nearest non-empty partition before (or
    after) it, so empty partitions are skipped.
    """
    key = F.struct(*[F.col(c) for c in sort_cols])
    row = F.struct(*[F.col(c) for c in cols])
    agg = F.max_by(row, key) if last else F.min_by(row, key)
    edges = ranged.groupBy(PID).agg(agg.alias("edge"))
    order = Window.orderBy(PID)
    neighbour = F.lag("edge").over(order) if last else F.lead("edge").over(order)
    return edges.select(F.col(PID), neighbour.alias("neighbour"))


def with_neighbours(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    partitions: int,
    previous: bool = True,
    following: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for ``value_cols`` and ``has_prev`` / ``has_next`` within each key.

    Rows are ordered by ``key`` then ``order_cols`` (which must make the order total).
    """
    sort_cols = [key, *order_cols]
    ranged = _ranged(df, sort_cols, partitions)
    carried = [key, *value_cols]
    in_part = Window.partitionBy(PID).orderBy(*sort_cols)
    out = ranged
    if previous:
        before = _edge_rows(ranged, sort_cols, carried, last=True)
        out = out.join(F.broadcast(before), PID, "left")
        first = F.row_number().over(in_part) == 1
        same = F.when(first, F.col(f"neighbour.{key}") == F.col(key)).otherwise(F.lag(key).over(in_part) == F.col(key))
        out = out.withColumn("has_prev", F.coalesce(same, F.lit(False)))
        for c in value_cols:
            val = F.when(first, F.col(f"neighbour.{c}")).otherwise(F.lag(c).over(in_part))
            out = out.withColumn(f"prev_{c}", F.when(F.col("has_prev"), val))
        out = out.drop("neighbour")
    if following:
        after = _edge_rows(ranged, sort_cols, carried, last=False)
        out = out.join(F.broadcast(after), PID, "left")
        last_row = F.row_number().over(in_part.orderBy(*[F.col(c).desc() for c in sort_cols])) == 1
        same = F.when(last_row, F.col(f"neighbour.{key}") == F.col(key)).otherwise(
            F.lead(key).over(in_part) == F.col(key))
        out = out.withColumn("has_next", F.coalesce(same, F.lit(False)))
        for c in value_cols:
            val = F.when(last_row, F.col(f"neighbour.{c}")).otherwise(F.lead(c).over(in_part))
            out = out.withColumn(f"next_{c}", F.when(F.col("has_next"), val))
        out = out.drop("neighbour")
    return out.drop(PID)


def same_value(a: Column, b: Column) -> Column:
    """Equality where null equals null and NaN equals NaN."""
    return a.eqNullSafe(b)
