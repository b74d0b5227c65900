"""User-written record transforms: running them, and checking that every record comes back once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewater.session import cut_lineage

RecordTransform = Callable[[DataFrame], DataFrame]


def python_transform(fn: Callable[[dict], Iterable[dict]], schema: T.StructType) -> RecordTransform:
    """A transform from a Python function that takes one record and gives the records to return for it.

    Records travel in Arrow batches; ``schema`` declares what comes back.
    """
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([out for record in batch.to_pylist() for out in fn(record)], schema=arrow)

    return lambda records: records.mapInArrow(run, schema)


class Guarded(NamedTuple):
    """``counts`` per record id, the returned rows that are ``accepted``, and the original rows that ``failed``."""

    counts: DataFrame
    accepted: DataFrame
    failed: DataFrame


def guard_transform(records: DataFrame, transform: RecordTransform) -> Guarded:
    """Apply a transform that must return every row once under its ``record_id``, and hold it to that.

    An id is ``lost`` if no row came back, ``incomplete`` if fewer than were sent, ``repeated`` if more, and
    ``unknown_id`` if it was never sent. Only ids without such an error are accepted. The transform
    runs once: what it returned is kept before it is counted.
    """
    returned = cut_lineage(transform(records))
    both = records.select("record_id", F.lit(1).alias("sent"), F.lit(0).alias("returned")).union(
        returned.select(F.col("record_id").cast("string"), F.lit(0), F.lit(1))
    )
    sums = both.groupBy("record_id").agg(F.sum("sent").alias("sent"), F.sum("returned").alias("returned"))
    sent, back = F.col("sent"), F.col("returned")
    error = F.when(sent == 0, "unknown_id").when(back == 0, "lost").when(back > sent, "repeated").when(back < sent, "incomplete")
    counts = cut_lineage(sums.withColumn("error_type", error).withColumn("accepted", F.when(error.isNull(), sent).otherwise(0)))
    faults = counts.where("error_type is not null").select(F.col("record_id").alias("__id"), "error_type")
    same = lambda rows: rows["record_id"].eqNullSafe(faults["__id"])
    return Guarded(counts, returned.join(faults, same(returned), "left_anti"), records.join(faults, same(records)).drop("__id"))
