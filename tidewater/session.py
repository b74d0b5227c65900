"""Session helpers: building a local session and finding the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# Keeps streaming state on disk, so it may outgrow an executor's memory.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "tidewater",
    advisory_partition_bytes: str = "128m",
    max_partition_bytes: str = "256m",
) -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC clock, no web UI.

    On a cluster set ``shuffle_partitions`` to a few times the total cores (AQE
    coalesces small ones and splits skewed ones around ``advisory_partition_bytes``)
    and let ``max_partition_bytes`` size scan splits of the Parquet inputs.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder jobs keep their zones, stream checkpoints and lineage cuts in.

    It is the checkpoint folder the cluster names (``spark.checkpoint.dir`` or the
    context's checkpoint folder). When none is named, a folder under the session's
    warehouse folder, which a cluster also shares between executors, becomes the
    context's checkpoint folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tidewater_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the files.

    Later steps then survive lost executors without recomputing the plan, and
    plans that read and rewrite the same table read the materialised copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidewater/{name}-{uuid.uuid4().hex[:12]}"
