"""Shared-storage locations for a Spark session.

Jobs that write or cut lineage put their data under the folder the cluster
names in ``spark.checkpoint.dir``; a shared file system there survives the
loss of any executor.  Nothing here falls back to a machine-local folder.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a shared folder; "
            "set it on the cluster or pass an explicit target"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, parent: str | None = None) -> str:
    """A folder no earlier run used, for one run of ``job``, under ``parent`` or else the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    parent = parent.rstrip("/") if parent else f"{shared_dir(spark)}/candleworks"
    return f"{parent}/{job}-{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder when it is unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/candleworks/rdd-checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one expensive intermediate (daily bars of all candles, the
    merge of a fact with its updates) feeds several consumers: they then read
    the checkpoint instead of recomputing the scan and shuffles, and a lost
    executor never forces a recomputation from the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cluster_settings(executors: int, cores_per_executor: int, input_bytes: int) -> dict[str, str]:
    """Spark settings for running the jobs over ``input_bytes`` of candles on a cluster.

    Shuffle partitions are sized for about 256 MB each, with adaptive
    execution coalescing small ones and splitting skewed ones (a symbol or a
    file may hold a third of all rows); scans read 256 MB splits; broadcast
    joins stay at Spark's checked size threshold, so a dimension is only
    broadcast when its measured size allows it.
    """
    target = 256 * 1024 * 1024
    partitions = max(executors * cores_per_executor * 2, input_bytes // target)
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
