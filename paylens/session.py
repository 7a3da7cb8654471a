"""Session-level helpers: the shared scratch folder.

Jobs that materialise intermediate tables (to cut lineage, or to write and read
back an output) put them under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. Only a local session with no such setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    When neither is set and the master is local, a new temporary folder is
    created and registered; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="paylens-checkpoint-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/paylens/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    For a table that several later steps read: it is computed once, Spark knows its size,
    and a lost executor costs only the tasks it was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Settings for running the library on a large cluster (tens of terabytes).
# They are suggestions for the session builder or spark-submit; the library
# never changes a running session's settings on its own.
CLUSTER_SETTINGS = {
    # Adaptive execution: join strategy at run time, coalescing of small
    # shuffle partitions and splitting of skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Many initial shuffle partitions; adaptive execution merges them down.
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "512m",
    # Parquet timestamps as INT64 micros keep min/max statistics for pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state on local disk of each executor, checkpointed remotely.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
