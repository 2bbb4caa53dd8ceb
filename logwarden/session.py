"""Session settings the engine relies on, and the shared work folder.

Parsed request times are instants, so the session time zone is pinned to UTC;
adaptive query execution re-plans joins and coalesces shuffle partitions at run
time, and its skew-join handling splits the heavy clients this engine looks for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def allow_shuffle_partitions(spark: SparkSession, n: int) -> None:
    """Let shuffles have ``n`` partitions if the session allows fewer.

    Adaptive execution merges those that turn out small, but splits none before an
    aggregation, so too few of them would make a task's hash tables grow with the log.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if n > int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(key, str(n))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Intermediate tables, stream checkpoints and reports made without an explicit
    path go below it, so they survive the loss of any executor. The folder must be
    set by whoever starts the session; a machine-local default would not be
    visible to the other nodes of a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all nodes "
            "(for example with SparkContext.setCheckpointDir) before running jobs "
            "that write intermediate tables"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
