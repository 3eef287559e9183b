"""Spark session settings and the shared scratch folder.

Jobs run with adaptive query execution on, the session time zone pinned to UTC
(every timestamp in the logs is naive) and ANSI mode as Spark ships it.
Intermediate tables that cut long lineages, streaming checkpoints and
indicator tables written by a demo run go under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small post-shuffle outputs still spread over several tasks; large ones are
    # sized by the advisory partition size as usual.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen session days, best row per message group) grows with the
    # tables; RocksDB keeps it on local disk instead of the executor heap, and changelog
    # checkpoints upload only what changed in each micro-batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "parlastat", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A local session without one gets a fresh temporary folder, registered as
    its checkpoint directory; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="parlastat-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one run's table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df):
    """Writes ``df`` once to the checkpoint folder and returns a DataFrame reading it back.

    Used where several outputs of one job read the same intermediate table:
    it is computed once, later stages do not recompute its lineage, and a lost
    executor does not lose it (the files live in the shared folder).
    """
    checkpoint_root(df.sparkSession)
    # Without the short-lived cache Spark computes the rows twice: once for the
    # eager count, once more to write the checkpoint files.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
