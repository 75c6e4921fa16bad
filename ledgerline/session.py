"""Spark session settings and shared scratch locations.

Scratch space for jobs that write tables (streaming sinks, checkpoints,
stored views) lives under the cluster's shared ``spark.checkpoint.dir`` so
that every executor, and a restarted driver, sees the same files.  A
machine-local temporary folder would not survive executor loss on a cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar fields, adaptive execution for
# runtime join selection, partition coalescing and skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only the change log of each micro-batch instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the SQL settings to an existing session (runtime-settable ones)."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql.streaming.stateStore"):
            continue
        spark.conf.set(key, value)


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have every query's shuffle files removed as soon as it ends.

    Spark otherwise keeps them until the driver happens to collect garbage, so a run of
    many large joins fills the executors' disks with files that nothing reads any more.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and stored tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def new_work_area(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"
