"""Session settings and shared working folders.

Jobs that write intermediate or output files put them under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by every executor and survives the loss of one, unlike a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a batch job on this library expects; callers that build their own session apply them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target shuffle partition size; adaptive execution merges small partitions up to it and
    # splits skewed join partitions larger than a few times it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Streaming state (de-duplication keys, open windows) lives in RocksDB on local disk with
    # checkpointed snapshots, instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(app_name: str = "rowsmith", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def limit_batches(spark: SparkSession, size: str = "2m") -> None:
    """Send rows to Python functions in batches of about ``size``, unless the session has a limit of its own.

    A Python worker holds several copies of a batch, and keeps that memory for later tasks. Spark's own
    limit is 10,000 rows or 64 MB, which is much for whole texts.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, size)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return value.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/rowsmith/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at the shared folder when the context has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rowsmith/checkpoints")
