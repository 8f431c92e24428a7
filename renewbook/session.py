"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every report assumes.  Timestamps are zone-less, but the session
# zone is pinned so string rendering and interval arithmetic never shift.
REQUIRED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Large scans joined to a selectively filtered side get a Bloom filter of
    # that side's keys, so order lines of other units are dropped at the scan.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Texts reach Python in batches of a bounded size: both sides hold several copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streams keep a value for every order; RocksDB holds them outside the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_required_conf(spark: SparkSession) -> SparkSession:
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and published bundles of a job live
    below it, so every executor sees them.  The setting is read, never
    invented: a cluster must name shared storage here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written as Parquet below the checkpoint root and read again.

    That cuts the lineage, so lost executors cost no recomputation, and Spark
    knows the size of what it reads.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def standing_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder below the checkpoint root that every run of a job over ``source`` shares."""
    return f"{checkpoint_root(spark)}/{purpose}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
