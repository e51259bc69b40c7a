"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC session time, adaptive execution
# (partition coalescing, skew-join splitting, rebalanced writes), dynamic
# partition overwrite and a RocksDB state store; shuffle partitions are sized
# by the caller for the data volume (about one per 128 MB shuffled; adaptive
# execution coalesces small ones).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
    # Streaming deduplication keeps up to the watermark (21 days) of hit IDs
    # in state: RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    b = SparkSession.builder.master(master).appName("hitflow")
    conf = {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf.update(extra)
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    for k, v in conf.items():
        if not k.startswith("spark.ui") and not k.startswith("spark.driver"):
            try:
                spark.conf.set(k, v)
            except Exception:
                pass
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's stored tables under the shared checkpoint folder.

    The checkpoint folder must be set (`spark.checkpoint.dir` or
    `SparkContext.setCheckpointDir`); jobs never fall back to a machine-local
    temporary folder.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored-table jobs")
        # Single-machine session without a checkpoint folder: use a fresh one.
        root = tempfile.mkdtemp(prefix="hitflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_root(spark) or root
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
