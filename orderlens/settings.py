"""Session settings these jobs are designed for on a large cluster.

The library never changes a running session's settings; apply these when building
the session, and size the numbers to the cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    # Re-plan at run time from measured sizes: broadcast small join sides, split
    # skewed partitions (a hot order id), merge small shuffle partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Enough shuffle partitions for the largest stage; adaptive execution merges
    # them down for the small ones.
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Exact streaming de-duplication and per-order state keep one entry per key;
    # RocksDB keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Calendar fields are computed in UTC regardless; this keeps displayed
    # timestamps in UTC as well.
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply ``CLUSTER_SETTINGS`` (and ``overrides``) to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
