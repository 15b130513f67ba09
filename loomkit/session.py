"""Session settings these jobs are written for.

The jobs rely on adaptive execution (coalescing small shuffle partitions,
splitting skewed join partitions, switching joins to broadcast once a side's
real size is known) and, for streams, on the RocksDB state store. On a
cluster, pass these when the session is built; sizes are starting points for
large inputs and can be tuned per workload.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_settings(shuffle_partitions: int = 2000, partition_bytes: str = "256m") -> dict[str, str]:
    """Recommended settings for large inputs."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def build_session(app_name: str = "loomkit", **overrides: str) -> SparkSession:
    """A session with :func:`cluster_settings`, overridable per key
    (use ``__`` for dots in keyword names)."""
    builder = SparkSession.builder.appName(app_name)
    settings = cluster_settings()
    settings.update({k.replace("__", "."): v for k, v in overrides.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
