"""Spark session settings tuned for the jobs. None of them affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a large game, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let tables that are partitioned by capture be joined on planet or vein without a shuffle.
    REQUIRE_ALL_CLUSTER_KEYS_CONF: "false",
    # Recording the Python call site of every column expression triples plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One snapshot plan fills the default codegen cache, so every micro-batch would recompile it.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Streaming state never expires, so keep it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

LOCAL_SETTINGS = {
    # Messages compress about 80x, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Each output file has a fixed overhead, so spread even small writes across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Listing local folders on the driver is faster than launching a job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.ui.showConsoleProgress": "false",
}


@contextmanager
def setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Override a Spark setting inside a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def build_session(
    app_name: str = "beltline",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the configured cluster, or locally with ``local_cores`` cores."""
    builder = SparkSession.builder.appName(app_name).config(map=CLUSTER_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=LOCAL_SETTINGS)
            .config("spark.sql.shuffle.partitions", local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
