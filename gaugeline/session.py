"""Spark session creation and recommended configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

# Measured in input rows. The state store holds only the latest keys and one row per window and series.
ROWS_PER_STATE_PARTITION = 4_000_000

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Unless this is lowered, partition discovery launches one task per table directory.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

_COMMON_CONF = {
    # The default INT96 encoding has no min/max statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrow batches of long strings would otherwise reach tens of megabytes, with two copies off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Merge a high-volume device's session windows before they are shuffled to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_CLUSTER_CONF = {
    # Streaming state grows with the event rate, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Until its next snapshot, a partition buffers all writes in native memory, including evicted
    # keys, and a restart replays them. Small buffers and frequent snapshots limit both costs.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "2",
    # Tracking the row count for progress metrics adds a lookup to every write and delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCAL_CONF = {
    # Opening a local file is cheap, so even a small input is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "1m",
    # On a local disk, the default checkpoint manager spawns several processes per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's default configuration without overriding the caller's settings."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        defaults = (
            _COMMON_CONF
            | _LOCAL_CONF
            | {_SHUFFLE_PARTITIONS_KEY: cores, _LISTING_PARALLELISM_KEY: cores}
        )
    else:
        parallelism_conf = {
            _SHUFFLE_PARTITIONS_KEY: max(200, 4 * cores),
            _LISTING_PARALLELISM_KEY: 200,
        }
        defaults = _COMMON_CONF | _CLUSTER_CONF | parallelism_conf
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def sized_for_state(
    spark: SparkSession, load_size: int | None = None
) -> Iterator[None]:
    """Limit the number of state partitions for streams started in this context.

    Adaptive query execution coalesces excess partitions in a batch job, but a stream must commit
    every state partition in each micro-batch. Local mode uses one partition per core, and a cluster
    uses enough per core for ``load_size`` rows. On a cluster without ``load_size`` or with dynamic
    allocation, the session's shuffle partition count is unchanged. That count is never exceeded.
    """
    configured_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    cores = spark.sparkContext.defaultParallelism
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if is_local(spark):
        target_partitions = cores
    elif load_size and not uses_dynamic_allocation:
        target_partitions = cores * ceil(load_size / (cores * ROWS_PER_STATE_PARTITION))
    else:
        target_partitions = configured_partitions
    if configured_partitions <= target_partitions:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, target_partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, configured_partitions)


@contextmanager
def finely_split(spark: SparkSession) -> Iterator[None]:
    """Request four scan partitions per core in this context, unless a minimum is already set.

    When a filter skips entire files, one partition per core concentrates the work on a few cores.
    """
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_KEY, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_KEY)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the ``spark-submit`` setting."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording a Python call site for every expression slows down query plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("gaugeline").config(
        map={**defaults, **(settings or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )
