"""Tests for Spark session configuration."""

import pytest

from gaugeline.session import (
    ROWS_PER_STATE_PARTITION,
    sized_for_state,
    configure_session,
)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
OUTPUT_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"


def test_configure_session_preserves_caller_settings(spark):
    session = spark.newSession()
    session.conf.set(OUTPUT_TIMESTAMP_TYPE_KEY, "INT96")
    assert configure_session(session).conf.get(OUTPUT_TIMESTAMP_TYPE_KEY) == "INT96"
    assert (
        configure_session(spark.newSession()).conf.get(OUTPUT_TIMESTAMP_TYPE_KEY)
        == "TIMESTAMP_MICROS"
    )


def test_local_streams_get_one_partition_per_core(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "5000")
    with sized_for_state(session):
        assert (
            int(session.conf.get(SHUFFLE_PARTITIONS_KEY))
            == spark.sparkContext.defaultParallelism
        )
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "5000"


def test_cluster_uses_rocksdb_state_store(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    session = configure_session(spark.newSession())
    assert "RocksDB" in session.conf.get(STATE_STORE_PROVIDER_KEY)
    assert (
        session.conf.get("spark.sql.streaming.checkpointFileManagerClass", None) is None
    )


@pytest.mark.parametrize(
    ("shares_per_core", "is_elastic", "per_core"),
    [
        (1, False, 1),
        (3, False, 3),
        (9000, False, None),
        (0, False, None),
        (1, True, None),
    ],
)
def test_cluster_state_partitions_scale_with_row_count(
    spark, monkeypatch, shares_per_core, is_elastic, per_core
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "5000")
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.dynamicAllocation.enabled", is_elastic)
    with sized_for_state(session, shares_per_core * cores * ROWS_PER_STATE_PARTITION):
        assert int(session.conf.get(SHUFFLE_PARTITIONS_KEY)) == (
            per_core * cores if per_core else 5000
        )
