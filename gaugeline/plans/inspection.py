"""Ad hoc inspection jobs that each run one cleaning step or metric on a data directory."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions import values
from gaugeline.functions.times import MINUTE
from gaugeline.operators import cleaning, metrics, quality
from gaugeline.plans.inputs import AS_OF, deliveries, read_ingestions_since, readings
from gaugeline.sources.files import read_input


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries with event time cast to a timestamp, or null if it is invalid."""
    return cleaning.normalize_types(read_input(spark, data_dir, "raw_readings"))


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that pass the default drop rules, including duplicates."""
    return quality.drop_invalid(deliveries(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion lag of every valid delivery, which also shows retry delays."""
    timestamped_df = cleaning.with_ingestion_time(
        drop_invalid(spark, data_dir), clock="arrived_at"
    )
    return cleaning.with_ingest_lag(
        timestamped_df.select("device_id", "event_time", "ingestion_time")
    )


def exceeds_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings above their sensor type's hard limit, regardless of reported status."""
    return readings(spark, data_dir).filter(values.exceeds_limit())


def trailing(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = 10 * MINUTE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return readings in the trailing event-time window (ten minutes by default)."""
    recent_df = readings(spark, data_dir, since=as_of - lookback)
    return metrics.filter_trailing_window(recent_df, "event_time", lookback, as_of)


def latest(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the latest ``k`` readings by event time. Devices whose clocks run ahead sort first."""
    return metrics.latest(readings(spark, data_dir), "event_time", k, ["device_id"])


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries in the raw table."""
    return metrics.row_count(read_input(spark, data_dir, "raw_readings"))


def count_by(spark: SparkSession, data_dir: str, key: str = "site") -> DataFrame:
    """Count deliveries per ``key`` (site by default), ordered by descending count."""
    return metrics.count_by(
        read_input(spark, data_dir, "raw_readings"), key, "n_deliveries"
    )


def staleness(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the latest ingestion time of a new reading and the time elapsed since then."""
    return metrics.compute_staleness(
        readings(spark, data_dir, through="device_id"), as_of
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p95 latency in whole seconds over the full history."""
    return metrics.compute_latency_percentiles(
        readings(spark, data_dir, through="device_id")
    )


def horizon_counts(
    spark: SparkSession,
    data_dir: str,
    minutes: Sequence[int] = (10, 30, 120),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count readings ingested in each lookback window and compute the rate over the shortest."""
    recent_df = read_ingestions_since(spark, data_dir, as_of - max(minutes) * MINUTE)
    return metrics.count_by_lookback(recent_df, minutes, as_of)
