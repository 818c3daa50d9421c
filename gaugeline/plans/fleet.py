"""Batch jobs that monitor device activity and reporting reliability."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import delivery, fleet, latency, series
from gaugeline.plans.inputs import (
    AS_OF,
    PERIOD_LENGTH,
    PERIOD_START,
    deliveries,
    readings,
    choose_input_slice_width,
)
from gaugeline.sources.files import read_input


def device_staleness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each device as live, silent, never seen, unlisted or moved to another site."""
    devices_df = read_input(spark, data_dir, "fleet_devices")
    return fleet.device_staleness(
        readings(spark, data_dir, through="site"), devices_df, as_of
    )


def device_completeness(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    length: timedelta = PERIOD_LENGTH,
) -> DataFrame:
    """Compute data completeness for each registered device over the period."""
    devices_df = read_input(spark, data_dir, "fleet_devices")
    return fleet.device_completeness(
        deliveries(spark, data_dir), devices_df, start, length
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each device's time series so that backfills can be requested."""
    devices_df = read_input(spark, data_dir, "fleet_devices")
    width = choose_input_slice_width(spark, data_dir)
    return series.reading_gaps(
        readings(spark, data_dir, through="site"), devices_df, slice_width=width
    )


def gaps_left_by_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's gap count and total gap duration before and after backfill."""
    return fleet.gaps_after_backfill(
        readings(spark, data_dir, through="site"),
        read_input(spark, data_dir, "backfill_readings"),
        read_input(spark, data_dir, "fleet_devices"),
    )


def misspelt_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that differ from a registered ID only in case or padding, for producers to fix."""
    devices_df = read_input(spark, data_dir, "fleet_devices")
    return fleet.misspelt_devices(deliveries(spark, data_dir), devices_df)


def clock_skew_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's clock skew relative to the fleet."""
    return latency.compute_clock_skew(readings(spark, data_dir, through="device_id"))


def active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active devices per sensor type over a trailing 15-minute window."""
    return delivery.active_devices(deliveries(spark, data_dir))


def chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume devices (heavy hitters) in the raw table."""
    return delivery.high_volume_devices(deliveries(spark, data_dir))
