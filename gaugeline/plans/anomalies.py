"""Batch jobs for anomaly detection and analysis."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import anomalies, incidents
from gaugeline.plans.inputs import readings, choose_input_slice_width
from gaugeline.sources.files import read_input


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies over the full history, including late data that a stream would drop."""
    return anomalies.detect_anomalies(readings(spark, data_dir))


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its reported status and the status derived from its value."""
    profiles = read_input(spark, data_dir, "sensor_profiles")
    return anomalies.classify_status(readings(spark, data_dir), profiles).select(
        "device_id",
        "event_time",
        "sensor_type",
        "reading_value",
        "status",
        "derived_status",
    )


def status_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and derived status per site to identify missed or false alerts."""
    profiles = read_input(spark, data_dir, "sensor_profiles")
    return anomalies.status_agreement(readings(spark, data_dir), profiles)


def anomalies_with_site_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies using the site limit in effect at each reading's event time."""
    return anomalies.anomalies_under_site_limits(
        readings(spark, data_dir),
        read_input(spark, data_dir, "limit_changes"),
        read_input(spark, data_dir, "sensor_profiles"),
    )


def limit_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breaches that each site-specific limit added or suppressed, to help tune it."""
    return anomalies.limit_change_impact(
        readings(spark, data_dir),
        read_input(spark, data_dir, "limit_changes"),
        read_input(spark, data_dir, "sensor_profiles"),
    )


def anomaly_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a site's anomaly rate spikes."""
    return anomalies.anomaly_bursts(readings(spark, data_dir))


def top_anomalous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top three devices by anomaly count, to prioritize maintenance."""
    return anomalies.top_anomalous_devices(readings(spark, data_dir))


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the five minutes of device readings before each anomaly, with its recovery time."""
    width = choose_input_slice_width(spark, data_dir)
    return anomalies.anomaly_context(readings(spark, data_dir), slice_width=width)


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices whose anomalies repeatedly co-occur and may share a root cause."""
    return incidents.incident_groups(detect_anomalies(spark, data_dir))
