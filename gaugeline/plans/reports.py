"""Jobs that build the standard reports and the dashboard directly from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.dashboard import Dashboard
from gaugeline.functions.times import HOUR, MINUTE
from gaugeline.history import History
from gaugeline.operators import reports
from gaugeline.operators.anomalies import detect_anomalies
from gaugeline.operators.rollup import window_rollup
from gaugeline.plans.inputs import AS_OF, read_ingestions_since, readings
from gaugeline.sources.tables import Namespace


def freshness(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Report freshness and latency for clean readings ingested in the last five minutes."""
    return reports.freshness(
        read_ingestions_since(spark, data_dir, as_of - 5 * MINUTE), 5, as_of
    )


def freshness_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the reading count for the last five minutes, with all-time staleness and latency."""
    return reports.freshness_overview(
        readings(spark, data_dir, through="device_id"), as_of=as_of
    )


def throughput(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count readings ingested in the last 1, 5 and 60 minutes, and compute the current rate."""
    return reports.throughput(
        read_ingestions_since(spark, data_dir, as_of - HOUR), as_of
    )


def recent_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, minutes: int = 15
) -> DataFrame:
    """Return the latest 50 rows of per-minute statistics by site and sensor type."""
    rollup_df = window_rollup(readings(spark, data_dir, since=as_of - minutes * MINUTE))
    return reports.recent_trends(rollup_df, minutes, as_of=as_of)


def trend_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, minutes: int = 30
) -> DataFrame:
    """Return recent per-minute means by site and sensor type, for a line chart."""
    rollup_df = window_rollup(readings(spark, data_dir, since=as_of - minutes * MINUTE))
    return reports.trend_series(rollup_df, minutes, as_of)


def recent_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, minutes: int = 10
) -> DataFrame:
    """Return the latest 50 anomalies with their ingest lag."""
    anomalies_df = detect_anomalies(
        readings(spark, data_dir, since=as_of - minutes * MINUTE)
    )
    return reports.recent_anomalies(anomalies_df, minutes, as_of=as_of)


def anomaly_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, minutes: int = 30
) -> DataFrame:
    """Return the latest 100 anomalies, for a dashboard table."""
    anomalies_df = detect_anomalies(
        readings(spark, data_dir, since=as_of - minutes * MINUTE)
    )
    return reports.anomaly_feed(anomalies_df, minutes, as_of=as_of)


def anomalies_by_sensor(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, minutes: int = 30
) -> DataFrame:
    """Count recent anomalies per sensor type, for a bar chart."""
    anomalies_df = detect_anomalies(
        readings(spark, data_dir, since=as_of - minutes * MINUTE)
    )
    return reports.anomalies_by_sensor(anomalies_df, minutes, as_of)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Store the three layers, refresh the dashboard from them and return its four counters."""
    namespace = Namespace.scratch(spark)
    clean_df = readings(spark, data_dir)
    history = History(namespace, like=clean_df)
    dashboard = Dashboard(namespace)
    history.load(clean_df)
    dashboard.refresh(history.snapshot(), as_of)
    return dashboard.counters()
