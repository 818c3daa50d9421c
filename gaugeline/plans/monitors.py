"""Run the monitoring and alerting streams over a data directory and return their output tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators.anomalies import detect_anomalies
from gaugeline.plans.inputs import AS_OF, CUTOFF, split_by_arrival, readings
from gaugeline.plans.layers import create_empty_raw_table, create_loaded_clean_table
from gaugeline.sources.files import input_source, read_input
from gaugeline.sources.tables import AppendTable, Namespace
from gaugeline.streaming import alerts, monitors
from gaugeline.streaming.layers import TableNames
from gaugeline.streaming.sinks import await_queries


def _create_anomaly_table(namespace: Namespace, data_dir: str) -> AppendTable:
    anomalies_df = detect_anomalies(readings(namespace.spark, data_dir))
    return AppendTable.store(
        namespace, TableNames.anomalies, anomalies_df, "All anomalies", quality="gold"
    )


def quality_metrics_stream(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Count data quality rule failures per site and arrival minute."""
    raw_source = input_source(spark, data_dir, "raw_readings")
    feed = monitors.track_quality(namespace or Namespace.scratch(spark), raw_source)
    return feed.drained().drop(monitors.ARRIVAL_HOUR_COLUMN)


def device_state_stream(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each device's latest reading, stopping and restarting the stream at ``cutoff``."""
    namespace = Namespace.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_readings")
    raw_table = create_empty_raw_table(namespace, raw_df)
    feed = monitors.track_device_state(namespace, raw_table)
    for batch_df in split_by_arrival(raw_df, cutoff):
        raw_table.append(batch_df)
        await_queries(feed.start())
    return feed.table.read()


def site_silence_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps of more than one minute in each site's deliveries."""
    raw_source = input_source(spark, data_dir, "raw_readings")
    return monitors.track_silences(
        Namespace.scratch(spark), raw_source, as_of=as_of
    ).drained()


def latency_percentiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail ingest lag per arrival minute and sensor type."""
    namespace = Namespace.scratch(spark)
    feed = monitors.track_lag_percentiles(
        namespace, create_loaded_clean_table(namespace, data_dir)
    )
    return feed.drained().drop(monitors.ARRIVAL_HOUR_COLUMN, "sketch")


def sliding_anomaly_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's anomaly rate over a five-minute window that slides every minute."""
    namespace = Namespace.scratch(spark)
    return alerts.track_anomaly_rate(
        namespace, create_loaded_clean_table(namespace, data_dir)
    ).drained()


def alarm_transitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alarms after three consecutive anomalies and clear them after three normal readings."""
    namespace = Namespace.scratch(spark)
    return alerts.track_alarms(
        namespace, create_loaded_clean_table(namespace, data_dir)
    ).drained()


def anomaly_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's anomalies and return one row per closed episode."""
    namespace = Namespace.scratch(spark)
    return alerts.track_episodes(
        namespace, _create_anomaly_table(namespace, data_dir)
    ).drained()


def coincident_anomalies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join temperature and vibration anomalies at the same site within 30 seconds of each other."""
    namespace = Namespace.scratch(spark)
    return alerts.track_coincidences(
        namespace, _create_anomaly_table(namespace, data_dir)
    ).drained()
