"""Batch jobs that report on delivery latency and completeness."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.times import MINUTE
from gaugeline.operators import delivery, latency
from gaugeline.operators.cleaning import ON_ARRIVAL, clean_readings
from gaugeline.plans.inputs import PERIOD_LENGTH, PERIOD_START, deliveries, readings
from gaugeline.sources.files import read_input


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that a two-minute watermark would silently drop."""
    return delivery.late_deliveries(deliveries(spark, data_dir))


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late deliveries and lost readings for each candidate watermark delay."""
    return delivery.lateness_sweep(deliveries(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings delivered more than once and any conflicts between the duplicates."""
    return delivery.find_redeliveries(deliveries(spark, data_dir))


def sent_vs_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each producer run's reported sent count against the raw table."""
    runs = read_input(spark, data_dir, "producer_runs")
    return delivery.reconcile_runs(deliveries(spark, data_dir), runs)


def throughput_history(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    length: timedelta = PERIOD_LENGTH,
) -> DataFrame:
    """Compute each site's throughput counters at the end of every minute of the period."""
    site_readings = readings(spark, data_dir, through="site")
    return latency.throughput_history(site_readings, start + MINUTE, start + length)


def latency_target_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether p95 ingestion lag is under five seconds for each site and time window."""
    return latency.latency_target_by_site(readings(spark, data_dir, through="site"))


def latency_by_flush_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion latency by producer flush interval."""
    raw = read_input(spark, data_dir, "raw_readings")
    runs = read_input(spark, data_dir, "producer_runs")
    return latency.latency_by_flush_interval(
        clean_readings(raw, ON_ARRIVAL, ["run_id"]), runs
    )
