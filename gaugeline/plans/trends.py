"""Batch jobs that aggregate readings over time windows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.times import MINUTE
from gaugeline.operators import rollup
from gaugeline.plans.inputs import readings
from gaugeline.sources.tables import Namespace, SnapshotTable


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute statistics by site and sensor type over the full history."""
    return rollup.window_rollup(readings(spark, data_dir))


def device_window_rollup(
    spark: SparkSession,
    data_dir: str,
    window_size: timedelta = 5 * MINUTE,
    keys: Sequence[str] = ("device_id",),
) -> DataFrame:
    """Compute windowed statistics, by default over five minutes for each device."""
    return rollup.window_rollup(readings(spark, data_dir), window_size, keys)


def hourly_rollup(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Store the minute rollup, downsample it to an hourly table, and return the hourly rows."""
    namespace = namespace or Namespace.scratch(spark)

    def store_rollup(period: str, df: DataFrame) -> DataFrame:
        comment = f"Statistics per {period}, site and sensor type"
        table_name = f"rollup_by_{period}"
        return SnapshotTable.store(
            namespace, table_name, df, comment, quality="gold"
        ).read()

    minute_df = store_rollup("minute", window_rollup(spark, data_dir))
    return store_rollup("hour", rollup.downsample_rollup(minute_df))


def fleet_trend_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend per sensor type across all sites, with a five-minute moving average."""
    return rollup.compute_fleet_trend(
        readings(spark, data_dir, through="reading_value")
    )


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between sensor types at each site."""
    return rollup.correlate_sensor_types(
        readings(spark, data_dir, through="reading_value")
    )
