"""Batch jobs for per-sensor time series analysis."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import baselines, series
from gaugeline.operators.slices import choose_device_slice_widths
from gaugeline.plans.inputs import deliveries, readings, choose_input_slice_width
from gaugeline.sources.files import read_input


def _load_reading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir, through="reading_value")


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors frozen on one value, a fault that no upper limit catches."""
    slice_width = choose_input_slice_width(spark, data_dir)
    return series.stuck_stretches(
        _load_reading_values(spark, data_dir), slice_width=slice_width
    )


def unit_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods reported in Fahrenheit or hectopascals and count the resulting false breaches."""
    slice_width = choose_input_slice_width(spark, data_dir)
    return series.unit_switches(
        readings(spark, data_dir, through="unit"), slice_width=slice_width
    )


def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers using a rolling z-score over each device's previous 30 values."""
    slice_width = choose_device_slice_widths(deliveries(spark, data_dir))
    return series.rolling_outliers(
        _load_reading_values(spark, data_dir), slice_width=slice_width
    )


def resample_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all devices to a common one-minute grid, interpolating only across short gaps."""
    slice_width = choose_input_slice_width(spark, data_dir)
    return series.resample(
        _load_reading_values(spark, data_dir), slice_width=slice_width
    )


def smoothed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's exponential moving average with a half-life of one minute."""
    slice_width = choose_input_slice_width(spark, data_dir)
    return series.with_exponential_moving_average(
        _load_reading_values(spark, data_dir), slice_width=slice_width
    )


def time_above_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each device spent above its limit per day."""
    profiles_df = read_input(spark, data_dir, "sensor_profiles")
    slice_width = choose_input_slice_width(spark, data_dir)
    return series.time_above_limit(
        _load_reading_values(spark, data_dir), profiles_df, slice_width=slice_width
    )


def level_shift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect calibration loss using a cumulative sum (CUSUM) of small, persistent deviations."""
    profiles_df = read_input(spark, data_dir, "sensor_profiles")
    return baselines.level_shifts(_load_reading_values(spark, data_dir), profiles_df)


def value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate value quantiles per site and sensor type, for choosing limits."""
    return baselines.value_quantiles(_load_reading_values(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline and spread per site and sensor type, excluding outliers."""
    return baselines.clipped_baselines(_load_reading_values(spark, data_dir))
