"""Event-time window aggregations and the trends derived from them."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
    when,
)

from gaugeline.functions.measures import value_measures
from gaugeline.functions.times import (
    HOUR,
    MINUTE,
    format_duration,
    period_number,
    period_start,
)
from gaugeline.functions.values import Limits, clamp, has_finite_value, is_anomaly
from gaugeline.model import UPPER_LIMITS

SERIES_KEY = ("site", "sensor_type")
ROLLUP_KEY = ("window_start", *SERIES_KEY)

# A series whose range is below this is treated as constant, so its correlation is undefined.
_CONSTANT_SERIES_TOLERANCE = 1e-9


def _aggregate_by_window(
    df: DataFrame, window: Column, keys: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    aggregated = df.groupBy(window, *keys).agg(*measures)
    bounds = [
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return aggregated.select(*bounds, *aggregated.columns[1:])


def window_rollup(
    readings: DataFrame, size: timedelta = MINUTE, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute value statistics, counts and mean lag per tumbling window and key."""
    return _aggregate_by_window(
        readings, F.window("event_time", format_duration(size)), keys, value_measures()
    )


def downsample_rollup(
    rollup: DataFrame, size: timedelta = HOUR, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Downsample a minute rollup into longer windows, weighting averages by reading count."""

    def weighted_avg(name: str) -> Column:
        return (F.sum(col(name) * col("n_readings")) / F.sum("n_readings")).alias(name)

    highest_then_earliest = struct("max_value", -unix_micros("window_start"))
    measures = [
        weighted_avg("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_alerts").alias("n_alerts"),
        weighted_avg("avg_ingest_lag_ms"),
        count("*").alias("n_minutes"),
        max_by("window_start", highest_then_earliest).alias("peak_minute"),
    ]
    return _aggregate_by_window(
        rollup, F.window("window_start", format_duration(size)), keys, measures
    )


def sliding_anomaly_rate(
    readings: DataFrame,
    size: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    limits: Limits = UPPER_LIMITS,
) -> DataFrame:
    """Compute each site's anomaly rate over windows of ``size`` that start every ``slide``."""
    flagged = readings.select(
        "event_time", "site", is_anomaly(limits).alias("anomalous")
    )
    n_readings = count("*")
    n_anomalies = count_if("anomalous")
    measures = [
        n_readings.alias("n_readings"),
        n_anomalies.alias("n_anomalies"),
        (n_anomalies / n_readings).alias("anomaly_share"),
    ]
    window = F.window("event_time", format_duration(size), format_duration(slide))
    return _aggregate_by_window(flagged, window, ["site"], measures)


def compute_minute_means(readings: DataFrame) -> DataFrame:
    """Compute the ``mean`` of finite values per site, sensor type and epoch ``minute``."""
    return (
        readings.filter(has_finite_value())
        .groupBy(*SERIES_KEY, period_number("event_time", MINUTE).alias("minute"))
        .agg(avg("reading_value").alias("mean"))
    )


def compute_fleet_trend(readings: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Compute per-minute, moving and previous-minute averages per sensor type across all sites."""
    minute_totals = (
        readings.filter(has_finite_value())
        .groupBy("sensor_type", period_number("event_time", MINUTE).alias("minute"))
        .agg(
            count_distinct("site").alias("n_sites"),
            count("*").alias("n_readings"),
            F.sum("reading_value").alias("total"),
        )
    )

    def mean_over(start: int, end: int) -> Column:
        window = (
            Window.partitionBy("sensor_type").orderBy("minute").rangeBetween(start, end)
        )
        return F.sum("total").over(window) / F.sum("n_readings").over(window)

    return minute_totals.select(
        period_start(col("minute"), MINUTE).alias("window_start"),
        "sensor_type",
        "n_sites",
        "n_readings",
        (col("total") / col("n_readings")).alias("avg_value"),
        mean_over(1 - window_minutes, 0).alias("moving_avg"),
        mean_over(-1, -1).alias("previous_avg"),
    )


def correlate_sensor_types(readings: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Compute the Pearson correlation of per-minute means for each pair of sensor types at a site.

    The self-join uses per-minute means, never individual readings. Types with fewer than
    ``min_minutes`` minutes of data, such as misspelt ones, are filtered out before the join.
    """
    means = (
        compute_minute_means(readings)
        .withColumn("n_minutes", count("*").over(Window.partitionBy(*SERIES_KEY)))
        .filter(col("n_minutes") >= min_minutes)
    )

    def build_side(name: str) -> DataFrame:
        sensor_type = col("sensor_type").alias(f"type_{name}")
        return means.select("site", "minute", sensor_type, col("mean").alias(name))

    def varies(name: str) -> Column:
        return F.max(name) - F.min(name) >= _CONSTANT_SERIES_TOLERANCE

    # F.corr fails on a constant series in ANSI mode.
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        build_side("a")
        .join(build_side("b"), ["site", "minute"])
        .filter(col("type_a") < col("type_b"))
        .groupBy("site", "type_a", "type_b")
        .agg(
            count("*").alias("n_minutes"),
            when(varies("a") & varies("b"), clamp(pearson, -1.0, 1.0)).alias(
                "correlation"
            ),
        )
        .filter(col("n_minutes") >= min_minutes)
    )
