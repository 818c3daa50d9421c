"""Compute baseline statistics and detect sensors that have shifted from their baseline."""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, stddev_pop

from gaugeline.functions.measures import percentile_measures, zero_if_constant
from gaugeline.functions.times import period_number, period_start
from gaugeline.functions.values import has_finite_value, is_above
from gaugeline.model import DRIFT_CYCLE, WARN_SIGMAS
from gaugeline.operators.rollup import SERIES_KEY
from gaugeline.sources.scratch import materialize


def value_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (1, 50, 95, 99)
) -> DataFrame:
    """Compute exact min/max and approximate percentiles of finite values per site and type."""
    return (
        readings.where(has_finite_value())
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_readings"),
            F.min("reading_value").alias("min_value"),
            *percentile_measures(col("reading_value"), percentiles, "p{:02d}"),
            F.max("reading_value").alias("max_value"),
        )
    )


def clipped_baselines(
    readings: DataFrame, sigmas: float = WARN_SIGMAS, max_iterations: int = 10
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per site and sensor type.

    Each iteration discards values more than ``sigmas`` standard deviations from the mean of the
    retained values. These always form a single interval, so each iteration is one aggregation
    filtered by the previous iteration's bounds.
    """
    keys = list(SERIES_KEY)
    value = col("reading_value")
    values = materialize(readings.where(has_finite_value()).select(*keys, value))
    min_value = col("lowest")
    max_value = col("highest")

    def is_inlier(candidate: Column) -> Column:
        return F.abs(candidate - col("baseline")) <= sigmas * col("sigma")

    has_converged = (min_value == max_value) | (
        is_inlier(min_value) & is_inlier(max_value)
    )
    inliers, results = values, []
    for iteration in range(max_iterations + 1):
        stats = materialize(
            inliers.groupBy(*keys).agg(
                (F.max("n_all") if iteration else count("*")).alias("n_all"),
                least(greatest(avg(value), F.min(value)), F.max(value)).alias(
                    "baseline"
                ),
                zero_if_constant(value, stddev_pop(value)).alias("sigma"),
                count("*").alias("n_kept"),
                lit(iteration).alias("n_rounds"),
                F.min(value).alias("lowest"),
                F.max(value).alias("highest"),
            )
        )
        is_done = has_converged | (iteration == max_iterations)
        results.append(stats.where(is_done).drop("lowest", "highest"))
        unconverged = stats.where(~is_done)
        if unconverged.isEmpty():
            break
        inliers = values.join(unconverged, keys).where(
            value.between(min_value, max_value) & is_inlier(value)
        )
    n_discarded = (col("n_all") - col("n_kept")).alias("n_discarded")
    columns = *keys, "baseline", "sigma", "n_kept", n_discarded, "n_rounds"
    return reduce(DataFrame.unionByName, results).select(*columns)


def level_shifts(
    readings: DataFrame,
    profiles: DataFrame,
    window: timedelta = DRIFT_CYCLE,
    slack: float = 0.5,
    threshold: float = 2.0,
) -> DataFrame:
    """Run two-sided CUSUM on each sensor's window means, in units of its type's amplitude.

    Deviations beyond ``slack`` accumulate until they exceed ``threshold``, which emits an alarm
    and resets the sums. Spikes above the limit are excluded.

    The reset makes the sums sequential, which no window function can express. The readings are
    therefore first aggregated in parallel to one mean per window, and only those means go through
    a Python loop, in order and batch by batch.
    """
    sensor_keys = ["device_id", "sensor_type"]
    scales = profiles.where(col("amplitude") > 0).drop("unit")
    deviation = (avg("reading_value") - F.max("baseline")) / F.max("amplitude")
    windows = (
        readings.where(has_finite_value())
        .join(scales, "sensor_type")
        .where(~is_above(col("upper_limit")))
        .groupBy(*sensor_keys, period_number("event_time", window).alias("number"))
        .agg(deviation.alias("z"))
    )

    def find_alarms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, up, down = None, 0.0, 0.0
        for batch in batches:
            alarms = []
            for *key, period, z in batch.itertuples(index=False, name=None):
                if key != current_key:
                    current_key, up, down = key, 0.0, 0.0
                up = max(0.0, up + z - slack)
                down = max(0.0, down - z - slack)
                if max(up, down) > threshold:
                    alarms.append(
                        (*key, period, "up" if up > down else "down", max(up, down))
                    )
                    up = down = 0.0
            if alarms:
                yield pd.DataFrame(
                    alarms, columns=[*sensor_keys, "number", "direction", "evidence"]
                )

    alarm_schema = "device_id string, sensor_type string, number long, direction string, evidence double"
    window_start = period_start(col("number"), window).alias("window_start")
    return (
        windows.repartition(*sensor_keys)
        .sortWithinPartitions(*sensor_keys, "number")
        .mapInPandas(find_alarms, alarm_schema)
        .select(*sensor_keys, window_start, "direction", "evidence")
    )
