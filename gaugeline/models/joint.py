"""Multivariate outlier detection across the sensor types of each site.

A site's model is the mean and covariance of its per-minute means. A minute can be an outlier even
when every individual value is within its limit, for example when two normally correlated sensor
types diverge.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    greatest,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    when,
)

from gaugeline.functions.times import MINUTE, floor_time
from gaugeline.functions.values import (
    Limits,
    has_finite_value,
    to_standard_unit,
    is_anomaly,
)
from gaugeline.model import UPPER_LIMITS

SENSOR_TYPES = tuple(UPPER_LIMITS)

# With four normally distributed sensor types, 0.1% of minutes exceed this Mahalanobis distance.
OUTLIER_DISTANCE = 4.3

# Ridge regularisation: inflate each variance by this fraction to keep the covariance invertible.
_RIDGE = 0.01
_MIN_VARIANCE = 1e-6


def site_minute_means(readings: DataFrame, limits: Limits = UPPER_LIMITS) -> DataFrame:
    """Average normal readings per site and minute, in standard units, with one column per type."""
    converted = readings.withColumn("reading_value", to_standard_unit())
    flagged = converted.filter(
        has_finite_value() & col("sensor_type").isin(*limits)
    ).withColumn("normal_value", when(~is_anomaly(limits), col("reading_value")))
    return flagged.groupBy(
        "site", floor_time("event_time", MINUTE).alias("window_start")
    ).agg(
        *(
            avg(when(col("sensor_type") == sensor_type, col("normal_value"))).alias(
                sensor_type
            )
            for sensor_type in limits
        ),
        count_if(isnull("normal_value")).alias("n_anomalies"),
    )


def fit_joint_behaviour(
    minute_means: DataFrame, types: Sequence[str] = SENSOR_TYPES, min_minutes: int = 20
) -> DataFrame:
    """Compute each site's per-type ``means`` and the lower triangle of their ``covariance``.

    The entry for a type, or a pair of types, observed in fewer than ``min_minutes`` minutes is null.
    """

    def null_if_sparse(statistic: Column, a: str, b: str) -> Column:
        return when(count(col(a) + col(b)) >= min_minutes, statistic)

    covariance_rows = [
        array(*(null_if_sparse(covar_samp(a, b), a, b) for b in types[: index + 1]))
        for index, a in enumerate(types)
    ]
    return minute_means.groupBy("site").agg(
        array(*(null_if_sparse(avg(name), name, name) for name in types)).alias(
            "means"
        ),
        array(*covariance_rows).alias("covariance"),
    )


def score_joint_behaviour(
    minute_means: DataFrame,
    model: DataFrame,
    types: Sequence[str] = SENSOR_TYPES,
    outlier_distance: float = OUTLIER_DISTANCE,
) -> DataFrame:
    """Add each minute's Mahalanobis distance from its site's model as ``score``.

    Types missing from the minute or the model are excluded from the distance, and ``n_types``
    counts the rest. ``main_type`` is the type with the largest absolute z-score.
    ``odd_within_limits`` flags outlier minutes that contain no anomaly and would otherwise go
    undetected. A minute with no comparable types, such as at a site without a model, is kept with
    a null score and is not an outlier.
    """
    indices = range(len(types))
    residuals = {f"gap_{i}": col(types[i]) - col("means")[i] for i in indices}
    df = minute_means.join(model, "site", "left").withColumns(residuals)

    def covariance(i: int, j: int) -> Column:
        entry = when(
            isnotnull(f"gap_{i}") & isnotnull(f"gap_{j}"), col("covariance")[i][j]
        )
        entry = coalesce(entry, lit(0.0))
        return entry * (1 + _RIDGE) + _MIN_VARIANCE if i == j else entry

    def factor(i: int, j: int) -> Column:
        return col(f"factor_{i}_{j}")

    # Cholesky factorisation and forward substitution, with one column per entry.
    for i in indices:
        for j in range(i + 1):
            remainder = covariance(i, j) - sum(
                factor(i, k) * factor(j, k) for k in range(j)
            )
            min_pivot = _RIDGE / (1 + _RIDGE) * covariance(i, i)
            entry = (
                sqrt(greatest(remainder, min_pivot))
                if i == j
                else remainder / factor(j, j)
            )
            df = df.withColumn(f"factor_{i}_{j}", entry)
        explained = sum(factor(i, k) * col(f"surprise_{k}") for k in range(i))
        whitened_residual = (coalesce(f"gap_{i}", lit(0.0)) - explained) / factor(i, i)
        df = df.withColumn(f"surprise_{i}", whitened_residual)

    n_types = sum(isnotnull(name).cast("int") for name in residuals)
    score = when(n_types > 0, sqrt(sum(F.pow(f"surprise_{i}", 2) for i in indices)))
    is_outlier = coalesce(score > outlier_distance, lit(False))
    squared_z_scores = [
        struct(
            (F.pow(f"gap_{i}", 2) / covariance(i, i)).alias("z"),
            lit(name).alias("type"),
        )
        for i, name in enumerate(types)
    ]
    return df.select(
        *minute_means.columns,
        n_types.alias("n_types"),
        score.alias("score"),
        is_outlier.alias("is_odd"),
        (is_outlier & (col("n_anomalies") == 0)).alias("odd_within_limits"),
        when(n_types > 0, array_max(array(*squared_z_scores))["type"]).alias(
            "main_type"
        ),
    )
