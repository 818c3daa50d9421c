"""Predict the risk that a device is about to have a sustained breach of its upper limit.

A model is a small table of logistic regression weights, one row per ``feature``.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    try_divide,
)

from gaugeline.functions.times import (
    MINUTE,
    Time,
    as_timestamp,
    period_number,
    period_start,
)
from gaugeline.functions.values import clamp, has_finite_value, is_above
from gaugeline.sources.literals import create_literal_df

_log = logging.getLogger(__name__)

FEATURES = ("level_now", "level_lately", "rise", "high_share")
_INTERCEPT = "intercept"

# Fallback for when the history has no breaches to train on: the risk crosses 0.5 at the limit.
_UNTRAINED_WEIGHTS = {_INTERCEPT: -8.0, **dict.fromkeys(FEATURES, 4.0)}


def build_breach_examples(
    readings: DataFrame, profiles: DataFrame, horizon: int = 5
) -> DataFrame:
    """Build features and a label for each device and minute with no reading above the limit.

    ``breached`` is true if most readings in the next ``horizon`` minutes exceed the limit, and
    ``known_at`` is when that label becomes available. Features use no data after the example's own
    minute. Values are normalized to 0 at the baseline and 1 at the limit, so all sensor types share
    one model.
    """
    exceeds_limit = is_above(col("upper_limit"))
    level = try_divide(
        col("reading_value") - col("baseline"), col("upper_limit") - col("baseline")
    )
    minute_stats = (
        readings.filter(has_finite_value())
        .join(profiles.select("sensor_type", "baseline", "upper_limit"), "sensor_type")
        .groupBy("device_id", period_number("event_time", MINUTE).alias("minute"))
        .agg(
            count("*").alias("n"),
            count_if(exceeds_limit).alias("n_high"),
            F.sum(coalesce(clamp(level, -1.0, 1.0), lit(0.0))).alias("levels"),
        )
    )

    def rolling_mean(sum_col: str, start: int, end: int) -> Column:
        window = (
            Window.partitionBy("device_id").orderBy("minute").rangeBetween(start, end)
        )
        return F.sum(sum_col).over(window) / F.sum("n").over(window)

    recent = rolling_mean("levels", 1 - horizon, 0)
    previous = rolling_mean("levels", 1 - 2 * horizon, -horizon)
    return (
        minute_stats.select(
            "device_id",
            period_start(col("minute"), MINUTE).alias("window_start"),
            (col("levels") / col("n")).alias("level_now"),
            recent.alias("level_lately"),
            greatest(recent - previous, lit(0.0)).alias("rise"),
            rolling_mean("n_high", 1 - horizon, 0).alias("high_share"),
            (rolling_mean("n_high", 1, horizon) > 0.5).alias("breached"),
            period_start(col("minute") + 1 + horizon, MINUTE).alias("known_at"),
            "n_high",
        )
        .filter(col("n_high") == 0)
        .drop("n_high")
    )


def train_breach_model(
    examples: DataFrame, until: Time, regularization: float = 1e-3
) -> DataFrame:
    """Fit the weights on the examples whose label was known by ``until``.

    Breaches are rare, so coefficients are constrained to be non-negative: a few noisy examples
    cannot make a higher level predict a lower risk. If either class is missing, training is skipped
    and default weights are returned, flagged by ``is_fallback``.
    """
    train_df = examples.filter(
        isnotnull("breached") & (col("known_at") <= as_timestamp(until))
    ).select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("breached").cast("double").alias("label"),
    )
    is_fallback = not train_df.agg(F.min("label") < F.max("label")).first()[0]
    if is_fallback:
        _log.warning(
            "the cases lack breaches or calm spells; using hand-set breach weights"
        )
        weights = _UNTRAINED_WEIGHTS
    else:
        model = LogisticRegression(
            regParam=regularization,
            tol=1e-4,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, len(FEATURES), [0.0] * len(FEATURES)
            ),
        ).fit(train_df)
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(FEATURES, model.coefficients)),
        }
    rows = [
        (feature, float(weight), is_fallback) for feature, weight in weights.items()
    ]
    schema = "feature string, weight double, is_fallback boolean"
    return create_literal_df(examples.sparkSession, rows, schema)


def score_breach_risk(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted breach probability between 0 and 1."""
    weights = dict(model.select("feature", "weight").collect())
    margin = sum(weights[name] * col(name) for name in FEATURES) + weights[_INTERCEPT]
    return examples.withColumn("risk", 1 / (1 + exp(-margin)))
