"""Per-device sinusoidal drift model: ``baseline + a * sin + b * cos`` of the phase, plus noise."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    expr,
    greatest,
    hypot,
    lit,
    pmod,
    sin,
    sqrt,
    try_divide,
)

from gaugeline.functions.measures import zero_if_constant
from gaugeline.functions.times import epoch_micros, floor_div, to_micros
from gaugeline.functions.values import has_finite_value, is_alert
from gaugeline.model import DRIFT_CYCLE, WARN_SIGMAS

# The cycle is split into _SECTORS equal phase bins. A fit needs readings in at least _MIN_SECTORS.
_SECTORS = 10
_MIN_SECTORS = 4


def _phase_features(cycle: timedelta) -> dict[str, Column]:
    offset = pmod(epoch_micros("event_time"), lit(to_micros(cycle)))
    angle = offset * (2 * math.pi / to_micros(cycle))
    sector = floor_div(offset * _SECTORS, to_micros(cycle)).cast("int")
    return {"sin": sin(angle), "cos": cos(angle), "sector": sector}


def fit_drift(
    readings: DataFrame, cycle: timedelta = DRIFT_CYCLE, min_readings: int = 20
) -> DataFrame:
    """Fit the drift model for each device by least squares, excluding alerts.

    The fit needs only means and covariances. These are partially aggregated before the shuffle, so
    no task has to hold all of a device's readings.
    """
    terms = {"s": "sin", "c": "cos", "y": "reading_value"}
    pairs = ("ss", "cc", "sc", "sy", "cy", "yy")

    def covariance(pair: str) -> Column:
        first, second = (terms[term] for term in pair)
        return zero_if_constant(second, covar_pop(first, second)).alias(pair)

    moments = (
        readings.filter(has_finite_value() & ~is_alert())
        .withColumns(_phase_features(cycle))
        .groupBy("device_id")
        .agg(
            count("*").alias("n_readings"),
            bit_count(bit_or(expr("shiftleft(1, sector)"))).alias("n_sectors"),
            *(avg(column).alias(term) for term, column in terms.items()),
            *map(covariance, pairs),
        )
        .filter(
            (col("n_readings") >= min_readings) & (col("n_sectors") >= _MIN_SECTORS)
        )
    )

    ss, cc, sc, sy, cy, yy = map(col, pairs)
    determinant = ss * cc - sc * sc
    a = try_divide(sy * cc - cy * sc, determinant)
    b = try_divide(cy * ss - sy * sc, determinant)
    return moments.select(
        "device_id",
        "n_readings",
        (col("y") - a * col("s") - b * col("c")).alias("baseline"),
        hypot(a, b).alias("amplitude"),
        sqrt(greatest(yy - a * sy - b * cy, lit(0.0))).alias("noise_sigma"),
        a.alias("sin_weight"),
        b.alias("cos_weight"),
    )


def drift_outliers(
    readings: DataFrame,
    fits: DataFrame,
    cycle: timedelta = DRIFT_CYCLE,
    sigmas: float = WARN_SIGMAS,
) -> DataFrame:
    """Return readings whose drift model residual exceeds ``sigmas`` noise standard deviations."""
    phase = _phase_features(cycle)
    expected = (
        col("baseline")
        + col("sin_weight") * phase["sin"]
        + col("cos_weight") * phase["cos"]
    )
    return (
        readings.filter(has_finite_value())
        .join(fits, "device_id")
        .select(
            "device_id",
            "event_time",
            "reading_value",
            expected.alias("expected_value"),
            try_divide(col("reading_value") - expected, "noise_sigma").alias("score"),
        )
        .filter(F.abs("score") > sigmas)
    )
