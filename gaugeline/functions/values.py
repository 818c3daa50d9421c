"""Row-level predicates and conversions for sensor readings."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

from gaugeline.model import ALERT, UNIT_CONVERSIONS, OK, UPPER_LIMITS, WARN, WARN_SIGMAS

Limits = Mapping[str, float]


def has_finite_value() -> Column:
    """Check whether the value is finite. This excludes NaN, which Spark orders above infinity."""
    return F.abs("reading_value") < float("inf")


def is_alert() -> Column:
    """Check whether the producer-reported status is exactly ``ALERT``. Never null."""
    return col("status").eqNullSafe(ALERT)


def is_above(limit: Column) -> Column:
    """Check whether the value is strictly above ``limit``. NaN counts as above; nulls give false."""
    return coalesce(col("reading_value") > limit, lit(False))


def limit_map(limits: Limits) -> Column:
    """Convert ``limits`` to a map column."""
    entries = [
        lit(item)
        for sensor_type, limit in limits.items()
        for item in (sensor_type, float(limit))
    ]
    return create_map(*entries).cast("map<string,double>")


def limit_for_sensor_type(limits: Limits = UPPER_LIMITS) -> Column:
    """Return the upper limit for the reading's sensor type, or null if none is defined."""
    return try_element_at(limit_map(limits), col("sensor_type"))


def exceeds_limit(limits: Limits = UPPER_LIMITS) -> Column:
    """Check whether the value is strictly above the limit for its sensor type. Never null."""
    return is_above(limit_for_sensor_type(limits))


def is_anomaly(limits: Limits = UPPER_LIMITS) -> Column:
    """Check whether the reading is an alert or exceeds its limit. Never null."""
    return is_alert() | exceeds_limit(limits)


def status_from_profile(sigmas: float = WARN_SIGMAS) -> Column:
    """Derive the status of a reading joined to its profile, or null if it has no profile."""
    deviation = F.abs(col("reading_value") - col("baseline"))
    return (
        when(is_above(col("upper_limit")), ALERT)
        .when(deviation > sigmas * col("noise_sigma"), WARN)
        .when(col("baseline").isNotNull(), OK)
    )


def _is_reported_in(sensor_type: str, unit: str) -> Column:
    return (col("sensor_type") == sensor_type) & (col("unit") == unit)


def needs_unit_conversion() -> Column:
    """Check whether the value needs a unit conversion before comparison with its limit."""
    return reduce(
        or_,
        (_is_reported_in(sensor_type, unit) for sensor_type, unit in UNIT_CONVERSIONS),
    )


def to_standard_unit() -> Column:
    """Convert the value to the unit of its sensor type's limit. Unknown units pass through."""
    value = col("reading_value")
    conversions = [
        when(_is_reported_in(sensor_type, unit), (value - offset) / factor)
        for (sensor_type, unit), (factor, offset) in UNIT_CONVERSIONS.items()
    ]
    return coalesce(*conversions, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
