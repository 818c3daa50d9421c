"""Named aggregates over clean readings. Reports combine them so that each needs only one scan."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, percentile_approx, when

from gaugeline.functions.times import (
    MINUTE,
    Time,
    as_timestamp,
    shift,
    whole_seconds_between,
)
from gaugeline.functions.values import is_alert

# For n values, an approximate percentile has a rank error of at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 20_000


def is_recent(time: Time, lookback: timedelta, as_of: Time = None) -> Column:
    """Check whether ``time`` is at most ``lookback`` before ``as_of``. Later times also match."""
    return as_timestamp(time) >= shift(as_of, -lookback)


def rate_per_second(count: Column, duration: timedelta) -> Column:
    """Return ``count`` per second over ``duration``, rounded half up to one decimal place."""
    return F.round(count / duration.total_seconds(), 1)


def zero_if_constant(value: Column | str, measure: Column) -> Column:
    """Return a variance-like ``measure`` of ``value``, or exactly 0 if all values are equal.

    Merging partial aggregates across tasks would otherwise leave a small floating-point error.
    """
    return when(F.min(value) == F.max(value), 0.0).otherwise(measure)


def percentile_measures(
    value: Column,
    percentiles: Sequence[int],
    alias_template: str,
    accuracy: int = SKETCH_ACCURACY,
) -> list[Column]:
    """Compute approximate percentiles from one sketch, formatting ``alias_template`` with each."""
    sketch = percentile_approx(value, [p / 100 for p in percentiles], accuracy)
    return [
        sketch[index].alias(alias_template.format(p))
        for index, p in enumerate(percentiles)
    ]


def value_measures() -> list[Column]:
    """Return the aggregate expressions for a rollup row."""
    return [
        avg("reading_value").alias("avg_value"),
        F.min("reading_value").alias("min_value"),
        F.max("reading_value").alias("max_value"),
        F.count("*").alias("n_readings"),
        count_if(is_alert()).alias("n_alerts"),
        avg("ingest_lag_ms").alias("avg_ingest_lag_ms"),
    ]


def staleness_measures(as_of: Time = None) -> list[Column]:
    """Return the latest ingestion time and its age in whole seconds at ``as_of``."""
    last_ingested_at = F.max("ingestion_time")
    return [
        last_ingested_at.alias("last_ingested_at"),
        whole_seconds_between(last_ingested_at, as_of).alias("seconds_since_last_row"),
    ]


def latency_measures(
    percentiles: Sequence[int] = (50, 95), accuracy: int = SKETCH_ACCURACY
) -> list[Column]:
    """Return percentiles of event-to-ingestion latency in whole seconds."""
    latency = whole_seconds_between("event_time", "ingestion_time")
    return percentile_measures(latency, percentiles, "e2e_latency_p{}_s", accuracy)


def horizon_measures(
    lookback_minutes: Sequence[int] = (1, 5, 60), as_of: Time = None
) -> list[Column]:
    """Return ingested row counts per lookback window, and the ingestion rate over the shortest."""
    counts = {
        minutes: count_if(is_recent("ingestion_time", minutes * MINUTE, as_of))
        for minutes in lookback_minutes
    }
    min_lookback = min(lookback_minutes)
    rate = rate_per_second(counts[min_lookback], min_lookback * MINUTE)
    return [
        *(count.alias(f"rows_{minutes}m") for minutes, count in counts.items()),
        rate.alias(f"events_per_second_{min_lookback}m"),
    ]
