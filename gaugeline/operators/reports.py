"""Standard reports over the clean, rollup and anomaly tables.

Lookback windows are relative to ``as_of``, which defaults to the current time. They have an
inclusive lower bound and no upper bound, so rows from clocks that run ahead are included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, struct

from gaugeline.functions.measures import is_recent, latency_measures, staleness_measures
from gaugeline.functions.times import (
    HOUR,
    MINUTE,
    Time,
    floor_time,
    as_timestamp,
    whole_seconds_between,
)
from gaugeline.operators.metrics import (
    count_by,
    count_by_lookback,
    latest,
    filter_trailing_window,
)
from gaugeline.operators.ranks import exact_percentiles
from gaugeline.operators.rollup import ROLLUP_KEY, SERIES_KEY

_TREND_COLUMNS = (*ROLLUP_KEY, "avg_value", "n_readings", "n_alerts")
_FEED_COLUMNS = (
    "event_time",
    "device_id",
    "site",
    "sensor_type",
    "reading_value",
    "unit",
    "status",
)


def freshness(clean: DataFrame, minutes: int = 5, as_of: Time = None) -> DataFrame:
    """Return the count, staleness and latency of readings ingested in the last ``minutes``.

    If there are none, the count is 0 and the measures are null.
    """
    last_ingested, age = staleness_measures(as_of)
    return filter_trailing_window(clean, "ingestion_time", minutes * MINUTE, as_of).agg(
        F.count("*").alias("rows_total"),
        last_ingested,
        as_timestamp(as_of).alias("clock_now"),
        age,
        *latency_measures(),
    )


def freshness_overview(
    clean: DataFrame, minutes: int = 5, as_of: Time = None
) -> DataFrame:
    """Return the row count for the last ``minutes``, with staleness and latency over all history.

    Unlike in :func:`freshness`, staleness keeps increasing while no data arrives.
    """
    n_recent = count_if(is_recent("ingestion_time", minutes * MINUTE, as_of))
    return clean.agg(
        n_recent.alias("rows_total"), *staleness_measures(as_of), *latency_measures()
    )


def latency_counts(clean: DataFrame) -> DataFrame:
    """Return the count and latest ingestion time per event hour and latency in whole seconds."""
    hour = floor_time("event_time", HOUR).alias("window_start")
    latency = whole_seconds_between("event_time", "ingestion_time").alias("latency_s")
    return clean.groupBy(hour, latency).agg(
        F.count("*").alias("n_readings"),
        F.max("ingestion_time").alias("ingestion_time"),
    )


def overview_from_counts(
    recent: DataFrame, latencies: DataFrame, minutes: int = 5, as_of: Time = None
) -> DataFrame:
    """Derive :func:`freshness_overview` from ``recent`` readings and all :func:`latency_counts`."""
    percents = {"e2e_latency_p50_s": 50, "e2e_latency_p95_s": 95}
    stats = exact_percentiles(
        latencies, [], "latency_s", percents, 100_000, repeats="n_readings"
    )
    count = filter_trailing_window(
        recent, "ingestion_time", minutes * MINUTE, as_of
    ).agg(F.count("*"))
    staleness = latencies.agg(struct(*staleness_measures(as_of)))
    subqueries = {"rows_total": count.scalar(), "age": staleness.scalar()}
    return stats.withColumns(subqueries).select("rows_total", "age.*", *percents)


def throughput(clean: DataFrame, as_of: Time = None) -> DataFrame:
    """Count readings ingested in the last 1, 5 and 60 minutes, with the current rate per second."""
    return count_by_lookback(clean, (1, 5, 60), as_of)


def trend_series(rollup: DataFrame, minutes: int = 30, as_of: Time = None) -> DataFrame:
    """Return all rollup rows whose window started in the last ``minutes``, for a line chart."""
    return filter_trailing_window(
        rollup, "window_start", minutes * MINUTE, as_of
    ).select(*_TREND_COLUMNS)


def recent_trends(
    rollup: DataFrame, minutes: int = 15, k: int = 50, as_of: Time = None
) -> DataFrame:
    """Return the latest ``k`` rollup rows from the last ``minutes``, rounded for display."""
    recent = filter_trailing_window(rollup, "window_start", minutes * MINUTE, as_of)
    decimals = {"avg_value": 2, "avg_ingest_lag_ms": 1}
    rounded = recent.select(*_TREND_COLUMNS, "avg_ingest_lag_ms").withColumns(
        {name: F.round(name, scale) for name, scale in decimals.items()}
    )
    return latest(rounded, "window_start", k, SERIES_KEY)


def recent_anomalies(
    anomalies: DataFrame, minutes: int = 10, k: int = 50, as_of: Time = None
) -> DataFrame:
    """Return the latest ``k`` anomalies from the last ``minutes``, with their ingestion lag."""
    recent = filter_trailing_window(anomalies, "event_time", minutes * MINUTE, as_of)
    rounded = recent.select(
        *_FEED_COLUMNS, F.round("ingest_lag_ms", 1).alias("ingest_lag_ms")
    )
    return latest(rounded, "event_time", k, ["device_id"])


def anomaly_feed(
    anomalies: DataFrame, minutes: int = 30, k: int = 100, as_of: Time = None
) -> DataFrame:
    """Return the latest ``k`` anomalies from the last ``minutes``."""
    recent = filter_trailing_window(anomalies, "event_time", minutes * MINUTE, as_of)
    return latest(recent.select(*_FEED_COLUMNS), "event_time", k, ["device_id"])


def anomalies_by_sensor(
    anomalies: DataFrame, minutes: int = 30, as_of: Time = None
) -> DataFrame:
    """Count anomalies per sensor type in the last ``minutes``, ordered by descending count."""
    recent = filter_trailing_window(anomalies, "event_time", minutes * MINUTE, as_of)
    return count_by(recent, "sensor_type", "n_anomalies")
