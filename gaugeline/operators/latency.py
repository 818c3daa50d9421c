"""Ingestion latency, clock skew and throughput over time."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    explode,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from gaugeline.functions.measures import rate_per_second
from gaugeline.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_time,
    period_number,
    period_start,
)
from gaugeline.model import LAG_TARGET
from gaugeline.operators.ranks import exact_percentiles
from gaugeline.sources.scratch import materialize

# Lags have microsecond precision, so a bucket of this width has at most 250,000 distinct values.
_LAG_BUCKET_MS = 250.0

# A sketch is exact up to this many values. Beyond that, its rank error is about 1 in 20,000.
_LAG_SKETCH_SIZE = 65_535


def _compute_exact_lag_percentiles(
    readings: DataFrame, keys: Sequence[str], **percents: int
) -> DataFrame:
    return exact_percentiles(
        readings, keys, "ingest_lag_ms", percents, _LAG_BUCKET_MS, count="n_readings"
    )


def latency_target_by_site(
    readings: DataFrame, period: timedelta = 5 * MINUTE, target: timedelta = LAG_TARGET
) -> DataFrame:
    """Compute exact lag percentiles per site and ingestion window; check p95 against ``target``."""
    windowed = readings.withColumn("window_start", floor_time("ingestion_time", period))
    percentiles = _compute_exact_lag_percentiles(
        windowed, ["site", "window_start"], p50_lag_ms=50, p95_lag_ms=95, max_lag_ms=100
    )
    return percentiles.withColumn(
        "target_met", col("p95_lag_ms") < target / MILLISECOND
    )


def latency_by_flush_interval(
    readings: DataFrame, runs: DataFrame, tolerance: timedelta = SECOND
) -> DataFrame:
    """Summarize lag per producer flush interval. ``readings`` must include ``run_id``.

    A reading is on time if its lag is at most the flush interval plus ``tolerance``.
    """
    keys = ["flush_interval_s"]
    joined = readings.join(runs.select("run_id", *keys), "run_id")
    threshold_ms = (col("flush_interval_s") + tolerance.total_seconds()) * 1000
    on_time_stats = joined.groupBy(*keys).agg(
        count_distinct("run_id").alias("n_runs"),
        avg((col("ingest_lag_ms") <= threshold_ms).cast("int")).alias("on_time_share"),
    )
    return on_time_stats.join(
        _compute_exact_lag_percentiles(joined, keys, median_lag_ms=50), keys
    ).select(*keys, "n_runs", "n_readings", "median_lag_ms", "on_time_share")


def compute_clock_skew(
    readings: DataFrame, tolerance: timedelta = 5 * SECOND
) -> DataFrame:
    """Compare each device's median lag with the fleet's. A positive offset means a fast clock."""
    devices = materialize(
        _compute_exact_lag_percentiles(readings, ["device_id"], median_lag_ms=50)
    )
    fleet = exact_percentiles(
        devices, [], "median_lag_ms", {"median": 50}, _LAG_BUCKET_MS
    )
    offset = col("offset_ms")
    bound = tolerance / MILLISECOND
    verdict = (
        when(offset > bound, "ahead").when(offset < -bound, "behind").otherwise("ok")
    )
    return devices.withColumn(
        "offset_ms", fleet.select("median").scalar() - col("median_lag_ms")
    ).withColumn("verdict", verdict)


def build_lag_sketches(readings: DataFrame) -> DataFrame:
    """Build a mergeable KLL ``sketch`` of lags per ingestion minute and sensor type."""
    minute = floor_time("ingestion_time", MINUTE).alias("arrival_minute")
    sketch = kll_sketch_agg_double("ingest_lag_ms", _LAG_SKETCH_SIZE).alias("sketch")
    return readings.groupBy(minute, "sensor_type").agg(sketch)


def merge_lag_sketches(*dfs: DataFrame) -> DataFrame:
    """Merge results of :func:`build_lag_sketches` into one sketch per minute and sensor type."""
    keys = "arrival_minute", "sensor_type"
    unioned = reduce(DataFrame.union, (df.select(*keys, "sketch") for df in dfs))
    merged = kll_merge_agg_double("sketch", _LAG_SKETCH_SIZE).alias("sketch")
    return unioned.groupBy(*keys).agg(merged)


def with_lag_percentiles(
    sketches: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Add the exact reading count and the lag percentiles from each ``sketch``."""
    values = kll_sketch_get_quantile_double("sketch", lit([p / 100 for p in percents]))
    percentiles = {
        f"p{percent}_lag_ms": values[index] for index, percent in enumerate(percents)
    }
    return sketches.withColumns(
        {"n_readings": kll_sketch_get_n_double("sketch"), **percentiles}
    )


def throughput_history(
    readings: DataFrame,
    first: datetime,
    last: datetime,
    minutes: Sequence[int] = (1, 5, 60),
) -> DataFrame:
    """Compute each site's rolling throughput at every whole minute from ``first`` to ``last``."""
    start = period_number(first, MINUTE)
    end = period_number(last, MINUTE)
    earliest = start - max(minutes) + 1
    # A reading is first counted at the end of its ingestion minute. Readings outside all lookback
    # windows get a null tick, which keeps their site in the result.
    tick = period_number("ingestion_time", MINUTE) + 1
    tick = when(tick.between(earliest, end), tick).alias("tick")
    counts = readings.groupBy("site", tick).count()
    entries = collect_list(when(isnotnull("tick"), struct("tick", "count")))
    dense_counts = (
        counts.groupBy("site")
        .agg(map_from_entries(entries).alias("counts"))
        .withColumn("tick", explode(sequence(earliest, end)))
        .select("site", "tick", try_element_at("counts", "tick").alias("count"))
        .fillna(0, ["count"])
    )

    window = Window.partitionBy("site").orderBy("tick")
    min_lookback = min(minutes)
    rate = rate_per_second(col(f"rows_{min_lookback}m"), min_lookback * MINUTE)
    return (
        dense_counts.select(
            "site",
            period_start(col("tick"), MINUTE).alias("as_of"),
            *(
                F.sum("count")
                .over(window.rangeBetween(1 - lookback, 0))
                .alias(f"rows_{lookback}m")
                for lookback in minutes
            ),
        )
        .filter(col("as_of") >= period_start(start, MINUTE))
        .withColumn(f"events_per_second_{min_lookback}m", rate)
    )
