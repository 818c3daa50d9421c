"""Report building blocks: lookback filters, counts, freshness measures and latest rows."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from gaugeline.functions.measures import (
    SKETCH_ACCURACY,
    horizon_measures,
    is_recent,
    latency_measures,
    staleness_measures,
)
from gaugeline.functions.times import MINUTE, Time, shift, utc_date
from gaugeline.model import EVENT_DATE

# Timestamp columns whose UTC date is used as the ``event_date`` partition column.
_DATE_SOURCE_COLUMNS = ("event_time", "window_start")


def with_event_date(df: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column to readings or rollup rows."""
    time_col = next(name for name in _DATE_SOURCE_COLUMNS if name in df.columns)
    return df.withColumn(EVENT_DATE, utc_date(time_col))


def filter_trailing_window(
    df: DataFrame, time_col: str, lookback: timedelta, as_of: Time = None
) -> DataFrame:
    """Keep rows whose ``time_col`` is at or after ``as_of - lookback``, with no upper bound.

    The bound is pushed down to the Parquet scan as a literal. On a table partitioned by
    ``event_date`` it also enables partition pruning.
    """
    if time_col in _DATE_SOURCE_COLUMNS and EVENT_DATE in df.columns:
        df = df.filter(col(EVENT_DATE) >= utc_date(shift(as_of, -lookback)))
    return df.filter(is_recent(time_col, lookback, as_of))


def row_count(df: DataFrame) -> DataFrame:
    """Return one row with ``rows_total``, to verify that a table is empty or has been loaded."""
    return df.agg(count("*").alias("rows_total"))


def compute_staleness(readings: DataFrame, as_of: Time = None) -> DataFrame:
    """Return one row with the latest ingestion time and its age in whole seconds."""
    return readings.agg(*staleness_measures(as_of))


def compute_latency_percentiles(
    readings: DataFrame,
    percents: Sequence[int] = (50, 95),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return one row with approximate event-to-ingestion latency percentiles in whole seconds."""
    return readings.agg(*latency_measures(percents, accuracy))


def count_by_lookback(
    readings: DataFrame, minutes: Sequence[int] = (1, 5, 60), as_of: Time = None
) -> DataFrame:
    """Return one row with the ingested count per lookback window, scanning only the longest."""
    recent = filter_trailing_window(
        readings, "ingestion_time", max(minutes) * MINUTE, as_of
    )
    return recent.agg(*horizon_measures(minutes, as_of))


def count_by(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Count rows per ``key``, ordered by descending count and then by key."""
    return df.groupBy(key).agg(count("*").alias(alias)).orderBy(desc(alias), key)


def latest(
    df: DataFrame, time_col: str, k: int, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``k`` rows, newest first. A per-partition top-k avoids a full sort."""
    return df.orderBy(desc(time_col), *tie_breakers).limit(k)


def combine_counts_by_key(
    keys: Sequence[str], *sources: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    """Combine counts from several DataFrames into one row per key, using 0 for missing keys.

    Each source is a DataFrame and its named aggregates. Unlike a join, this matches null keys.
    """
    counts = [
        df.groupBy(*keys).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
        for df, measures in sources
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    measure_names = [name for _, measures in sources for name in measures]
    return unioned.groupBy(*keys).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in measure_names)
    )
