"""Skew-resistant window operations over long time series.

A window partitioned by device sorts all of a high-volume device's readings in one task. This module
splits each series into event-time slices that are processed in parallel. Only a few boundary rows
per slice go through a second window, which merges the results. That window grows with the time
range, not the reporting frequency. The slice width affects partitioning, never the result.
:func:`choose_slice_width` picks a width that suits the densest series.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from gaugeline.functions.reuse import self_join_key
from gaugeline.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    epoch_micros,
    floor_div,
    to_micros,
)
from gaugeline.sources.scratch import materialize

SLICE_WIDTH = 5 * MINUTE
_NARROWER_WIDTHS = (MINUTE, 10 * SECOND, SECOND, SECOND / 10)

# Name of the column that holds a row's slice ID.
SLICE_COLUMN = "_slice"

# A fixed width for all slices, or the per-device widths from choose_device_slice_widths().
SliceWidth = timedelta | DataFrame


def choose_slice_width(
    df: DataFrame, keys: Sequence[str] = ("device_id",), max_rows: int = 1_000_000
) -> timedelta:
    """Choose the largest width that keeps each slice of a series within about ``max_rows`` rows.

    This scans the key and time columns, so pass a DataFrame that is cheap to read.
    """
    if df.count() <= max_rows:
        return SLICE_WIDTH
    slice_counts = (
        with_slice_id(df.dropna(subset=[*keys, "event_time"]))
        .groupBy(*keys, SLICE_COLUMN)
        .count()
    )
    peak_count = slice_counts.agg(F.max("count")).first()[0] or 0
    widths = (SLICE_WIDTH, *_NARROWER_WIDTHS)
    return next(
        (w for w in widths if peak_count * (w / SLICE_WIDTH) <= max_rows), widths[-1]
    )


def choose_device_slice_widths(df: DataFrame, max_rows: int = 1_000_000) -> SliceWidth:
    """Choose widths that hold about ``max_rows`` for high-volume devices, and a day for the rest.

    Use this when the lookback is so long that narrow slices would be mostly boundary rows.
    """
    if df.count() <= max_rows:
        return DAY
    valid_rows = df.dropna(subset=["device_id", "event_time"])
    slice_counts = with_slice_id(valid_rows).groupBy("device_id", SLICE_COLUMN).count()
    width = ceil(to_micros(SLICE_WIDTH) * max_rows / F.max("count")).alias("_width")
    device_widths = materialize(
        slice_counts.groupBy("device_id")
        .agg(width)
        .filter(col("_width") < to_micros(DAY))
    )
    return DAY if device_widths.isEmpty() else device_widths


def with_slice_id(df: DataFrame, width: SliceWidth = SLICE_WIDTH) -> DataFrame:
    """Add a slice ID derived from each row's ``event_time``."""
    if isinstance(width, DataFrame):
        df = df.join(width, "device_id", "left")
        width_micros = coalesce("_width", lit(to_micros(DAY)))
    else:
        width_micros = to_micros(width)
    slice_id = self_join_key(floor_div(epoch_micros("event_time"), width_micros))
    return df.withColumn(SLICE_COLUMN, slice_id).drop("_width")


def slice_window(keys: Sequence[str] = ("device_id",)) -> WindowSpec:
    """Return an unordered window partitioned by slice ID and ``keys``."""
    return Window.partitionBy(SLICE_COLUMN, *keys)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows strictly before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_lookback_measures(
    readings: DataFrame,
    lookback: int,
    build_measures: Callable[[WindowSpec], Mapping[str, Column]],
    predicate: Column,
    slice_width: SliceWidth = SLICE_WIDTH,
) -> DataFrame:
    """Add measures over each reading's preceding ``lookback`` rows, then filter by ``predicate``.

    Equivalent to using one window per device ordered by event time. Most rows only need data from
    their own slice. The first ``lookback`` rows of each slice are recomputed over the slice
    boundary rows, which include all of the preceding rows they need.

    Args:
        readings: Rows that are unique by ``device_id`` and ``event_time``.
        lookback: Maximum number of preceding rows that any measure uses.
        build_measures: Builds the new columns, keyed by name, from an ordered window.
        predicate: Filter condition, which may reference the new columns.
        slice_width: Duration of a slice.
    """
    local_window = slice_window().orderBy("event_time")
    near_start = lag("event_time", lookback).over(local_window).isNull()
    near_end = lead("event_time", lookback).over(local_window).isNull()
    # A device's boundary rows share a null partition key. Interior rows stay partitioned by slice.
    partition_key = when(~near_start & ~near_end, col(SLICE_COLUMN))
    partial_results = (
        with_slice_id(readings, slice_width)
        .withColumns(
            {
                **build_measures(local_window),
                "_unfinished": near_start,
                "_lane": partition_key,
            }
        )
        .filter(isnull("_lane") | predicate)
    )

    boundary_window = Window.partitionBy("device_id", "_lane").orderBy("event_time")
    final_measures = {
        name: when(col("_unfinished"), measure).otherwise(col(name))
        for name, measure in build_measures(boundary_window).items()
    }
    return (
        partial_results.withColumns(final_measures)
        .filter(predicate)
        .drop(SLICE_COLUMN, "_unfinished", "_lane")
    )


def with_previous_values(
    readings: DataFrame,
    columns: Sequence[str],
    predicate: Column,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Add ``previous_<column>`` from each device's preceding reading and apply ``predicate``."""

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"previous_{name}": lag(name).over(window) for name in columns}

    return with_lookback_measures(readings, 1, lag_columns, predicate, slice_width)


def find_consecutive_runs(
    readings: DataFrame,
    column: str,
    predicate: Column,
    sum_columns: Sequence[str] = (),
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Find each device's maximal runs of consecutive readings with the same ``column`` value.

    Args:
        readings: Rows that are unique by ``device_id`` and ``event_time``.
        column: Column that is constant within a run. Nulls compare as equal.
        predicate: Filter condition on an aggregated run.
        sum_columns: Columns to sum over each run.
        slice_width: Duration of a slice.

    Returns:
        ``device_id``, ``first_time``, ``last_time``, ``column``, ``n_readings`` and
        ``sum_columns``.
    """
    value = col(column)

    def aggregate_runs(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("device_id", *keys, column).agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            bool_or("_ends_slice").alias("_ends_slice"),
            *(F.sum(name).alias(name) for name in ("n_readings", *sum_columns)),
        )

    time = col("event_time")
    local_window = slice_window().orderBy("event_time")
    value_changed = ~value.eqNullSafe(lag(value).over(local_window))
    run_flags = {
        "_is_new": value_changed & lag(time).over(local_window).isNotNull(),
        "_ends_slice": lead(time).over(local_window).isNull(),
        "_goes_on": value.eqNullSafe(lead(value).over(local_window)),
    }
    is_single_row_run = col("_is_new") & ~col("_ends_slice") & ~col("_goes_on")
    numbered = (
        with_slice_id(readings, slice_width)
        .withColumns(
            {**run_flags, "first_time": time, "last_time": time, "n_readings": lit(1)}
        )
        .filter(~is_single_row_run | predicate)
        .withColumn("_piece", count_if("_is_new").over(cumulative_window(local_window)))
    )

    # Only the first and last run in a slice can continue across a slice boundary.
    starts_slice = col("_piece") == 0
    at_boundary = starts_slice | col("_ends_slice")
    boundary_window = Window.partitionBy("device_id", "_lane").orderBy("first_time")
    partial_runs = (
        aggregate_runs(numbered, SLICE_COLUMN, "_piece")
        .filter(at_boundary | predicate)
        .withColumn("_lane", when(~at_boundary, col(SLICE_COLUMN)))
        .withColumn(
            "_is_new",
            ~(starts_slice & value.eqNullSafe(lag(value).over(boundary_window))),
        )
        .withColumn(
            "_run", count_if("_is_new").over(cumulative_window(boundary_window))
        )
    )
    runs = aggregate_runs(partial_runs, "_lane", "_run").filter(predicate)
    return runs.select(
        "device_id", "first_time", "last_time", column, "n_readings", *sum_columns
    )


def get_slice_boundary_values(
    df: DataFrame,
    keys: Sequence[str],
    earlier: Sequence[str] = (),
    later: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return the nearest non-null values outside each slice assigned by :func:`with_slice_id`.

    ``earlier_<column>`` is the last value before the slice and ``later_<column>`` the first one
    after it, at any distance. ``aggregates`` are additionally computed over the slice itself. Join
    the result back to ``df`` on ``keys`` and the slice ID.
    """

    def time_if_not_null(name: str) -> Column:
        return when(isnotnull(name), col("event_time"))

    boundary_values = df.groupBy(*keys, SLICE_COLUMN).agg(
        *(
            max_by(name, time_if_not_null(name)).alias(f"earlier_{name}")
            for name in earlier
        ),
        *(
            min_by(name, time_if_not_null(name)).alias(f"later_{name}")
            for name in later
        ),
        *aggregates,
    )
    series_window = Window.partitionBy(*keys)
    windows = {
        f"earlier_{name}": series_window.orderBy(SLICE_COLUMN) for name in earlier
    }
    windows |= {
        f"later_{name}": series_window.orderBy(desc(SLICE_COLUMN)) for name in later
    }
    return boundary_values.withColumns(
        {
            name: last(name, ignorenulls=True).over(before(window))
            for name, window in windows.items()
        }
    )
