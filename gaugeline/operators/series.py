"""Time-series operators over each device's readings, ordered by event time.

All take clean readings and partition them by time slice; see :mod:`gaugeline.operators.slices`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from gaugeline.functions.times import (
    MINUTE,
    SECOND,
    Time,
    to_micros,
    micros_between,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from gaugeline.functions.values import (
    Limits,
    exceeds_limit,
    has_finite_value,
    needs_unit_conversion,
    to_standard_unit,
    is_above,
    limit_for_sensor_type,
)
from gaugeline.model import UPPER_LIMITS, WARN_SIGMAS
from gaugeline.operators.slices import (
    SLICE_COLUMN,
    SLICE_WIDTH,
    SliceWidth,
    before,
    find_consecutive_runs,
    with_lookback_measures,
    with_slice_id,
    cumulative_window,
    with_previous_values,
    slice_window,
)

# Weights spanning 512 half-lives fit in a double. After three such segments they underflow to 0.
_HALF_LIVES_PER_SEGMENT = 512
_SEGMENTS_TO_FULL_DECAY = 3


def select_finite_readings(readings: DataFrame) -> DataFrame:
    """Select the device ID, event time and value of readings with a finite value."""
    return readings.filter(has_finite_value()).select(
        "device_id", "event_time", "reading_value"
    )


def reading_gaps(
    readings: DataFrame,
    fleet: DataFrame,
    intervals: int = 3,
    default_interval: timedelta = MINUTE,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Find gaps of more than ``intervals`` reporting intervals between consecutive readings.

    ``default_interval`` applies to devices without a positive interval in ``fleet``.
    """
    device_intervals = fleet.filter(col("interval_s") > 0).select(
        "device_id",
        (col("interval_s").cast("long") * to_micros(SECOND)).alias("interval"),
    )
    joined = readings.select("device_id", "event_time", "site").join(
        device_intervals, "device_id", "left"
    )
    gap_threshold = intervals * coalesce("interval", lit(to_micros(default_interval)))
    is_gap = micros_between("previous_event_time", "event_time") > gap_threshold
    return with_previous_values(
        joined, ["event_time", "site"], is_gap, slice_width
    ).select(
        "device_id",
        col("previous_event_time").alias("gap_start"),
        col("event_time").alias("gap_end"),
        col("previous_site").alias("site"),
        seconds_between("previous_event_time", "event_time").alias("gap_seconds"),
    )


def stuck_stretches(
    readings: DataFrame, min_readings: int = 10, slice_width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings with the same value."""
    meets_min_length = col("n_readings") >= min_readings
    runs = find_consecutive_runs(
        select_finite_readings(readings),
        "reading_value",
        meets_min_length,
        (),
        slice_width,
    )
    return runs.withColumnsRenamed(
        {"first_time": "stuck_from", "last_time": "stuck_until"}
    )


def unit_switches(
    readings: DataFrame,
    limits: Limits = UPPER_LIMITS,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Find runs in which a device reported in a different unit from that of its limit.

    ``n_false_breaches`` counts values that exceed the limit before unit conversion but not after.
    Readings without a unit are ignored.
    """
    is_false_breach = exceeds_limit(limits) & (
        to_standard_unit() <= limit_for_sensor_type(limits)
    )
    flagged = readings.filter(col("unit") != "").select(
        "device_id",
        "event_time",
        when(needs_unit_conversion(), col("unit")).alias("unit"),
        is_false_breach.cast("int").alias("n_false_breaches"),
    )
    runs = find_consecutive_runs(
        flagged, "unit", isnotnull("unit"), ["n_false_breaches"], slice_width
    )
    return runs.withColumnsRenamed(
        {"first_time": "switched_from", "last_time": "switched_until"}
    )


def rolling_outliers(
    readings: DataFrame,
    history: int = 30,
    sigmas: float = WARN_SIGMAS,
    slice_width: SliceWidth = SLICE_WIDTH,
) -> DataFrame:
    """Find readings whose absolute z-score against the prior ``history`` rows exceeds ``sigmas``.

    Readings whose history is incomplete or has zero variance are not scored.
    """

    def rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-history, -1)
        has_full_history = lag("event_time", history).over(window).isNotNull()
        return {
            "history_mean": when(has_full_history, avg("reading_value").over(frame)),
            "history_sigma": stddev_samp("reading_value").over(frame),
        }

    z_score = try_divide(col("reading_value") - col("history_mean"), "history_sigma")
    series = select_finite_readings(readings)
    outliers = with_lookback_measures(
        series, history, rolling_stats, F.abs(z_score) > sigmas, slice_width
    )
    return outliers.withColumn("score", z_score)


def resample(
    readings: DataFrame,
    step: timedelta = MINUTE,
    max_hole: timedelta = 5 * MINUTE,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Resample each device at multiples of ``step``, interpolating gaps of up to ``max_hole``."""
    # A reading yields the grid points after its predecessor, up to and including its own time.
    last_point = period_number("event_time", step)
    gap = micros_between("previous_event_time", "event_time")
    first_point = when(
        gap <= to_micros(max_hole), period_number("previous_event_time", step) + 1
    ).when(period_start(last_point, step) == col("event_time"), last_point)
    intervals = with_previous_values(
        select_finite_readings(readings),
        ["event_time", "reading_value"],
        first_point <= last_point,
        slice_width,
    )

    grid_time = period_start(col("point"), step)
    is_interpolated = grid_time != col("event_time")
    start = col("previous_reading_value")
    end = col("reading_value")
    interpolated_value = start + (end - start) * (
        micros_between("previous_event_time", grid_time) / gap
    )
    return intervals.withColumn(
        "point", explode(sequence(first_point, last_point))
    ).select(
        "device_id",
        grid_time.alias("grid_time"),
        when(is_interpolated, interpolated_value).otherwise(end).alias("value"),
        is_interpolated.alias("interpolated"),
    )


def time_above_limit(
    readings: DataFrame,
    profiles: DataFrame,
    max_hold: timedelta = 2 * MINUTE,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Compute seconds observed and seconds above the limit per device and UTC date.

    Each reading is held until the next, up to ``max_hold``, and is attributed to its own date.
    """

    def hold_duration(start: Time, end: Column) -> Column:
        return least(
            coalesce(micros_between(start, end), lit(0)), lit(to_micros(max_hold))
        )

    flagged = readings.join(
        profiles.select("sensor_type", "upper_limit"), "sensor_type", "left"
    )
    flagged = flagged.select(
        "device_id",
        "event_time",
        utc_date("event_time").alias("event_date"),
        is_above(col("upper_limit")).cast("int").alias("above"),
    )
    local_window = slice_window(["device_id", "event_date"]).orderBy("event_time")
    slice_totals = (
        with_slice_id(flagged, slice_width)
        .withColumn(
            "hold", hold_duration("event_time", lead("event_time").over(local_window))
        )
        .groupBy(SLICE_COLUMN, "device_id", "event_date")
        .agg(
            F.sum("hold").alias("observed"),
            F.sum(col("hold") * col("above")).alias("above"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            max_by("above", "event_time").alias("last_above"),
        )
    )

    # The last reading of a slice is held until the first reading of the next slice.
    device_window = Window.partitionBy("device_id").orderBy("first_time")
    micros_observed = F.sum(col("observed") + col("last_hold"))
    micros_above = F.sum(col("above") + col("last_hold") * col("last_above"))
    return (
        slice_totals.withColumn(
            "last_hold",
            hold_duration("last_time", lead("first_time").over(device_window)),
        )
        .groupBy("device_id", "event_date")
        .agg(
            (micros_observed / to_micros(SECOND)).alias("seconds_observed"),
            (micros_above / to_micros(SECOND)).alias("seconds_above"),
            try_divide(micros_above, micros_observed).alias("above_share"),
        )
    )


def with_exponential_moving_average(
    readings: DataFrame,
    half_life: timedelta = MINUTE,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Add ``smoothed_value``, an exponential moving average for irregularly spaced readings.

    The average starts at the first value. Each later reading weights the previous average by
    ``0.5 ** (time since the previous reading / half_life)`` and the new value by the remainder.

    Unrolling the recurrence gives the current value minus the sum of all deltas so far, each
    decayed by its age. This avoids a sequential pass: the sum is a running total within the
    slice, plus the carry-over from earlier slices.
    """
    # Weights are relative to the slice start, so cap the width to keep them far from overflow.
    width = min(slice_width, 32 * half_life)
    slice_start = period_start(col(SLICE_COLUMN), width)

    def weighted_delta(
        window: WindowSpec, prev_value_col: str, prev_time_col: str, value_col: str
    ) -> Column:
        delta = lag(prev_value_col).over(window) - col(value_col)
        return coalesce(
            delta
            * _decay_factor(lag(prev_time_col).over(window), slice_start, half_life),
            lit(0.0),
        )

    local_window = slice_window().orderBy("event_time")
    deltas = with_slice_id(select_finite_readings(readings), width).withColumn(
        "step",
        weighted_delta(local_window, "reading_value", "event_time", "reading_value"),
    )
    device_window = Window.partitionBy("device_id").orderBy(SLICE_COLUMN)
    preceding_sum = _preceding_decayed_sum(
        col("step_in") + col("inner_steps"), slice_start, half_life
    )
    carryovers = (
        deltas.groupBy(SLICE_COLUMN, "device_id")
        .agg(
            F.sum("step").alias("inner_steps"),
            min_by("reading_value", "event_time").alias("first_value"),
            max_by("reading_value", "event_time").alias("last_value"),
            F.max("event_time").alias("last_time"),
        )
        .withColumn(
            "step_in",
            weighted_delta(device_window, "last_value", "last_time", "first_value"),
        )
        .select(
            SLICE_COLUMN, "device_id", (preceding_sum + col("step_in")).alias("carried")
        )
    )

    ema_offset = (col("carried") + col("steps_so_far")) * _decay_factor(
        slice_start, "event_time", half_life
    )
    return (
        deltas.withColumn(
            "steps_so_far", F.sum("step").over(cumulative_window(local_window))
        )
        .join(carryovers, [SLICE_COLUMN, "device_id"])
        .select(
            "device_id",
            "event_time",
            "reading_value",
            (col("reading_value") + ema_offset).alias("smoothed_value"),
        )
    )


def _decay_factor(start: Time, end: Time, half_life: timedelta) -> Column:
    return F.pow(0.5, micros_between(start, end) / to_micros(half_life))


def _preceding_decayed_sum(
    amount: Column, time: Column, half_life: timedelta
) -> Column:
    """Sum ``amount`` over a device's preceding rows, decaying each from its own ``time``."""
    segment_length = _HALF_LIVES_PER_SEGMENT * half_life
    segment = period_number(time, segment_length)
    amount_at_segment_end = amount * _decay_factor(
        time, period_start(segment + 1, segment_length), half_life
    )
    device_window = Window.partitionBy("device_id").orderBy(segment)
    frames = [before(Window.partitionBy("device_id", segment).orderBy(time))]
    frames += [
        device_window.rangeBetween(-age, -age)
        for age in range(1, _SEGMENTS_TO_FULL_DECAY + 1)
    ]
    return sum(
        coalesce(F.sum(amount_at_segment_end).over(frame), lit(0.0))
        * _decay_factor(
            period_start(segment + 1 - age, segment_length), time, half_life
        )
        for age, frame in enumerate(frames)
    )
