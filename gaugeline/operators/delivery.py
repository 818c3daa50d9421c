"""Delivery metrics for the raw table: late, duplicate, missing and high-volume data.

These operators take typed deliveries, including duplicates, rather than clean readings.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from gaugeline.functions.reuse import self_join_key
from gaugeline.functions.times import (
    MINUTE,
    SECOND,
    floor_div,
    floor_time,
    to_micros,
    micros_between,
    period_number,
    period_start,
    seconds_between,
    shift,
)
from gaugeline.model import LATENESS, RAW_FIELDS, READING_KEY
from gaugeline.operators.quality import (
    DEVICE_ID_NOT_NULL,
    EVENT_TIME_NOT_NULL,
    KNOWN_SENSOR_TYPE,
    drop_invalid,
    is_dropped,
)
from gaugeline.operators.slices import before
from gaugeline.sources.scratch import materialize

_SECONDS_PER_BLOCK = 3600

# A distinct-count sketch is exact up to 2 ** this many devices, with about 0.8% error beyond that.
_SKETCH_SIZE_LOG2 = 14


def with_high_water_mark(deliveries: DataFrame) -> DataFrame:
    """Return valid deliveries with ``front``, the maximum event time of earlier arrival seconds.

    This high-water mark approximates what a stream had seen when the delivery arrived. It is a
    running maximum over one row per second, computed within each hour and then across hours.
    """
    second = period_number("arrived_at", SECOND)
    per_second = (
        deliveries.filter(isnotnull("event_time"))
        .groupBy(second.alias("second"))
        .agg(F.max("event_time").alias("newest"))
        .withColumn(
            "block", self_join_key(floor_div(col("second"), _SECONDS_PER_BLOCK))
        )
    )
    per_block = (
        per_second.groupBy("block")
        .agg(F.max("newest").alias("newest"))
        .select(
            "block",
            F.max("newest").over(before(Window.orderBy("block"))).alias("carried"),
        )
    )
    max_in_block = F.max("newest").over(
        before(Window.partitionBy("block").orderBy("second"))
    )
    high_water_marks = (
        per_second.withColumn("in_block", max_in_block)
        .join(per_block, "block")
        .select("second", greatest("in_block", "carried").alias("front"))
    )
    valid = drop_invalid(deliveries).withColumn("second", second)
    return valid.join(materialize(high_water_marks), "second").drop("second")


def _lateness_micros() -> Column:
    """Return the microseconds behind the high-water mark, or -1 (never late) if there is none."""
    return coalesce(micros_between("event_time", "front"), lit(-1))


def late_deliveries(deliveries: DataFrame, lateness: timedelta = LATENESS) -> DataFrame:
    """Return deliveries a stream would drop. ``lost`` flags readings with no on-time delivery."""
    keys = list(READING_KEY)
    watermark = shift("front", -lateness).alias("mark")
    late = with_high_water_mark(deliveries).filter(
        _lateness_micros() >= to_micros(lateness)
    )
    late = materialize(
        late.select("device_id", "site", "event_time", "arrived_at", watermark)
    )
    # The watermark never decreases, so a reading is retained if and only if it also arrived before
    # its first late delivery.
    first_late = late.groupBy(*keys).agg(F.min("arrived_at").alias("first_late"))
    on_time = deliveries.join(first_late, keys).filter(
        col("arrived_at") < col("first_late")
    )
    on_time_keys = on_time.select(*keys, lit(True).alias("saved")).distinct()
    return late.join(on_time_keys, keys, "left").select(
        *late.columns, isnull("saved").alias("lost")
    )


def lateness_sweep(
    deliveries: DataFrame,
    thresholds_s: Sequence[int] = (10, 30, 60, 120, 300, 600, 1800),
) -> DataFrame:
    """Count dropped deliveries and lost readings for each lateness threshold in a single pass."""
    lateness_micros = col("behind")
    readings = (
        with_high_water_mark(deliveries)
        .withColumn("behind", _lateness_micros())
        .groupBy(*READING_KEY)
        .agg(
            F.min(lateness_micros).alias("behind"),
            *(
                count_if(lateness_micros >= to_micros(s * SECOND)).alias(f"late_{s}")
                for s in thresholds_s
            ),
        )
    )

    def build_metrics(seconds: int) -> Column:
        n_lost = count_if(lateness_micros >= to_micros(seconds * SECOND))
        return struct(
            lit(seconds).alias("allowance_s"),
            coalesce(F.sum(f"late_{seconds}"), lit(0)).alias("n_late"),
            n_lost.alias("n_lost"),
            try_divide(n_lost, count("*")).alias("lost_share"),
        )

    metrics = array(*map(build_metrics, thresholds_s))
    return readings.agg(metrics.alias("outcomes")).select(inline("outcomes"))


def find_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Find readings delivered more than once and count their distinct payloads."""
    keys = list(READING_KEY)
    valid = drop_invalid(deliveries)
    # Duplicates are rare, so find them by key first to avoid shuffling the other rows' payloads.
    duplicate_keys = materialize(
        valid.groupBy(*keys).count().filter(col("count") > 1).drop("count")
    )
    payload = struct(*(name for name in RAW_FIELDS if name not in keys))
    return (
        valid.join(duplicate_keys, keys, "left_semi")
        .groupBy("device_id", "event_time")
        .agg(
            count("*").alias("n_deliveries"),
            count_distinct(payload).alias("n_versions"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.min("reading_value").alias("min_value"),
            F.max("reading_value").alias("max_value"),
        )
    )


def reconcile_runs(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each producer run's reported sent count with the distinct readings received."""
    received_counts = (
        deliveries.groupBy("run_id", *READING_KEY)
        .count()
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("n_deliveries"),
            count_if(~is_dropped()).alias("n_readings"),
        )
    )
    duration_s = seconds_between("started_at", "ended_at")
    return (
        runs.join(received_counts, "run_id", "left")
        .fillna(0, ["n_deliveries", "n_readings"])
        .select(
            "run_id",
            "site",
            "sent",
            "n_deliveries",
            "n_readings",
            (col("sent") - col("n_readings")).alias("n_missing"),
            when(duration_s > 0, col("n_readings") / duration_s).alias(
                "readings_per_second"
            ),
        )
    )


def quality_counts(deliveries: DataFrame) -> DataFrame:
    """Count failures of the default rules per site and arrival minute. The counts are additive."""
    return deliveries.groupBy(
        "site", floor_time("arrived_at", MINUTE).alias("arrival_minute")
    ).agg(
        count("*").alias("n_deliveries"),
        count_if(DEVICE_ID_NOT_NULL.fails()).alias("n_no_device"),
        count_if(EVENT_TIME_NOT_NULL.fails()).alias("n_no_time"),
        count_if(KNOWN_SENSOR_TYPE.fails()).alias("n_unknown_type"),
        count_if(is_dropped()).alias("n_dropped"),
    )


def active_devices(deliveries: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Estimate distinct devices in the last ``window_minutes`` per sensor type and arrival minute.

    Deliveries are aggregated into one sketch per minute, and the sketches are merged over a sliding
    window. A theta sketch depends only on the set of devices, not on order or duplicates.
    """
    # Hash first so that the empty id, which the sketch would skip, is also counted.
    device_sketch = theta_sketch_agg(xxhash64("device_id"), _SKETCH_SIZE_LOG2)
    per_minute = (
        deliveries.filter(isnotnull("device_id"))
        .groupBy("sensor_type", period_number("arrived_at", MINUTE).alias("minute"))
        .agg(count("*").alias("n"), device_sketch.alias("devices"))
    )

    # Blocks of minutes are merged in parallel. Each block's last minutes are copied to the next.
    minute = col("minute")
    block_size = 4 * window_minutes
    primary_block = floor_div(minute, block_size)
    blocks = sequence(primary_block, floor_div(minute + window_minutes - 1, block_size))
    sliding_window = (
        Window.partitionBy("sensor_type", "block")
        .orderBy(minute)
        .rangeBetween(1 - window_minutes, 0)
    )
    merged_sketch = theta_union_agg("devices", _SKETCH_SIZE_LOG2).over(sliding_window)
    return (
        per_minute.withColumn("block", explode(blocks))
        .withColumns(
            {"n_deliveries": F.sum("n").over(sliding_window), "devices": merged_sketch}
        )
        .filter(col("block") == primary_block)
        .select(
            period_start(minute, MINUTE).alias("arrival_minute"),
            "sensor_type",
            "n_deliveries",
            theta_sketch_estimate("devices").alias("active_devices"),
        )
    )


def high_volume_devices(deliveries: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return devices that sent at least ``min_percent`` of all deliveries.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch would be.
    """
    counts = deliveries.filter(isnotnull("device_id")).groupBy("device_id").count()
    return counts.select(
        "device_id",
        col("count").alias("estimated_deliveries"),
        counts.agg(F.sum("count")).scalar().alias("total_deliveries"),
    ).filter(col("estimated_deliveries") * 100 >= col("total_deliveries") * min_percent)
