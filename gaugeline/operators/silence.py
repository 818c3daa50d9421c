"""Compute each site's delivery activity intervals and the gaps between them."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead

from gaugeline.functions.times import (
    Time,
    as_timestamp,
    to_micros,
    micros_between,
    period_number,
    seconds_between,
)
from gaugeline.operators.slices import before, cumulative_window


def compute_activity_intervals(deliveries: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the first and last arrival per site and period.

    Each period is ``max_gap`` long, so it cannot contain a gap that exceeds the threshold.
    """
    period = period_number("arrived_at", max_gap).alias("period")
    intervals = deliveries.groupBy("site", period).agg(
        F.min("arrived_at").alias("active_from"),
        F.max("arrived_at").alias("active_until"),
    )
    return intervals.drop("period")


def merge_activity_intervals(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each site's intervals that overlap or are at most ``max_gap`` apart."""
    site_window = Window.partitionBy("site").orderBy("active_from", "active_until")
    gap = micros_between(F.max("active_until").over(before(site_window)), "active_from")
    return (
        intervals.withColumn("after_silence", gap > to_micros(max_gap))
        .withColumn(
            "span", count_if("after_silence").over(cumulative_window(site_window))
        )
        .groupBy("site", "span")
        .agg(
            F.min("active_from").alias("active_from"),
            F.max("active_until").alias("active_until"),
        )
        .drop("span")
    )


def find_activity_gaps(
    intervals: DataFrame, max_gap: timedelta, as_of: Time = None
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between each site's merged intervals.

    The gap after the last interval is measured up to ``as_of``, if given.
    """
    resumed_at = lead("active_from").over(
        Window.partitionBy("site").orderBy("active_from")
    )
    gap_seconds = seconds_between(
        "silent_from", coalesce("resumed_at", as_timestamp(as_of))
    )
    return (
        intervals.withColumns(
            {"silent_from": col("active_until"), "resumed_at": resumed_at}
        )
        .select(
            "site", "silent_from", "resumed_at", gap_seconds.alias("silent_seconds")
        )
        .filter(col("silent_seconds") > max_gap.total_seconds())
    )
