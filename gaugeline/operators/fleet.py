"""Compare clean readings against the fleet registry of expected devices."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    lower,
    max_by,
    struct,
    trim,
    when,
)

from gaugeline.functions.measures import is_recent, staleness_measures
from gaugeline.functions.times import (
    MINUTE,
    SECOND,
    Time,
    floor_div,
    to_micros,
    micros_between,
)
from gaugeline.operators.cleaning import deduplicate
from gaugeline.operators.metrics import combine_counts_by_key
from gaugeline.operators.series import reading_gaps
from gaugeline.operators.slices import choose_slice_width
from gaugeline.sources.scratch import materialize


def device_staleness(
    readings: DataFrame,
    fleet: DataFrame,
    as_of: Time = None,
    max_age: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Classify each device as ``never_seen``, ``unlisted``, ``silent``, ``moved`` or ``live``."""
    last_seen = readings.groupBy("device_id").agg(
        max_by("site", struct("ingestion_time", "event_time")).alias("reported_site"),
        *staleness_measures(as_of),
    )
    state = (
        when(isnull("last_ingested_at"), "never_seen")
        .when(isnull("listed_site"), "unlisted")
        .when(~is_recent("last_ingested_at", max_age, as_of), "silent")
        .when(col("listed_site") != col("reported_site"), "moved")
        .otherwise("live")
    )
    registered = fleet.select("device_id", col("site").alias("listed_site"))
    return registered.join(last_seen, "device_id", "full").withColumn("state", state)


def device_completeness(
    readings: DataFrame, fleet: DataFrame, start: datetime, duration: timedelta
) -> DataFrame:
    """Compute the fraction of each registered device's reporting slots that contain a reading.

    The period from ``start`` is divided into slots of the device's reporting interval. Duplicates
    do not affect the result, so ``readings`` need not be deduplicated.
    """
    interval = col("interval_s").cast("long") * to_micros(SECOND)
    periodic_devices = fleet.filter(col("interval_s") > 0)
    elapsed = micros_between(start, "event_time")
    filled_slots = (
        readings.filter(elapsed.between(0, to_micros(duration) - 1))
        .join(periodic_devices.select("device_id", "interval_s"), "device_id")
        .groupBy("device_id")
        .agg(count_distinct(floor_div(elapsed, interval)).alias("n_filled"))
    )
    expected_slots = floor_div(lit(to_micros(duration) - 1), interval) + 1
    return (
        periodic_devices.select("device_id", "site", expected_slots.alias("n_expected"))
        .join(filled_slots, "device_id", "left")
        .fillna(0, ["n_filled"])
        .withColumn("completeness", col("n_filled") / col("n_expected"))
    )


def misspelt_devices(deliveries: DataFrame, fleet: DataFrame) -> DataFrame:
    """Find unregistered device ids that match a registered one after trimming and lowercasing.

    Ids are compared exactly everywhere else, so each variant splits a device's time series.
    """
    normalized_id = lower(trim("device_id")).alias("plain_id")
    registered = fleet.groupBy(normalized_id).agg(F.min("device_id").alias("listed_id"))
    return (
        deliveries.groupBy("device_id")
        .agg(
            count("*").alias("n_deliveries"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .join(fleet, "device_id", "left_anti")
        .select("*", normalized_id)
        .join(registered, "plain_id")
        .select("device_id", "listed_id", "n_deliveries", "last_arrived_at")
    )


def gaps_after_backfill(
    readings: DataFrame, backfill: DataFrame, fleet: DataFrame
) -> DataFrame:
    """Compare gap count and total duration before and after backfill, for each device with gaps."""
    columns = ["device_id", "event_time", "site"]
    streamed = materialize(readings.select(*columns))
    merged = deduplicate(streamed.unionByName(backfill.select(*columns)))
    width = choose_slice_width(streamed)

    def gap_totals(df: DataFrame, suffix: str) -> tuple[DataFrame, dict[str, Column]]:
        measures = {
            f"n_gaps_{suffix}": count("*"),
            f"gap_seconds_{suffix}": F.sum("gap_seconds"),
        }
        return reading_gaps(df, fleet, slice_width=width), measures

    return combine_counts_by_key(
        ["device_id"], gap_totals(streamed, "before"), gap_totals(merged, "after")
    )
