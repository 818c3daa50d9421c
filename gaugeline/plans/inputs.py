"""Shared job inputs: raw deliveries and clean readings loaded from a data directory."""

from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, floor, lit

from gaugeline.functions.times import is_usable_epoch
from gaugeline.model import RAW_FIELDS
from gaugeline.operators.cleaning import ON_ARRIVAL, clean_readings, normalize_types
from gaugeline.operators.slices import choose_slice_width
from gaugeline.sources.files import read_input

# A data directory holds historical data, so jobs use these defaults instead of the wall clock:
# the period covered, the as-of time for reports, and the cutoff between an earlier and a later
# batch, or between training and scoring data.
PERIOD_START = datetime(2025, 3, 4, 23, tzinfo=UTC)
PERIOD_LENGTH = timedelta(hours=2)
AS_OF = datetime(2025, 3, 5, 1, 0, 10, tzinfo=UTC)
CUTOFF = datetime(2025, 3, 5, tzinfo=UTC)

# Maximum number of event-time ranges in a scan filter, and the bucket size used to build them.
_MAX_RANGES = 16
_RANGE_SECONDS = 900


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, including duplicates, with event time cast to a timestamp or null."""
    return normalize_types(read_input(spark, data_dir, "raw_readings"))


def readings(
    spark: SparkSession,
    data_dir: str,
    through: str = "status",
    since: datetime | None = None,
    until: datetime | None = None,
    by_time: bool = False,
) -> DataFrame:
    """Return clean, deduplicated readings, using arrival time as the ingestion time.

    Deduplication depends on every field and the event timestamp is a derived column, so Spark
    cannot prune columns or push a time filter down to the scan automatically.

    Args:
        spark: The Spark session.
        data_dir: The input data directory.
        through: The last raw field to select. Later fields are not read, as they only break
            ties between deliveries that match on all earlier fields.
        since: Inclusive lower bound on event time.
        until: Exclusive upper bound on event time.
        by_time: Whether to cluster large outputs by time range, useful when writing to a table.
    """
    fields = RAW_FIELDS[: RAW_FIELDS.index(through) + 1]
    raw_df = read_input(spark, data_dir, "raw_readings").select(
        *fields, "event_time", "arrived_at"
    )
    event_time = col("event_time")
    in_range = lit(True)
    # Push down slightly wider bounds in epoch seconds, then apply exact bounds to the timestamp.
    if since:
        raw_df = raw_df.filter(event_time >= since.timestamp() - 1)
        in_range = in_range & (event_time >= since)
    if until:
        raw_df = raw_df.filter(event_time < until.timestamp() + 1)
        in_range = in_range & (event_time < until)
    return clean_readings(raw_df, ON_ARRIVAL, only=in_range, by_time=by_time)


def read_ingestions_since(
    spark: SparkSession, data_dir: str, start: datetime
) -> DataFrame:
    """Return the device ID and timestamps of readings first delivered at or after ``start``.

    The first scan filters on arrival time to find event-time buckets with recent deliveries.
    The second reads every delivery in those buckets, so redeliveries of old readings are
    excluded without scanning or shuffling the full history.
    """
    event_time = col("event_time")
    raw_df = read_input(spark, data_dir, "raw_readings").select(
        "device_id", event_time, "arrived_at"
    )
    recent_df = raw_df.filter(
        (col("arrived_at") >= start) & is_usable_epoch(event_time)
    )
    # Safe to collect: the valid epoch range bounds the number of buckets.
    buckets = sorted(
        recent_df.agg(collect_set(floor(event_time / _RANGE_SECONDS))).first()[0]
    )
    largest_gaps = sorted(pairwise(buckets), key=lambda pair: pair[0] - pair[1])[
        : _MAX_RANGES - 1
    ]
    gap_bounds = [
        bound
        for lower, upper in largest_gaps
        if upper > lower + 1
        for bound in (lower, upper)
    ]
    range_bounds = sorted([*buckets[:1], *gap_bounds, *buckets[-1:]])
    scan_filter = lit(False)
    for first, last in zip(range_bounds[::2], range_bounds[1::2]):
        scan_filter |= event_time.between(
            first * _RANGE_SECONDS - 1, (last + 1) * _RANGE_SECONDS + 1
        )
    return clean_readings(raw_df.filter(scan_filter), ON_ARRIVAL).filter(
        col("ingestion_time") >= start
    )


def choose_input_slice_width(spark: SparkSession, data_dir: str) -> timedelta:
    """Choose a slice width that distributes the highest-volume device across enough tasks."""
    return choose_slice_width(deliveries(spark, data_dir))


def split_by_arrival(df: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split ``df`` into batches by arrival time at the ascending ``cutoffs``.

    A row that arrives exactly at a cutoff belongs to the later batch.
    """
    arrived_at = col("arrived_at")
    remaining_dfs = [df, *(df.filter(arrived_at >= cutoff) for cutoff in cutoffs)]
    return [
        *(
            batch_df.filter(arrived_at < cutoff)
            for batch_df, cutoff in zip(remaining_dfs, cutoffs)
        ),
        remaining_dfs[-1],
    ]
