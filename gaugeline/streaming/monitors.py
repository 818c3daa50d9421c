"""Streaming queries that maintain the pipeline's monitoring tables."""

from datetime import datetime, timedelta
from threading import Lock, Thread
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import HOUR, MINUTE, Time, period_number
from gaugeline.model import RAW_FIELDS
from gaugeline.operators.cleaning import (
    with_ingest_lag,
    latest_per_device,
    normalize_types,
    with_ingestion_time,
)
from gaugeline.operators.delivery import quality_counts
from gaugeline.operators.latency import (
    build_lag_sketches,
    merge_lag_sketches,
    with_lag_percentiles,
)
from gaugeline.operators.quality import drop_invalid
from gaugeline.operators.silence import (
    compute_activity_intervals,
    merge_activity_intervals,
    find_activity_gaps,
)
from gaugeline.sources.files import Source
from gaugeline.sources.tables import Namespace, SnapshotTable
from gaugeline.streaming.sinks import StreamingTable, make_stream_starter

# Tables with a row per arrival minute are partitioned by this column (hours since the Unix epoch),
# so that a micro-batch rewrites only the affected partitions.
ARRIVAL_HOUR_COLUMN = "arrival_hour"


def _with_arrival_hour(df: DataFrame) -> DataFrame:
    return df.withColumn(ARRIVAL_HOUR_COLUMN, period_number("arrival_minute", HOUR))


def track_quality(
    namespace: Namespace, raw: Source, name: str = "quality_metrics"
) -> StreamingTable:
    """Track rule failures per site and arrival minute.

    Each batch's counts are added to the stored counts exactly once. The query is stateless, so
    late deliveries are always counted.
    """

    def compute_counts(raw_df: DataFrame) -> DataFrame:
        return _with_arrival_hour(quality_counts(normalize_types(raw_df)))

    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        key_columns = ["site", "arrival_minute", ARRIVAL_HOUR_COLUMN]
        sums = [
            F.sum(column).alias(column)
            for column in updates_df.columns
            if column not in key_columns
        ]
        return existing_df.unionByName(updates_df).groupBy(*key_columns).agg(*sums)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(compute_counts(batch_df), merge_counts, label)

    comment = "Quality rule failures per site and arrival minute"
    table = SnapshotTable(
        namespace, name, compute_counts(raw.read()).schema, comment, ARRIVAL_HOUR_COLUMN
    )
    columns = "device_id", "site", "sensor_type", "event_time", "arrived_at"
    return StreamingTable(
        table,
        make_stream_starter(raw, lambda df: df.select(*columns), table, write_batch),
    )


def track_device_state(
    namespace: Namespace,
    raw: Source,
    clock: Time = "arrived_at",
    name: str = "device_state",
) -> StreamingTable:
    """Upsert each device's latest reading, ignoring older readings, duplicates and replays."""

    def prepare_readings(raw_df: DataFrame) -> DataFrame:
        valid_df = with_ingestion_time(drop_invalid(normalize_types(raw_df)), clock)
        return with_ingest_lag(valid_df.select(*RAW_FIELDS, "ingestion_time"))

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return latest_per_device(existing_df.unionByName(updates_df))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(latest_per_device(batch_df), merge_latest, label)

    comment = "The newest reading of each device"
    table = SnapshotTable(namespace, name, prepare_readings(raw.read()).schema, comment)
    return StreamingTable(
        table, make_stream_starter(raw, prepare_readings, table, write_batch)
    )


def track_lag_percentiles(
    namespace: Namespace, clean: Source, name: str = "lag_percentiles"
) -> StreamingTable:
    """Track lag percentiles per ingestion minute and sensor type, including the current minute.

    Each row stores its ``sketch``, and every batch is merged into the sketches exactly once. The
    query is stateless, so late readings are always counted.
    """

    def with_derived_columns(sketches_df: DataFrame) -> DataFrame:
        return _with_arrival_hour(with_lag_percentiles(sketches_df))

    def merge_sketches(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return with_derived_columns(merge_lag_sketches(existing_df, updates_df))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(
            _with_arrival_hour(build_lag_sketches(batch_df)), merge_sketches, label
        )

    template_df = with_derived_columns(build_lag_sketches(clean.read()))
    comment = "Ingest lag percentiles per minute and sensor type"
    table = SnapshotTable(
        namespace, name, template_df.schema, comment, ARRIVAL_HOUR_COLUMN
    )
    columns = "ingestion_time", "sensor_type", "ingest_lag_ms"
    return StreamingTable(
        table,
        make_stream_starter(clean, lambda df: df.select(*columns), table, write_batch),
    )


def track_silences(
    namespace: Namespace,
    raw: Source,
    patience: timedelta = MINUTE,
    as_of: datetime | None = None,
    name: str = "site_silences",
) -> StreamingTable:
    """Track gaps longer than ``patience`` in each site's deliveries, up to ``as_of``.

    Arrivals are stored as activity intervals. Merging intervals is order-independent and
    idempotent, so late files and replays are safe. Without ``as_of``, ongoing gaps are measured up
    to the current time. While the stream runs they are refreshed several times per ``patience``,
    so an outage of all sites is detected even though no batch arrives.
    """

    def select_arrivals(raw_df: DataFrame) -> DataFrame:
        arrivals_df = raw_df.select("site", "arrived_at")
        return arrivals_df.filter(col("arrived_at") <= as_of) if as_of else arrivals_df

    template_df = compute_activity_intervals(raw.read(), patience)
    intervals_table = SnapshotTable(
        namespace, f"{name}_state", template_df.schema, "When each site was delivering"
    )
    comment = "Ended and ongoing silences per site"
    table = SnapshotTable(
        namespace, name, find_activity_gaps(template_df, patience).schema, comment
    )
    write_lock = Lock()

    def refresh_gaps() -> None:
        with write_lock:
            table.replace(find_activity_gaps(intervals_table.read(), patience, as_of))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with write_lock:
            intervals_df = intervals_table.read().unionByName(
                compute_activity_intervals(batch_df, patience)
            )
            intervals_table.replace(
                merge_activity_intervals(intervals_df, patience), label
            )
        refresh_gaps()

    def refresh_while_active(
        query: StreamingQuery, refresh_interval: timedelta
    ) -> None:
        sleep(refresh_interval.total_seconds())
        while query.isActive:
            refresh_gaps()
            sleep(refresh_interval.total_seconds())

    def start(every: timedelta | None = None) -> StreamingQuery:
        if intervals_table.checkpoint.exists():
            refresh_gaps()
        query = make_stream_starter(raw, select_arrivals, intervals_table, write_batch)(
            every
        )
        if every is not None and as_of is None:
            refresh_args = query, max(every, patience / 4)
            Thread(target=refresh_while_active, args=refresh_args, daemon=True).start()
        return query

    return StreamingTable(table, start, state=intervals_table)
