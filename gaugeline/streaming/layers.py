"""Medallion pipeline: raw deliveries, clean readings, and the derived rollup and anomalies.

::

    raw --> clean (silver) --+--> rollup (gold)
                             +--> anomalies (gold)
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import MINUTE, SECOND
from gaugeline.functions.values import Limits
from gaugeline.model import EVENT_DATE, LATENESS, UPPER_LIMITS
from gaugeline.operators.anomalies import detect_anomalies
from gaugeline.operators.cleaning import (
    ON_PROCESSING,
    CleaningPolicy,
    to_valid_readings,
    apply_watermark,
    clean_readings,
    distinct_deliveries,
    deduplicate_micro_batch,
    normalize_types,
    finalized_time_range,
)
from gaugeline.operators.metrics import combine_counts_by_key, with_event_date
from gaugeline.operators.rollup import SERIES_KEY, window_rollup
from gaugeline.operators.stretches import TimeRangePartitioner, choose_time_partitioner
from gaugeline.session import is_local
from gaugeline.sources.files import Source
from gaugeline.sources.tables import AppendTable, AppendOnlyTable, Namespace, Table
from gaugeline.streaming.bursts import LargeBatchTracker
from gaugeline.streaming.progress import (
    CheckpointProgress,
    read_backlog,
    read_checkpoint_progress,
)
from gaugeline.streaming.rule_counts import wrap_with_rule_counts, open_rule_count_table
from gaugeline.streaming.sinks import (
    append_idempotent,
    append_stream,
    parse_batch_id,
    feeding,
    await_queries,
    read_source_stream,
    for_each_batch,
    keep_running,
    stop_streams,
)


@dataclass(frozen=True)
class TableNames:
    """Names of the derived tables within their schema."""

    clean: str = "sensor_readings_clean"
    rollup: str = "sensor_minute_agg"
    anomalies: str = "sensor_anomalies"
    rule_counts: str = "rule_counts"


@dataclass(frozen=True)
class LayerSettings:
    """Configuration for the pipeline layers.

    Attributes:
        cleaning: Policy for turning raw deliveries into clean readings.
        limits: Upper limit per sensor type.
        window: Duration of a rollup window.
        raw_options: Options for the raw file stream, such as ``maxBytesPerTrigger``.
        burst_bytes: Minimum size at which a running stream's micro-batch is pre-scanned for keys
            that can bypass the state store. For smaller batches the scan costs more than it saves.
    """

    cleaning: CleaningPolicy = ON_PROCESSING
    limits: Limits = field(default_factory=lambda: UPPER_LIMITS)
    window: timedelta = MINUTE
    raw_options: Mapping[str, str] = field(default_factory=dict)
    burst_bytes: int = 2**21


def stream_rollup(
    clean_df: DataFrame, window_size: timedelta = MINUTE, lateness: timedelta = LATENESS
) -> DataFrame:
    """Aggregate a stream by window, emitting each once when the watermark reaches its end."""
    return window_rollup(apply_watermark(clean_df, lateness), window_size)


def open_clean_table(
    namespace: Namespace, like: DataFrame, name: str = TableNames.clean
) -> AppendTable:
    """Open the clean table, creating it with the schema of ``like`` if missing."""
    comment = "One typed, valid reading per device and event time"
    return AppendTable(namespace, name, like.schema, comment, quality="silver")


def _get_initial_load_size(
    source: Source, table: Table, every: timedelta | None
) -> int | None:
    """Return the source row count for a new ``availableNow`` stream on a cluster, else None."""
    if (
        every is not None
        or is_local(table.spark)
        or read_checkpoint_progress(table).n_branches
    ):
        return None
    return source.read().count()


class Layers:
    """Manages the three tables derived from a raw table, and the streams between them.

    Missing tables are created and existing ones are never replaced. Progress is checkpointed, so a
    run resumes where the last one stopped, with its deduplication state and open windows. The gold
    tables are partitioned by event date, so reports scan only the last day or two of files.
    ``rule_counts`` holds running pass and fail counts for the clean table's quality rules.
    """

    def __init__(
        self,
        namespace: Namespace,
        raw: Source,
        settings: LayerSettings | None = None,
        names: TableNames | None = None,
    ):
        names = names or TableNames()
        self.settings = settings or LayerSettings()
        self.raw = raw
        raw_df = raw.template() if isinstance(raw, AppendTable) else raw.read()
        clean_df = clean_readings(raw_df, self.settings.cleaning)
        self.clean = open_clean_table(namespace, clean_df, names.clean)
        self.rule_counts = open_rule_count_table(namespace, names.rule_counts)

        def open_gold_table(
            name: str, template_df: DataFrame, comment: str
        ) -> AppendOnlyTable:
            schema = with_event_date(template_df).schema
            return AppendOnlyTable(
                namespace, name, schema, comment, EVENT_DATE, quality="gold"
            )

        self.rollup = open_gold_table(
            names.rollup,
            window_rollup(clean_df),
            "Statistics per closed window, site and type",
        )
        self.anomalies = open_gold_table(
            names.anomalies,
            detect_anomalies(clean_df),
            "Readings labelled ALERT or above a limit",
        )

    def start_clean(self, every: timedelta | None = None) -> StreamingQuery:
        """Stream new raw rows into the clean table, and update the quality rule counts."""
        policy = self.settings.cleaning
        progress = read_checkpoint_progress(self.clean)
        backlog_range, backlog_partitioner = self._settle_backlog(progress, every)
        tracker = self._bursts(progress, every)

        def append_valid(df: DataFrame, label: str) -> None:
            append_idempotent(self.clean, to_valid_readings(df, policy), label)

        append_and_count = wrap_with_rule_counts(
            append_valid, policy.rules, self.rule_counts
        )

        def write_batch(batch_df: DataFrame, label: str) -> None:
            finalized_range, partitioner = (
                tracker.settle(parse_batch_id(label))
                if tracker
                else (backlog_range, backlog_partitioner)
            )
            append_and_count(
                (
                    deduplicate_micro_batch(batch_df, policy, partitioner)
                    if finalized_range
                    else batch_df
                ),
                label,
            )

        raw_df = read_source_stream(self.raw, self.clean, **self.settings.raw_options)
        bounds = tracker.bounds() if tracker else backlog_range
        deduplicated_df = distinct_deliveries(
            raw_df, policy, bounds, progress.watermark
        )
        load_size = (
            _get_initial_load_size(self.raw, self.clean, every)
            if backlog_range
            else None
        )
        return for_each_batch(
            deduplicated_df, self.clean, write_batch, every, load_size
        )

    def start_rollup(self, every: timedelta | None = None) -> StreamingQuery:
        """Stream new clean rows into the rollup table."""
        lateness = self.settings.cleaning.lateness
        rollup_df = stream_rollup(
            read_source_stream(self.clean, self.rollup), self.settings.window, lateness
        )
        load_size = _get_initial_load_size(self.clean, self.rollup, every)
        return append_stream(with_event_date(rollup_df), self.rollup, every, load_size)

    def start_anomalies(self, every: timedelta | None = None) -> StreamingQuery:
        """Stream new clean rows into the anomaly table."""
        anomalies_df = detect_anomalies(
            read_source_stream(self.clean, self.anomalies), self.settings.limits
        )
        return append_stream(with_event_date(anomalies_df), self.anomalies, every)

    def drain_clean(self) -> None:
        """Bring the clean table up to date."""
        if feeding(self.clean):
            raise RuntimeError(f"a stream is already feeding {self.clean.name}")
        await_queries(self.start_clean())

    def drain(self) -> None:
        """Bring all three tables up to date."""
        self.drain_clean()
        await_queries(self.start_rollup(), self.start_anomalies())

    def keep_running(self, every: timedelta = SECOND) -> None:
        """Keep all three tables up to date indefinitely, until the streams are stopped."""
        self.drain_clean()
        starters = self.start_clean, self.start_rollup, self.start_anomalies
        keep_running(*(partial(start, every) for start in starters))

    @contextmanager
    def running(self, every: timedelta = SECOND) -> Iterator[list[StreamingQuery]]:
        """Run all three streams for the duration of a ``with`` block.

        Yields the queries, upstream first. The backlog is cleaned beforehand so that the rollup
        reads it in a single batch and drops none of it as late data.
        """
        self.drain_clean()
        try:
            yield [
                self.start_clean(every),
                self.start_rollup(every),
                self.start_anomalies(every),
            ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop any streams that write to the three tables."""
        stop_streams(self.clean, self.rollup, self.anomalies)

    def reset(self, keep_raw: bool = False) -> None:
        """Stop the streams, truncate the tables, and clear checkpoints and streaming state.

        With ``keep_raw`` the next run rebuilds the derived tables from all raw rows. If a reset
        is interrupted, run it again.
        """
        tables = [self.anomalies, self.rollup, self.clean, self.rule_counts]
        if not keep_raw:
            if not isinstance(self.raw, AppendTable):
                raise ValueError(
                    "the raw rows are not ours to empty; reset with keep_raw=True"
                )
            tables.append(self.raw)
        stop_streams(*tables)
        for table in tables:
            table.clear()

    def rebuild(self, settings: LayerSettings) -> None:
        """Fully refresh all three tables from the raw rows, using the new ``settings``."""
        self.reset(keep_raw=True)
        self.settings = settings
        self.drain()

    def expire(self, cutoff: datetime) -> dict[str, int]:
        """Delete rows older than ``cutoff``: raw rows by arrival time, clean rows by event time.

        The gold tables keep all their rows, and the streams resume unaffected. The backlog is
        processed first, so no row expires unprocessed. Only rows that this process appended are
        deleted. Returns the number of other rows past the cutoff in each layer.
        """
        if not isinstance(self.raw, AppendTable):
            raise ValueError("the raw rows are not ours to delete")
        self.drain()
        return {
            "raw": self.raw.expire("arrived_at", cutoff),
            "clean": self.clean.expire("event_time", cutoff),
        }

    def row_counts(self) -> dict[str, int]:
        """Return the number of stored rows in each layer."""
        layers = {
            "raw": self.raw,
            "clean": self.clean,
            "rollup": self.rollup,
            "anomalies": self.anomalies,
        }
        count_specs = [
            (table.read(), {name: count("*")}) for name, table in layers.items()
        ]
        return combine_counts_by_key([], *count_specs).first().asDict()

    def reconcile(self) -> DataFrame:
        """Return each layer's row counts per site and sensor type."""
        row_count = count("*")
        return combine_counts_by_key(
            SERIES_KEY,
            (self.raw.read(), {"n_raw": row_count}),
            (self.clean.read(), {"n_clean": row_count}),
            (
                self.rollup.read(),
                {"n_windows": row_count, "n_rolled_up": F.sum("n_readings")},
            ),
            (self.anomalies.read(), {"n_anomalies": row_count}),
        )

    def _settle_backlog(
        self, progress: CheckpointProgress, every: timedelta | None
    ) -> tuple[range | None, TimeRangePartitioner | None]:
        """Return the event-time range that needs no state in this run, and its partitioner.

        The range is None if the query plan has no branch that bypasses the state store.
        """
        if progress.n_branches == 1:
            return None, None
        is_single_batch = every is None and not self.settings.raw_options
        backlog_df = (
            read_backlog(self.raw, self.clean, progress) if is_single_batch else None
        )
        if backlog_df is None:
            return range(0), None
        finalized_range = finalized_time_range(
            backlog_df, self.settings.cleaning, progress.watermark
        )
        return finalized_range, (
            choose_time_partitioner(normalize_types(backlog_df))
            if finalized_range
            else None
        )

    def _bursts(
        self, progress: CheckpointProgress, every: timedelta | None
    ) -> LargeBatchTracker | None:
        """Return a tracker that finds each batch's finalized time range, or None if unsupported.

        Requires a long-running stream that reads whole appends and can bypass the state store.
        """
        settings = self.settings
        reads_whole_appends = (
            isinstance(self.raw, AppendTable) and not settings.raw_options
        )
        if every is None or progress.n_branches == 1 or not reads_whole_appends:
            return None
        return LargeBatchTracker(
            self.raw, self.clean, settings.cleaning, settings.burst_bytes
        )
