"""Measure the latency from a raw table append until its rows are visible in each layer."""

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import MILLISECOND, epoch_micros, compute_watermark
from gaugeline.model import LAG_TARGET
from gaugeline.operators.cleaning import normalize_types
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.tables import Table
from gaugeline.streaming.layers import Layers
from gaugeline.streaming.sinks import catch_up

_REPORT_SCHEMA = (
    "flush_no int, n_raw bigint, n_late bigint, n_clean bigint, n_windows bigint, "
    "n_anomalies bigint, clean_p95_ms double, rollup_p95_ms double, anomaly_p95_ms double, "
    "target_met boolean"
)
_POLL_SECONDS = 0.05


class _VisibilityPoller:
    """Records when each new file first appears in a table snapshot."""

    def __init__(self, table: Table):
        self._table = table
        self._known = set(table.read().inputFiles())
        self._sightings: list[tuple[float, set[str]]] = []

    def look(self) -> None:
        if new_files := set(self._table.read().inputFiles()) - self._known:
            self._known |= new_files
            self._sightings.append((time.monotonic(), new_files))

    def added(self, start_time: float) -> tuple[int, float | None]:
        """Return the new row count and p95 visibility latency in ms since ``start_time``."""
        reader = self._table.spark.read.schema(self._table.schema)
        counts = [reader.parquet(*files).count() for _, files in self._sightings]
        n_visible, n_total = 0, sum(counts)
        for (seen_at, _), count in zip(self._sightings, counts):
            n_visible += count
            if 100 * n_visible >= 95 * n_total > 0:
                return n_total, 1000 * (seen_at - start_time)
        return 0, None


class FlushTimer:
    """Appends and times one flush at a time. The layers must have been started on empty tables."""

    def __init__(
        self,
        layers: Layers,
        queries: Sequence[StreamingQuery],
        target: timedelta = LAG_TARGET,
    ):
        self._layers = layers
        self._queries = queries
        self._target_ms = target / MILLISECOND
        self._mark: int | None = None
        self._rows: list[tuple] = []

    def flush(self, raw_df: DataFrame) -> None:
        """Append ``raw_df``, and poll the derived tables until all streams have caught up."""
        layers = self._layers
        input_counts = self._count_and_move_mark(raw_df)
        pollers = [
            _VisibilityPoller(table)
            for table in (layers.clean, layers.rollup, layers.anomalies)
        ]
        layers.raw.append(raw_df)
        appended_at = time.monotonic()
        with ThreadPoolExecutor(1) as pool:
            future, is_done = pool.submit(catch_up, *self._queries), False
            while not is_done:
                is_done = bool(wait([future], _POLL_SECONDS).done)
                for poller in pollers:
                    poller.look()
            future.result()
        output_counts, lags = zip(*(poller.added(appended_at) for poller in pollers))
        target_met = all(lag is None or lag < self._target_ms for lag in lags)
        self._rows.append(
            (len(self._rows) + 1, *input_counts, *output_counts, *lags, target_met)
        )

    def report(self) -> DataFrame:
        """Return each flush's raw and late row counts, and rows added and p95 latency per table."""
        return create_literal_df(self._layers.clean.spark, self._rows, _REPORT_SCHEMA)

    def _count_and_move_mark(self, raw_df: DataFrame) -> tuple[int, int]:
        policy = self._layers.settings.cleaning
        watermark = lit(self._mark).cast("long")
        event_time = when(policy.admits(), col("event_time"))
        is_late = isnotnull("device_id") & (epoch_micros(event_time) <= watermark)
        next_watermark = greatest(
            watermark,
            epoch_micros(compute_watermark(F.max(event_time), policy.lateness)),
        )
        stats_df = normalize_types(raw_df).agg(
            F.count("*"), count_if(is_late), next_watermark
        )
        n_raw, n_late, self._mark = stats_df.first()
        return n_raw, n_late
