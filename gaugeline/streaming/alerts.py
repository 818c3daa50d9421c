"""Streaming jobs that turn individual anomalies into actionable alerts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import epoch_micros, compute_watermark
from gaugeline.functions.values import Limits, is_anomaly
from gaugeline.model import LATENESS, UPPER_LIMITS
from gaugeline.operators.cleaning import apply_watermark
from gaugeline.operators.incidents import (
    ALARM_EVIDENCE,
    alarm_changes,
    alarm_evidence,
    anomaly_episodes,
    coincident_anomalies,
)
from gaugeline.operators.rollup import sliding_anomaly_rate
from gaugeline.operators.slices import choose_slice_width
from gaugeline.sources.files import Source
from gaugeline.sources.tables import (
    AppendTable,
    AppendOnlyTable,
    Namespace,
    SnapshotTable,
)
from gaugeline.streaming.sinks import (
    StreamingTable,
    append_stream,
    make_stream_starter,
    read_source_stream,
)

# Values of the alarm state's `role` column, which records why a row is kept for the next batch.
_UNSETTLED = "unsettled"
_CONTEXT = "context"
_LAST_CHANGE = "last_change"


def _create_streaming_table(
    namespace: Namespace,
    name: str,
    source: Source,
    transform: Callable[[DataFrame], DataFrame],
    comment: str,
) -> StreamingTable:
    table = AppendOnlyTable(
        namespace, name, transform(source.stream()).schema, comment, quality="gold"
    )

    def start(every: timedelta | None = None) -> StreamingQuery:
        return append_stream(transform(read_source_stream(source, table)), table, every)

    return StreamingTable(table, start)


def track_anomaly_rate(
    namespace: Namespace,
    clean: Source,
    limits: Limits = UPPER_LIMITS,
    name: str = "anomaly_rate",
) -> StreamingTable:
    """Track each site's anomaly rate over sliding windows, appending results as windows close."""

    def compute_rates(readings_df: DataFrame) -> DataFrame:
        return sliding_anomaly_rate(apply_watermark(readings_df), limits=limits)

    return _create_streaming_table(
        namespace,
        name,
        clean,
        compute_rates,
        "Share of anomalies per site and sliding window",
    )


def track_episodes(
    namespace: Namespace, anomalies: Source, name: str = "anomaly_episodes"
) -> StreamingTable:
    """Track anomaly episodes per device, appending one record for each closed episode."""
    comment = "Closed episodes of anomalies per device"
    return _create_streaming_table(
        namespace, name, anomalies, anomaly_episodes, comment
    )


def track_coincidences(
    namespace: Namespace, anomalies: Source, name: str = "coincident_anomalies"
) -> StreamingTable:
    """Track temperature and vibration anomalies that occur at one site at nearly the same time."""
    comment = "Temperature and vibration anomalies that coincide"
    return _create_streaming_table(
        namespace, name, anomalies, coincident_anomalies, comment
    )


def track_alarms(
    namespace: Namespace,
    clean: Source,
    limits: Limits = UPPER_LIMITS,
    evidence: int = ALARM_EVIDENCE,
    lateness: timedelta = LATENESS,
    name: str = "alarm_transitions",
) -> StreamingTable:
    """Raise or clear each device's alarm after ``evidence`` consecutive finalized readings.

    A reading is finalized once the watermark (the latest event time minus ``lateness``) reaches
    it. Late readings that arrive at or behind the watermark are dropped.
    """
    columns = [
        "device_id",
        "event_time",
        "reading_value",
        is_anomaly(limits).alias("anomalous"),
        lit(_UNSETTLED).alias("role"),
    ]
    template_df = clean.read().select(columns)
    comment = "Alarms raised and cleared per device"
    table = AppendTable(
        namespace, name, alarm_changes(template_df).schema, comment, quality="gold"
    )
    state = SnapshotTable(
        namespace, f"{name}_state", template_df.schema, "What the alarms still need"
    )
    processor = _AlarmBatchProcessor(table, state, evidence, lateness)
    return StreamingTable(
        table,
        make_stream_starter(clean, lambda df: df.select(columns), state, processor),
        state,
    )


@dataclass(frozen=True)
class _AlarmBatchProcessor:
    """Processes one micro-batch of the alarm stream.

    Streaming state keyed by device would send a high-volume device's entire backlog to one task.
    To avoid that skew, each batch is processed in time slices and the state is stored in a table:
    the pending readings, each device's last few finalized readings, and its latest transition.
    """

    transitions: AppendTable
    state: SnapshotTable
    evidence: int
    lateness: timedelta

    def __call__(self, batch_df: DataFrame, label: str) -> None:
        """Write the batch's transitions, then the state. Both writes are idempotent on replay."""
        if self.state.has(label):
            return
        event_micros = epoch_micros("event_time")
        role = col("role")
        state_df = self.state.read()
        prev_watermark = self._mark(state_df)
        is_new = lit(True) if prev_watermark is None else event_micros > prev_watermark
        combined_df = state_df.unionByName(batch_df.filter(is_new))
        watermark = self._mark(combined_df)
        if watermark is None:
            return

        finalized_df = combined_df.filter(
            (role != _LAST_CHANGE) & (event_micros <= watermark)
        )
        alarms_df = state_df.filter(role == _LAST_CHANGE)
        slice_width = choose_slice_width(combined_df)
        evidence_df = (
            alarm_evidence(finalized_df, self.evidence, slice_width)
            .filter(is_new)
            .unionByName(alarms_df)
        )
        self.transitions.append(
            alarm_changes(evidence_df, slice_width).filter(is_new), label
        )

        transitions_df = self.transitions.appended(label).withColumns(
            {"anomalous": col("transition") == "raised", "role": lit(_LAST_CHANGE)}
        )
        self.state.replace(
            combined_df.filter(event_micros > watermark)
            .unionByName(
                _get_latest_rows(finalized_df, self.evidence).withColumn(
                    "role", lit(_CONTEXT)
                )
            )
            .unionByName(
                _get_latest_rows(
                    alarms_df.unionByName(transitions_df.drop("transition")), 1
                )
            ),
            label,
        )

    def _mark(self, df: DataFrame) -> int | None:
        """Return the watermark in epoch microseconds. The state always holds the latest reading."""
        watermark = compute_watermark(F.max("event_time"), self.lateness)
        return df.agg(epoch_micros(watermark)).first()[0]


def _get_latest_rows(df: DataFrame, rows_per_device: int) -> DataFrame:
    row_num = row_number().over(
        Window.partitionBy("device_id").orderBy(desc("event_time"))
    )
    return (
        df.withColumn("age", row_num).filter(col("age") <= rows_per_device).drop("age")
    )
