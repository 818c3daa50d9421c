"""Manage the tables of a single deployment and the jobs that populate them."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType, TimestampType

from gaugeline.dashboard import Dashboard
from gaugeline.functions.values import Limits, limit_map
from gaugeline.history import LayerHistory
from gaugeline.model import UPPER_LIMITS
from gaugeline.operators.cleaning import CleaningPolicy
from gaugeline.operators.quality import DEFAULT_RULES, CLOCK_NOT_AHEAD, CLOCK_NOT_BEHIND
from gaugeline.snapshot import Snapshot
from gaugeline.sources.files import INPUT_SCHEMAS, LandingFolder
from gaugeline.sources.tables import AppendTable, Namespace, SnapshotTable
from gaugeline.streaming import alerts, monitors
from gaugeline.streaming.landing import RAW_TABLE, JsonIngest, create_raw_table
from gaugeline.streaming.layers import Layers, LayerSettings
from gaugeline.streaming.sinks import StreamingTable

_ARRIVAL_FIELD = StructField(
    "arrived_at", TimestampType(), metadata={"comment": "When the row landed"}
)


@dataclass(frozen=True)
class Settings:
    """Deployment settings persisted between runs.

    Attributes:
        limits: Upper limit per sensor type.
        guard_clocks: Whether to reject readings whose event time is more than a minute after, or
            more than a day before, their arrival time. Rejected readings remain in the raw table.
    """

    limits: Limits = field(default_factory=lambda: dict(UPPER_LIMITS))
    guard_clocks: bool = False

    def for_layers(self) -> LayerSettings:
        """Convert to layer settings for a raw table that has an ``arrived_at`` column."""
        rules = (
            (*DEFAULT_RULES, CLOCK_NOT_AHEAD, CLOCK_NOT_BEHIND)
            if self.guard_clocks
            else DEFAULT_RULES
        )
        return LayerSettings(
            CleaningPolicy(first_by=["arrived_at"], rules=rules), self.limits
        )


class Deployment:
    """A namespace's raw table and all downstream tables. Missing layers are created.

    Raw rows carry their arrival time, and clean rows are stamped with the processing time. A new
    deployment persists ``initial_settings``. After that only :meth:`rebuild` changes them, so a
    table never mixes rows computed with different limits.
    """

    def __init__(
        self,
        namespace: Namespace,
        raw_name: str = RAW_TABLE,
        initial_settings: Settings | None = None,
    ):
        self._namespace = namespace
        self._raw_name = raw_name
        schema = StructType.fromDDL("limits map<string, double>, guard_clocks boolean")
        self._stored = SnapshotTable(
            namespace, "settings", schema, "Limits and clock guard"
        )
        if self._stored.read().isEmpty():
            self._store(initial_settings or Settings())
        self.settings = Settings(*self._stored.read().first())
        self.raw = create_raw_table(namespace, raw_name, [_ARRIVAL_FIELD])
        self.layers = Layers(namespace, self.raw, self.settings.for_layers())
        self.dashboard = Dashboard(namespace)

    def ingest(self, landing_dir: str) -> JsonIngest:
        """Build the job that ingests JSON Lines files from ``landing_dir`` into the raw table."""
        source = LandingFolder(self._namespace.spark, landing_dir, stamped=True)
        return JsonIngest(self._namespace, source, self._raw_name)

    def feeds(self) -> list[StreamingTable]:
        """Return the monitoring and alerting streams."""
        namespace, layers = self._namespace, self.layers
        return [
            monitors.track_quality(namespace, self.raw),
            monitors.track_device_state(namespace, self.raw),
            monitors.track_silences(namespace, self.raw),
            monitors.track_lag_percentiles(namespace, layers.clean),
            alerts.track_anomaly_rate(namespace, layers.clean, layers.settings.limits),
            alerts.track_alarms(namespace, layers.clean, layers.settings.limits),
            alerts.track_episodes(namespace, layers.anomalies),
            alerts.track_coincidences(namespace, layers.anomalies),
        ]

    def snapshot(self) -> Snapshot:
        """Return a reporting snapshot of the layers, including all compactions and backfills."""
        return self._history().snapshot()

    def refresh_dashboard(self, as_of: datetime | None = None) -> DataFrame:
        """Refresh the dashboard tables and return the summary metrics."""
        self.dashboard.refresh(self.snapshot(), as_of)
        return self.dashboard.counters()

    def compact(self) -> None:
        """Compact newly streamed readings into a few files per date for reporting."""
        self._history().compact()

    def expire(self, cutoff: datetime) -> dict[str, int]:
        """Compact, then expire streamed rows older than ``cutoff`` using :meth:`Layers.expire`.

        Expired readings remain available to reports in the history tables, until a rebuild
        recomputes those tables from the remaining raw rows.
        """
        self.layers.drain()
        self.compact()
        return self.layers.expire(cutoff)

    def backfill(self, uploads_df: DataFrame) -> None:
        """Merge readings uploaded from device logs, and persist them so a rebuild can replay them."""
        self._uploads().append(uploads_df)
        self._history().backfill(uploads_df)

    def rebuild(self, settings: Settings | None = None) -> None:
        """Persist ``settings``, if given, and recompute derived tables from raw rows and uploads."""
        self.reset(keep_raw=True)
        self.settings = settings or self.settings
        self._store(self.settings)
        self.layers.settings = self.settings.for_layers()
        self.layers.drain()
        if not (uploads_df := self._uploads().read()).isEmpty():
            self._history().backfill(uploads_df)

    def reset(self, keep_raw: bool = False) -> None:
        """Truncate all derived tables, plus the raw and upload tables unless ``keep_raw`` is set."""
        for stream in self.feeds():
            stream.reset()
        self._history().clear()
        self.layers.reset(keep_raw)
        if not keep_raw:
            self._uploads().clear()

    def _history(self) -> LayerHistory:
        # Reopen on every call, because other processes may also compact and backfill.
        return LayerHistory(self._namespace, self.layers)

    def _uploads(self) -> AppendTable:
        schema = StructType.fromDDL(INPUT_SCHEMAS["backfill_readings"])
        comment = "Readings from device logs as uploaded"
        return AppendTable(
            self._namespace, "uploaded_readings", schema, comment, quality="bronze"
        )

    def _store(self, settings: Settings) -> None:
        limits = limit_map(settings.limits).alias("limits")
        guard_clocks = lit(settings.guard_clocks).alias("guard_clocks")
        self._stored.replace(
            self._namespace.spark.range(1, numPartitions=1).select(limits, guard_clocks)
        )
