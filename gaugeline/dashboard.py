"""Datasets for the operations dashboard, materialized as tables that any BI tool can read."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from gaugeline.parallel import run_in_parallel
from gaugeline.snapshot import Snapshot
from gaugeline.sources.tables import Namespace, SnapshotTable

_DISPLAYED_VIEWS = (
    "freshness_overview",
    "throughput",
    "trend_series",
    "anomaly_feed",
    "anomalies_by_sensor",
)


class Dashboard:
    """Five small tables named ``<prefix>_<report>``, overwritten on every refresh."""

    def __init__(self, namespace: Namespace, prefix: str = "dashboard"):
        self._namespace, self._prefix = namespace, prefix
        self.tables: dict[str, SnapshotTable] = {}

    def refresh(self, snapshot: Snapshot, as_of: datetime | None = None) -> None:
        """Recompute all datasets from the same snapshot and ``as_of`` time."""
        as_of = as_of or datetime.now(UTC)

        def write_report(name: str) -> None:
            report_df = snapshot.report(name, as_of)
            if name not in self.tables:
                comment = f"Dashboard data set {name}, as of the last refresh"
                table_name = f"{self._prefix}_{name}"
                self.tables[name] = SnapshotTable(
                    self._namespace, table_name, report_df.schema, comment
                )
            self.tables[name].replace(report_df)

        run_in_parallel(
            self._namespace.spark,
            *(partial(write_report, name) for name in _DISPLAYED_VIEWS),
        )

    def counters(self) -> DataFrame:
        """Return the four summary metrics from the last refresh as a single row."""
        rate_df = self.tables["throughput"].read().select("events_per_second_1m")
        overview_df = self.tables["freshness_overview"].read()
        return overview_df.select(
            "rows_total",
            rate_df.scalar().alias("events_per_second_1m"),
            "e2e_latency_p95_s",
            "seconds_since_last_row",
        )
