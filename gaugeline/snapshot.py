"""Point-in-time view of the three layers for reporting, with pruning of old partitions."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from gaugeline.functions.times import HOUR, MINUTE
from gaugeline.operators import reports


@dataclass(frozen=True)
class Snapshot:
    """Point-in-time view of the layers, used as input to the reports.

    Attributes:
        clean: All clean readings.
        rollup: Per-minute statistics of the readings.
        anomalies: Anomalous readings.
        latencies: Output of :func:`~gaugeline.operators.reports.latency_counts` for the readings.
        ingested_since: Returns the partitions of ``clean`` that may contain readings ingested at
            or after a given time.
    """

    clean: DataFrame
    rollup: DataFrame
    anomalies: DataFrame
    latencies: DataFrame
    ingested_since: Callable[[datetime], DataFrame]

    def report(self, name: str, as_of: datetime | None = None) -> DataFrame:
        """Build the named report from ``REPORTS`` at ``as_of``, which defaults to now."""
        return REPORTS[name](self, as_of or datetime.now(UTC))


REPORTS: dict[str, Callable[[Snapshot, datetime], DataFrame]] = {
    "freshness": lambda snapshot, as_of: reports.freshness(
        snapshot.ingested_since(as_of - 5 * MINUTE), 5, as_of
    ),
    "freshness_overview": lambda snapshot, as_of: reports.overview_from_counts(
        snapshot.ingested_since(as_of - 5 * MINUTE), snapshot.latencies, 5, as_of
    ),
    "throughput": lambda snapshot, as_of: reports.throughput(
        snapshot.ingested_since(as_of - HOUR), as_of
    ),
    "recent_trends": lambda snapshot, as_of: reports.recent_trends(
        snapshot.rollup, as_of=as_of
    ),
    "trend_series": lambda snapshot, as_of: reports.trend_series(
        snapshot.rollup, as_of=as_of
    ),
    "recent_anomalies": lambda snapshot, as_of: reports.recent_anomalies(
        snapshot.anomalies, as_of=as_of
    ),
    "anomaly_feed": lambda snapshot, as_of: reports.anomaly_feed(
        snapshot.anomalies, as_of=as_of
    ),
    "anomalies_by_sensor": lambda snapshot, as_of: reports.anomalies_by_sensor(
        snapshot.anomalies, as_of=as_of
    ),
}
