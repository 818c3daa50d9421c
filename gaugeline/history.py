"""History tables partitioned by event date, and the jobs that maintain them.

The streams append many small files and never update a closed one-minute window. These jobs compact
the clean readings into a few large files, merge late device uploads, and recompute the derived
tables. Each job overwrites only the affected date partitions and is safe to rerun after an
interruption. The streams' own files are never modified, so no stream reprocesses a row.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_seconds
from pyspark.sql.types import StructType

from gaugeline.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    utc_date,
    compute_watermark,
)
from gaugeline.functions.values import Limits
from gaugeline.model import EVENT_DATE, READING_KEY, UPPER_LIMITS
from gaugeline.operators.anomalies import detect_anomalies
from gaugeline.operators.backfill import KEPT, latest_uploads, upsert_uploads
from gaugeline.operators.metrics import with_event_date
from gaugeline.operators.reports import latency_counts
from gaugeline.operators.rollup import ROLLUP_KEY, window_rollup
from gaugeline.operators.sieve import apply_bloom_filter
from gaugeline.parallel import run_in_parallel
from gaugeline.snapshot import Snapshot
from gaugeline.sources.scratch import materialize
from gaugeline.sources.tables import APPEND_HOUR, Namespace, SnapshotTable
from gaugeline.streaming.layers import Layers

_PROGRESS_SCHEMA = "hour bigint, n_appends bigint, closed_before_s bigint"


def _repartition_by_time(readings_df: DataFrame) -> DataFrame:
    """Range-partition into evenly sized files, one time range each. Spark coalesces small ones."""
    partitioned_df = readings_df.repartitionByRange(*READING_KEY)
    return partitioned_df.sortWithinPartitions(EVENT_DATE, "event_time")


class ReadingHistory:
    """Clean readings partitioned by event date. ``origin`` identifies backfilled rows."""

    def __init__(
        self, namespace: Namespace, like: DataFrame, name: str = "reading_history"
    ):
        comment = "Clean readings by event date"
        self.table = SnapshotTable(
            namespace,
            name,
            self._as_stored(like).schema,
            comment,
            EVENT_DATE,
            quality="silver",
        )

    def load(self, readings_df: DataFrame) -> None:
        """Overwrite the date partitions present in ``readings_df``, without repartitioning it."""
        self.table.replace(self._as_stored(readings_df))

    def compact_from(self, clean_df: DataFrame) -> list[str]:
        """Insert readings not yet in the table, and return the dates present in ``clean_df``.

        Partitions with new readings are compacted into a few files. Existing readings are not
        updated, so backfill corrections are preserved.
        """
        new_df = self._as_stored(clean_df)
        dates = changed_dates = self.table.partitions_of(new_df)
        existing_df = self.table.read(dates)
        if not existing_df.isEmpty():
            new_df = materialize(
                new_df.join(existing_df, list(READING_KEY), "left_anti")
            )
            changed_dates = self.table.partitions_of(new_df)
        if changed_dates:
            self.table.replace(
                _repartition_by_time(self.table.read(changed_dates).unionByName(new_df))
            )
        return dates

    def merge_backfill(self, backfill_df: DataFrame) -> list[str]:
        """Upsert uploaded readings by device and time, and return the affected dates."""
        uploads_df = materialize(with_event_date(latest_uploads(backfill_df)))
        dates = self.table.partitions_of(uploads_df)
        self.table.replace(upsert_uploads(self.table.read(dates), uploads_df))
        return dates

    @staticmethod
    def _as_stored(readings_df: DataFrame) -> DataFrame:
        return with_event_date(readings_df.withColumn("origin", lit(KEPT)))


class RollupHistory:
    """Per-minute rollup of a :class:`ReadingHistory`, including windows that are still open."""

    def __init__(
        self,
        namespace: Namespace,
        reading_history: ReadingHistory,
        name: str = "rollup_history",
    ):
        self._readings = reading_history.table
        schema = self._roll_up(self._readings.read()).schema
        comment = "Statistics per minute, site and sensor type, by event date"
        self.table = SnapshotTable(
            namespace, name, schema, comment, EVENT_DATE, quality="gold"
        )

    def rebuild(self, dates: list[str] | None = None) -> None:
        """Recompute the rollup from the stored readings for ``dates`` (default: all dates)."""
        self.table.replace(self._roll_up(self._readings.read(dates)))

    def repair(self, backfill_df: DataFrame) -> None:
        """Recompute the groups affected by ``backfill_df``, and delete any that become empty.

        Run this before the backfill is merged into the readings. A correction may change a
        reading's site or sensor type, and only the old row identifies its previous group.
        """
        uploads_df = materialize(with_event_date(latest_uploads(backfill_df)))
        dates = self.table.partitions_of(uploads_df)
        existing_df = self._readings.read(dates).drop("origin")
        reading_keys = list(READING_KEY)
        group_keys = list(ROLLUP_KEY)

        def with_window_start(df: DataFrame) -> DataFrame:
            return df.withColumn("window_start", floor_time("event_time", MINUTE))

        def filter_and_union_uploads(
            how: str, keys_df: DataFrame, keys: list[str]
        ) -> DataFrame:
            candidates_df = apply_bloom_filter(
                with_window_start(existing_df), keys_df, keys
            )
            return candidates_df.join(uploads_df, reading_keys, how).unionByName(
                with_window_start(uploads_df)
            )

        changed_groups_df = materialize(
            filter_and_union_uploads("left_semi", uploads_df, reading_keys)
            .select(*group_keys)
            .distinct()
        )
        merged_df = filter_and_union_uploads("left_anti", changed_groups_df, group_keys)
        recomputed_df = self._roll_up(merged_df).join(
            changed_groups_df, group_keys, "left_semi"
        )
        unchanged_df = self.table.read(dates).join(
            changed_groups_df, group_keys, "left_anti"
        )
        self.table.replace(unchanged_df.unionByName(recomputed_df))

    @staticmethod
    def _roll_up(readings_df: DataFrame) -> DataFrame:
        return with_event_date(window_rollup(readings_df))


class History:
    """Readings partitioned by event date, with derived rollup, anomaly and latency count tables."""

    def __init__(
        self, namespace: Namespace, like: DataFrame, limits: Limits = UPPER_LIMITS
    ):
        def create_gold_table(name: str, df: DataFrame, comment: str) -> SnapshotTable:
            schema = with_event_date(df).schema
            return SnapshotTable(
                namespace, name, schema, comment, EVENT_DATE, quality="gold"
            )

        self.readings = ReadingHistory(namespace, like)
        self._detect = partial(detect_anomalies, limits=limits)
        self._derived = {
            RollupHistory(namespace, self.readings).table: window_rollup,
            create_gold_table(
                "anomaly_history", self._detect(like), "Anomalies by event date"
            ): self._detect,
            create_gold_table(
                "latency_history", latency_counts(like), "Readings per latency"
            ): latency_counts,
        }

    def load(self, readings_df: DataFrame) -> None:
        """Overwrite the date partitions present in ``readings_df`` and recompute derived tables."""
        self.readings.load(readings_df)
        self._derive(self.readings.table.partitions())

    def backfill(self, uploads_df: DataFrame) -> None:
        """Merge uploaded readings, adding missed anomalies and removing any that no longer apply."""
        self._derive(self.readings.merge_backfill(uploads_df))

    def snapshot(self) -> Snapshot:
        """Snapshot the tables, using latency counts to prune dates without recent ingestions."""
        readings_df = self.readings.table.read().drop("origin")
        rollup_df, anomalies_df, latencies_df = (
            table.read() for table in self._derived
        )

        def read_ingested_since(start_time: datetime) -> DataFrame:
            recent_df = latencies_df.filter(col("ingestion_time") >= start_time)
            return readings_df.filter(
                col(EVENT_DATE).isin(self.readings.table.partitions_of(recent_df))
            )

        return Snapshot(
            readings_df, rollup_df, anomalies_df, latencies_df, read_ingested_since
        )

    def clear(self) -> None:
        """Truncate all history tables."""
        for table in (self.readings.table, *self._derived):
            table.clear()

    def _derive(self, dates: list[str]) -> None:
        readings_df = self.readings.table.read(dates)
        writes = [
            partial(
                table.replace, with_event_date(transform(readings_df)), covering=dates
            )
            for table, transform in self._derived.items()
        ]
        run_in_parallel(readings_df.sparkSession, *writes)


class LayerHistory(History):
    """History for the streaming layers. Snapshots include rows streamed since the last compaction."""

    def __init__(self, namespace: Namespace, layers: Layers):
        self._layers = layers
        comment = "How far the clean table is compacted, and which minutes were closed by then"
        schema = StructType.fromDDL(_PROGRESS_SCHEMA)
        self._progress = SnapshotTable(
            namespace, "compaction_progress", schema, comment
        )
        # Progress is written last and read first, so the tables are never behind it.
        self._reached = self._read_progress()
        super().__init__(namespace, layers.clean.template(), layers.settings.limits)

    def compact(self) -> None:
        """Compact rows appended since the last compaction. Safe to run while streams are active."""
        hour, n_appends = position = self._layers.clean.position()
        if position == self._reached[:2]:
            return
        new_df = self._streamed_since().drop(APPEND_HOUR)
        self._derive(self.readings.compact_from(new_df))
        watermark = compute_watermark(
            F.max("event_time"), self._layers.settings.cleaning.lateness
        )
        closed_before_s = unix_seconds(floor_time(watermark, MINUTE))
        self._progress.replace(
            new_df.agg(
                lit(hour).cast("long").alias("hour"),
                lit(n_appends).cast("long").alias("n_appends"),
                greatest(closed_before_s, lit(self._reached.closed_before_s)).alias(
                    "closed_before_s"
                ),
            )
        )
        self._reached = self._read_progress()

    def backfill(self, uploads_df: DataFrame) -> None:
        """Compact, then merge uploaded readings.

        Uploads for open windows appear in the rollup at the first compaction after those windows
        close.
        """
        self.compact()
        super().backfill(uploads_df)

    def snapshot(self) -> Snapshot:
        """Combine history for windows closed at the last compaction with newer streaming data."""
        history, layers = super().snapshot(), self._layers
        cutoff = datetime.fromtimestamp(self._reached.closed_before_s, UTC)
        cutoff_hour = cutoff.replace(minute=0)
        # Backfilled or compacted rows in open windows take precedence over streamed duplicates.
        open_history_df = history.clean.filter(_start_time_filter("event_time", cutoff))

        def exclude_stored(df: DataFrame) -> DataFrame:
            return df.join(open_history_df, list(READING_KEY), "left_anti")

        uncompacted_df = exclude_stored(with_event_date(self._streamed_since()))

        def read_ingested_since(start_time: datetime) -> DataFrame:
            # Rows are appended after ingestion; the extra hour allows for clock skew.
            recent_df = uncompacted_df.filter(
                col(APPEND_HOUR) >= period_number(start_time, HOUR) - 1
            )
            closed_history_df = history.ingested_since(start_time).filter(
                col("event_time") < cutoff
            )
            return closed_history_df.unionByName(open_history_df).unionByName(
                recent_df.drop(APPEND_HOUR)
            )

        streamed_df = uncompacted_df.drop(APPEND_HOUR)
        latency_input_df = history.clean.filter(
            _start_time_filter("event_time", cutoff_hour)
        ).unionByName(streamed_df)
        return Snapshot(
            clean=history.clean.unionByName(streamed_df),
            rollup=history.rollup.filter(col("window_start") < cutoff).unionByName(
                layers.rollup.read().filter(_start_time_filter("window_start", cutoff))
            ),
            anomalies=history.anomalies.filter(col("event_time") < cutoff)
            .unionByName(with_event_date(self._detect(open_history_df)))
            .unionByName(
                exclude_stored(
                    layers.anomalies.read().filter(
                        _start_time_filter("event_time", cutoff)
                    )
                )
            ),
            latencies=history.latencies.filter(
                col("window_start") < cutoff_hour
            ).unionByName(with_event_date(latency_counts(latency_input_df))),
            ingested_since=read_ingested_since,
        )

    def clear(self) -> None:
        """Truncate all history tables and reset compaction progress."""
        self._progress.clear()
        super().clear()
        self._reached = self._read_progress()

    def _read_progress(self) -> Row:
        return self._progress.read().first() or Row(
            hour=0, n_appends=0, closed_before_s=0
        )

    def _streamed_since(self) -> DataFrame:
        return self._layers.clean.read_from(self._reached.hour, self._reached.n_appends)


def _start_time_filter(time_col: str, start_time: datetime) -> Column:
    """Build a ``time_col >= start_time`` predicate that also prunes earlier date partitions."""
    return (col(EVENT_DATE) >= utc_date(start_time)) & (col(time_col) >= start_time)
