"""Raw table ingestion. Rejected records are stored with the rejection reason."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from gaugeline.model import RAW_FIELDS, RAW_SCHEMA
from gaugeline.operators.ingest import (
    PASSED,
    select_valid_records,
    ingest_json,
    validate_event_times,
    validate_json_lines,
    lacks_required_field,
    rejected_lines,
)
from gaugeline.operators.quality import QualityRule, label_failures
from gaugeline.parallel import run_in_parallel, spread
from gaugeline.session import finely_split
from gaugeline.sources.files import Source
from gaugeline.sources.tables import AppendTable, Namespace
from gaugeline.streaming.sinks import for_each_batch

RAW_TABLE = "sensor_readings"


def create_raw_table(
    namespace: Namespace,
    name: str = RAW_TABLE,
    metadata_fields: Sequence[StructField] = (),
) -> AppendTable:
    """Open the raw table, creating it with the raw fields and ``metadata_fields`` if missing."""
    schema = StructType([*RAW_SCHEMA, *metadata_fields])
    return AppendTable(
        namespace, name, schema, "Sensor readings as delivered", quality="bronze"
    )


def append_load(raw: AppendTable, df: DataFrame) -> None:
    """Append one period of stored deliveries, using all cores even if it spans few files."""
    with finely_split(df.sparkSession):
        raw.append(df)


def append_complete_rows(raw: AppendTable, df: DataFrame) -> DataFrame:
    """Append the rows that have all required fields, and return the rejected rows.

    Parquet tables do not enforce ``NOT NULL`` themselves.
    """
    raw.append(df.filter(~lacks_required_field()))
    return df.filter(lacks_required_field())


def _append_parts(
    dfs_by_table: Mapping[AppendTable, DataFrame], label: str | None
) -> None:
    append_tasks = [
        partial(table.append, df, label) for table, df in dfs_by_table.items()
    ]
    run_in_parallel(next(iter(dfs_by_table)).spark, *append_tasks)


class JsonIngest:
    """Ingests JSON lines, writing valid records to ``raw`` and invalid lines to ``rejects``.

    ``source`` must have a ``payload`` column. Its other columns are passed through to both tables.
    """

    def __init__(
        self,
        namespace: Namespace,
        source: Source,
        raw_name: str = RAW_TABLE,
        rejects_name: str = "rejected_lines",
    ):
        valid_df, rejected_df = ingest_json(source.read())
        metadata_fields = [
            field for field in valid_df.schema if field.name not in RAW_FIELDS
        ]
        self.raw = create_raw_table(namespace, raw_name, metadata_fields)
        self.rejects = AppendTable(
            namespace,
            rejects_name,
            rejected_df.schema,
            "Lines that break the raw schema",
        )
        self._lines = source

    def load(self, label: str | None = None) -> None:
        """Ingest all available lines in one batch. Idempotent when given a ``label``."""
        self._land_backlog(self._lines.read(), label)

    def start(
        self, every: timedelta | None = None, batch_bytes: int = 2**38
    ) -> StreamingQuery:
        """Start or resume streaming ingestion, in micro-batches of about ``batch_bytes``."""
        lines_df = self._lines.stream(maxBytesPerTrigger=str(batch_bytes))
        write_batch = self._land_backlog if every is None else self._land
        return for_each_batch(lines_df, self.raw, write_batch, every)

    def _land_backlog(self, lines_df: DataFrame, label: str | None) -> None:
        self._land(spread(lines_df), label)

    def _land(self, lines_df: DataFrame, label: str | None) -> None:
        # Parsing is expensive, so cache the result, keeping the payload only for rejected lines.
        rejected_payload = when(isnotnull("reason"), col("payload"))
        validated_df = (
            validate_json_lines(lines_df)
            .withColumn("payload", rejected_payload)
            .persist()
        )
        try:
            dfs_by_table = {
                self.raw: select_valid_records(validated_df),
                self.rejects: rejected_lines(validated_df),
            }
            _append_parts(dfs_by_table, label)
        finally:
            validated_df.unpersist()


class EventTimeValidator:
    """Routes deliveries with plausible event times to ``guarded`` and the rest to ``quarantine``.

    Use ``guarded`` as the layers' source to stop one bad device clock from advancing the watermark
    and making all other rows late.
    """

    def __init__(
        self,
        namespace: Namespace,
        raw: Source,
        guarded_name: str = "guarded_readings",
        quarantine_name: str = "clock_quarantine",
    ):
        raw_df = raw.read()
        self.guarded = AppendTable(
            namespace, guarded_name, raw_df.schema, "Deliveries with a plausible clock"
        )
        self.quarantine = AppendTable(
            namespace,
            quarantine_name,
            validate_event_times(raw_df).schema,
            "Impossible clocks",
        )
        self._raw = raw

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start or resume the stream that validates and routes new deliveries."""
        return for_each_batch(
            validate_event_times(self._raw.stream()), self.guarded, self._sort, every
        )

    def summary(self) -> DataFrame:
        """Return stored delivery counts, device counts and latest arrival per site and verdict."""
        passed_df = self.guarded.read().withColumn("verdict", lit(PASSED))
        return (
            passed_df.unionByName(self.quarantine.read())
            .groupBy("site", "verdict")
            .agg(
                count("*").alias("n_deliveries"),
                count_distinct("device_id").alias("n_devices"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )

    def _sort(self, validated_df: DataFrame, label: str) -> None:
        is_valid = col("verdict") == PASSED
        valid_df = validated_df.filter(is_valid).drop("verdict")
        invalid_df = validated_df.filter(~is_valid)
        _append_parts({self.guarded: valid_df, self.quarantine: invalid_df}, label)


class RuleValidator:
    """Routes rows that fail a drop rule to ``quarantine`` and all others to ``kept``.

    Both tables have the columns of ``like`` and record which rules each row failed.
    """

    def __init__(
        self,
        namespace: Namespace,
        like: DataFrame,
        rules: Sequence[QualityRule],
        kept_name: str = "checked_readings",
        quarantine_name: str = "rule_quarantine",
    ):
        schema = label_failures(like, rules).schema
        self.kept = AppendTable(
            namespace, kept_name, schema, "Rows that pass all drop rules"
        )
        self.quarantine = AppendTable(
            namespace, quarantine_name, schema, "Rows that a rule drops"
        )
        self._rules = rules

    def load(self, df: DataFrame, label: str | None = None) -> None:
        """Validate and route a batch of rows. Idempotent when given a ``label``."""
        validated_df = label_failures(df, self._rules)
        is_dropped = col("dropped")
        dfs_by_table = {
            self.kept: validated_df.filter(~is_dropped),
            self.quarantine: validated_df.filter(is_dropped),
        }
        _append_parts(dfs_by_table, label)

    def start(
        self, stream_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Validate and route a stream of rows."""
        return for_each_batch(stream_df, self.kept, self.load, every)
