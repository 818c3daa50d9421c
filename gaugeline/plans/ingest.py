"""Jobs that ingest records into the raw table and report on rejected records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from gaugeline.functions.times import MINUTE, floor_time
from gaugeline.model import RAW_FIELDS
from gaugeline.operators.cleaning import CleaningPolicy
from gaugeline.operators.ingest import summarize_field_usage, ingest_json
from gaugeline.operators.metrics import combine_counts_by_key
from gaugeline.operators.rollup import ROLLUP_KEY, SERIES_KEY
from gaugeline.parallel import spread
from gaugeline.plans.inputs import CUTOFF, split_by_arrival
from gaugeline.sources.files import LandingFolder, input_source, read_input
from gaugeline.sources.tables import AppendTable, Namespace
from gaugeline.streaming.landing import (
    RAW_TABLE,
    EventTimeValidator,
    JsonIngest,
    append_complete_rows,
    create_raw_table,
)
from gaugeline.streaming.layers import Layers, LayerSettings
from gaugeline.streaming.sinks import await_queries


def provision_raw_table(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    table_name: str = RAW_TABLE,
) -> DataFrame:
    """Create and load the raw table, rerun the creation, and count stored and rejected rows."""
    namespace = namespace or Namespace.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_readings").select(*RAW_FIELDS)
    rejected_df = append_complete_rows(create_raw_table(namespace, table_name), raw_df)
    stored_df = create_raw_table(namespace, table_name).read()
    return combine_counts_by_key(
        SERIES_KEY,
        (stored_df, {"n_stored": count("*")}),
        (rejected_df, {"n_refused": count("*")}),
    )


def load_landing_folder(
    spark: SparkSession, landing_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Load a directory of JSON Lines files, quarantine invalid lines, and return the raw table."""
    ingest = JsonIngest(
        namespace or Namespace.scratch(spark), LandingFolder(spark, landing_dir)
    )
    ingest.load()
    return ingest.raw.read()


def ingest_json_stream(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Stream JSON lines up to ``cutoff``, stop, resume with the rest, and return the raw table."""
    namespace = Namespace.scratch(spark)
    lines_df = read_input(spark, data_dir, "ingest_lines")
    source_table = AppendTable(
        namespace, "pushed_lines", lines_df.schema, "Pushed lines as received"
    )
    ingest = JsonIngest(namespace, source_table)
    for batch_df in split_by_arrival(lines_df, cutoff):
        source_table.append(batch_df)
        await_queries(ingest.start())
    return ingest.raw.read().select("line_id", *RAW_FIELDS, "arrived_at")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail raw schema validation and return them with rejection reasons."""
    _, rejected_df = ingest_json(spread(read_input(spark, data_dir, "ingest_lines")))
    quarantine_table = AppendTable.store(
        Namespace.scratch(spark),
        "rejected_lines",
        rejected_df,
        "Lines that break the raw schema",
    )
    return quarantine_table.read().select("line_id", "sender", "reason", "payload")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields observed in producer payloads and when each was first seen."""
    return summarize_field_usage(spread(read_input(spark, data_dir, "ingest_lines")))


def json_to_gold(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Run JSON lines through all layers and return finalized minute rollups with anomaly counts."""
    namespace = namespace or Namespace.scratch(spark)
    ingest = JsonIngest(namespace, input_source(spark, data_dir, "ingest_lines"))
    await_queries(ingest.start())
    arrival_policy = CleaningPolicy(
        clock="arrived_at", first_by=("arrived_at", "line_id")
    )
    layers = Layers(namespace, ingest.raw, LayerSettings(arrival_policy))
    layers.drain()

    anomaly_counts_df = (
        layers.anomalies.read()
        .groupBy(floor_time("event_time", MINUTE).alias("window_start"), *SERIES_KEY)
        .count()
    )
    return (
        layers.rollup.read()
        .join(anomaly_counts_df, list(ROLLUP_KEY), "left")
        .select(
            "window_start",
            "window_end",
            *SERIES_KEY,
            "avg_value",
            "n_readings",
            "n_alerts",
            coalesce("count", lit(0)).alias("n_anomalies"),
        )
    )


def clock_guard_stream(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Quarantine deliveries with invalid event times and count validation results per site."""
    raw_source = input_source(spark, data_dir, "raw_readings")
    validator = EventTimeValidator(namespace or Namespace.scratch(spark), raw_source)
    await_queries(validator.start())
    return validator.summary()
