"""Jobs that run, resume, reset and rebuild the pipeline layers from a data directory."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros

from gaugeline.deployment import Deployment, Settings
from gaugeline.functions.times import MILLISECOND, MINUTE, epoch_micros
from gaugeline.functions.values import Limits, limit_for_sensor_type
from gaugeline.model import EVENT_DATE, UPPER_LIMITS
from gaugeline.operators.cleaning import ON_ARRIVAL
from gaugeline.operators.metrics import combine_counts_by_key
from gaugeline.operators.quality import DEFAULT_RULES, KNOWN_STATUS, QualityRule
from gaugeline.operators.rollup import SERIES_KEY
from gaugeline.plans.inputs import AS_OF, CUTOFF, split_by_arrival, readings
from gaugeline.sources.files import input_source, read_input
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.scratch import materialize
from gaugeline.sources.tables import AppendTable, Namespace
from gaugeline.streaming.landing import RAW_TABLE, append_load
from gaugeline.streaming.layers import Layers, LayerSettings, open_clean_table
from gaugeline.streaming.sinks import append_stream, catch_up, await_queries

REPLAY_SETTINGS = LayerSettings(cleaning=ON_ARRIVAL)

# Default upper limits applied by rebuild_from_raw().
REVISED_LIMITS = {
    "temperature": 80.0,
    "humidity": 70.0,
    "vibration": 6.0,
    "pressure": 115.0,
}


def create_layers(
    namespace: Namespace, data_dir: str, settings: LayerSettings = REPLAY_SETTINGS
) -> Layers:
    """Create layers that read raw readings directly from the data directory."""
    return Layers(
        namespace, input_source(namespace.spark, data_dir, "raw_readings"), settings
    )


def create_loaded_clean_table(namespace: Namespace, data_dir: str) -> AppendTable:
    """Create a clean table and load it in one batch, for use as a streaming source."""
    readings_df = readings(namespace.spark, data_dir)
    table = open_clean_table(namespace, like=readings_df)
    table.append(readings_df)
    return table


def create_empty_raw_table(
    namespace: Namespace, template_df: DataFrame, name: str = RAW_TABLE
) -> AppendTable:
    """Create an empty raw table with the schema of ``template_df`` and no row validation."""
    return AppendTable(
        namespace, name, template_df.schema, "Deliveries as they came", quality="bronze"
    )


def clean_readings_stream(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Stream the raw readings into the clean table, and return it."""
    layers = create_layers(namespace or Namespace.scratch(spark), data_dir)
    layers.drain_clean()
    return layers.clean.read()


def minute_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored clean table into the rollup table, and return finalized minute windows."""
    layers = create_layers(Namespace.scratch(spark), data_dir)
    layers.clean.append(readings(spark, data_dir))
    await_queries(layers.start_rollup())
    return layers.rollup.read().drop(EVENT_DATE)


def anomalies_stream(
    spark: SparkSession, data_dir: str, limits: Limits = UPPER_LIMITS
) -> DataFrame:
    """Stream the stored clean table into the anomaly table, and return it."""
    layers = create_layers(
        Namespace.scratch(spark), data_dir, replace(REPLAY_SETTINGS, limits=limits)
    )
    layers.clean.append(readings(spark, data_dir))
    await_queries(layers.start_anomalies())
    return layers.anomalies.read().drop(EVENT_DATE)


def run_all_layers(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Process all available data and return each layer's row counts per site and sensor type."""
    layers = create_layers(namespace or Namespace.scratch(spark), data_dir)
    layers.drain()
    return layers.reconcile()


def resume_clean_after_stop(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Run the clean layer up to ``cut``, stop, resume with the rest, and return the clean table."""
    namespace = Namespace.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_readings")
    raw_table = create_empty_raw_table(namespace, raw_df)
    layers = Layers(namespace, raw_table, REPLAY_SETTINGS)
    for batch_df in split_by_arrival(raw_df, cut):
        append_load(raw_table, batch_df)
        layers.drain_clean()
    return layers.clean.read()


def resume_rollup_after_stop(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Run all layers up to ``cut``, stop, resume with the rest, and return the rollup table."""
    namespace = Namespace.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_readings")
    raw_table = create_empty_raw_table(namespace, raw_df)
    layers = Layers(namespace, raw_table, REPLAY_SETTINGS)
    for batch_df in split_by_arrival(raw_df, cut):
        append_load(raw_table, batch_df)
        layers.drain()
    return layers.rollup.read().drop(EVENT_DATE)


def expire_old_readings(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF - 30 * MINUTE,
    cut: datetime = CUTOFF,
) -> DataFrame:
    """Delete raw and clean rows older than ``cutoff``, and count expired and retained rows.

    The deletion happens between two runs, whose input is split by arrival time at ``cut``.
    """
    namespace = Namespace.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_readings")
    raw_table = create_empty_raw_table(namespace, raw_df)
    layers = Layers(namespace, raw_table, REPLAY_SETTINGS)

    def count_expired(sign: int) -> DataFrame:
        signed_count = sign * count("*")
        expired_raw_df = raw_table.read().filter(col("arrived_at") < cutoff)
        expired_clean_df = layers.clean.read().filter(col("event_time") < cutoff)
        count_specs = (expired_raw_df, {"n_raw_expired": signed_count}), (
            expired_clean_df,
            {"n_clean_expired": signed_count},
        )
        return materialize(combine_counts_by_key(SERIES_KEY, *count_specs))

    def build_sum_spec(counts_df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        return counts_df, {
            name: F.sum(name) for name in counts_df.drop(*SERIES_KEY).columns
        }

    first_batch_df, second_batch_df = split_by_arrival(raw_df, cut)
    append_load(raw_table, first_batch_df)
    layers.drain()
    counts_before_df = count_expired(+1)
    layers.expire(cutoff)
    deleted_counts_df = counts_before_df.union(count_expired(-1))
    append_load(raw_table, second_batch_df)
    layers.drain()
    return combine_counts_by_key(
        SERIES_KEY,
        build_sum_spec(deleted_counts_df),
        build_sum_spec(layers.reconcile()),
    )


def reset_and_reload(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Count each layer's rows after loading up to ``cut``, resetting, and loading the rest."""
    namespace = Namespace.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_readings")
    raw_table = create_empty_raw_table(namespace, raw_df)
    layers = Layers(namespace, raw_table, REPLAY_SETTINGS)

    def load_and_count(batch_df: DataFrame) -> dict[str, int]:
        append_load(raw_table, batch_df)
        layers.drain()
        return layers.row_counts()

    first_batch_df, second_batch_df = split_by_arrival(raw_df, cut)
    initial_counts = load_and_count(first_batch_df)
    layers.reset()
    reset_counts = layers.row_counts()
    reload_counts = load_and_count(second_batch_df)
    return create_literal_df(
        spark,
        [
            (layer, initial_counts[layer], reset_counts[layer], reload_counts[layer])
            for layer in initial_counts
        ],
        "layer string, rows_before bigint, rows_after_reset bigint, rows_after_reload bigint",
    )


def rebuild_from_raw(
    spark: SparkSession,
    data_dir: str,
    limits: Limits | None = None,
    rebuild_time: datetime = AS_OF,
) -> DataFrame:
    """Build all layers, rebuild at ``rebuild_time`` with new limits, and return the anomalies."""
    layers = create_layers(Namespace.scratch(spark), data_dir)
    layers.drain()
    layers.rebuild(
        LayerSettings(replace(ON_ARRIVAL, clock=rebuild_time), limits or REVISED_LIMITS)
    )
    return layers.anomalies.read().drop(EVENT_DATE)


def run_with_stored_settings(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Rebuild with a lower limit and event-time validation, then resume from persisted settings."""
    namespace = Namespace.scratch(spark)
    deployment = Deployment(namespace)
    raw_df = read_input(spark, data_dir, "raw_readings").select(
        deployment.raw.schema.names
    )
    first_batch_df, second_batch_df = split_by_arrival(raw_df, cut)
    append_load(deployment.raw, first_batch_df)
    deployment.layers.drain()
    deployment.rebuild(
        Settings({**UPPER_LIMITS, "temperature": 80.0}, guard_clocks=True)
    )
    append_load(deployment.raw, second_batch_df)

    reopened = Deployment(namespace)
    reopened.layers.drain()
    upper_limit = limit_for_sensor_type(reopened.settings.limits).alias("upper_limit")
    counts_df = reopened.layers.reconcile()
    return counts_df.select(
        "site", "sensor_type", upper_limit, "n_raw", "n_clean", "n_anomalies"
    )


def live_rule_counts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[QualityRule] = (*DEFAULT_RULES, KNOWN_STATUS),
    cut: datetime = CUTOFF,
) -> DataFrame:
    """Return each rule's stored totals after each of four loads, restarting after the second."""
    namespace = Namespace.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_readings")
    raw_table = create_empty_raw_table(namespace, raw_df)
    snapshots = []
    batches = list(
        enumerate(
            split_by_arrival(raw_df, cut - 30 * MINUTE, cut, cut + 30 * MINUTE), 1
        )
    )
    for run_batches in (batches[:2], batches[2:]):
        layers = Layers(
            namespace, raw_table, LayerSettings(replace(ON_ARRIVAL, rules=rules))
        )
        with layers.running(50 * MILLISECOND) as queries:
            for load_no, batch_df in run_batches:
                raw_table.append(batch_df)
                catch_up(*queries)
                totals = {
                    row.rule: row[2:] for row in layers.rule_counts.read().collect()
                }
                snapshots += [
                    (load_no, r.name, r.action, *totals.get(r.name, (0, 0)))
                    for r in rules
                ]
    schema = "load_no int, rule string, action string, n_passed bigint, n_failed bigint"
    return create_literal_df(spark, snapshots, schema)


def snapshots_during_load(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Count a table's rows before and after each of four loads while a stream writes to it."""
    namespace = Namespace.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_readings")
    source_table = create_empty_raw_table(namespace, raw_df, "inbox")
    target_table = create_empty_raw_table(namespace, raw_df)

    def take_snapshot(load_no: int) -> tuple[int, ...]:
        return (
            load_no,
            *target_table.read()
            .agg(count("*"), epoch_micros(F.max("arrived_at")))
            .first(),
        )

    query = append_stream(source_table.stream(), target_table, every=50 * MILLISECOND)
    try:
        snapshots = [take_snapshot(0)]
        for load_no, batch_df in enumerate(
            split_by_arrival(raw_df, cut - 30 * MINUTE, cut, cut + 30 * MINUTE), 1
        ):
            source_table.append(batch_df)
            catch_up(query)
            snapshots.append(take_snapshot(load_no))
    finally:
        query.stop()
    counts_df = create_literal_df(
        spark, snapshots, "load_no int, rows_total bigint, last_arrived_at bigint"
    )
    return counts_df.withColumn("last_arrived_at", timestamp_micros("last_arrived_at"))
