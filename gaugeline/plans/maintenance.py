"""Table maintenance jobs: backfill, rollup repair, compaction and schema evolution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from gaugeline.dashboard import Dashboard
from gaugeline.functions.times import MINUTE, period_number
from gaugeline.functions.values import to_standard_unit
from gaugeline.history import History, LayerHistory, ReadingHistory, RollupHistory
from gaugeline.model import EVENT_DATE
from gaugeline.operators.cleaning import ON_ARRIVAL, clean_readings
from gaugeline.operators.metrics import combine_counts_by_key
from gaugeline.operators.rollup import SERIES_KEY
from gaugeline.plans.inputs import AS_OF, CUTOFF, split_by_arrival, readings
from gaugeline.plans.layers import create_layers
from gaugeline.sources.files import read_input
from gaugeline.sources.scratch import materialize
from gaugeline.sources.tables import Namespace
from gaugeline.streaming.layers import open_clean_table


def _create_reading_history(namespace: Namespace, data_dir: str) -> ReadingHistory:
    clean_df = readings(namespace.spark, data_dir, by_time=True)
    history = ReadingHistory(namespace, like=clean_df)
    history.load(clean_df)
    return history


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean readings, upsert the backfill readings, and return the merged table."""
    history = _create_reading_history(Namespace.scratch(spark), data_dir)
    history.merge_backfill(read_input(spark, data_dir, "backfill_readings"))
    return history.table.read().drop(EVENT_DATE)


def rollup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the minute rollup, update it with the backfill readings, and return it."""
    namespace = Namespace.scratch(spark)
    rollup = RollupHistory(namespace, _create_reading_history(namespace, data_dir))
    rollup.rebuild()
    rollup.repair(read_input(spark, data_dir, "backfill_readings"))
    return rollup.table.read().drop(EVENT_DATE)


def backfill_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return layer and trend chart counts per site and sensor type, before and after a backfill."""
    namespace = Namespace.scratch(spark)
    clean_df = readings(spark, data_dir, by_time=True)
    history = History(namespace, like=clean_df)
    dashboard = Dashboard(namespace)

    def refresh_and_count(phase: str) -> DataFrame:
        snapshot = history.snapshot()
        row_count = count("*")
        dashboard.refresh(snapshot, as_of)
        counts_df = combine_counts_by_key(
            SERIES_KEY,
            (snapshot.clean, {"n_clean": row_count}),
            (snapshot.rollup, {"n_windows": row_count, "n_alerts": F.sum("n_alerts")}),
            (snapshot.anomalies, {"n_anomalies": row_count}),
            (
                dashboard.tables["trend_series"].read(),
                {"n_trend_readings": F.sum("n_readings")},
            ),
        )
        return materialize(counts_df.select(lit(phase).alias("phase"), "*"))

    history.load(clean_df)
    before_df = refresh_and_count("before")
    history.backfill(read_input(spark, data_dir, "backfill_readings"))
    return before_df.union(refresh_and_count("after"))


def compact_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the clean table's small files and summarize its rows per date and site."""
    namespace = Namespace.scratch(spark)
    clean_df = readings(spark, data_dir)
    # Simulate the small files a stream writes, split by device and ingestion time.
    num_partitions = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    fragmented_df = clean_df.repartition(
        num_partitions, "device_id", period_number("ingestion_time", MINUTE)
    )
    layers = create_layers(namespace, data_dir)
    layers.clean.append(fragmented_df)

    history = LayerHistory(namespace, layers)
    history.compact()
    compacted_df = history.snapshot().clean
    return compacted_df.groupBy(EVENT_DATE, "site").agg(
        count("*").alias("n_readings"),
        count_distinct("device_id").alias("n_devices"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def evolve_clean_schema(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Add ``standard_value`` to the clean table at ``cutoff``, leaving it null in existing rows."""
    # Deduplication keeps the first delivery, so the earlier batch can be cleaned independently.
    earlier_df = clean_readings(
        split_by_arrival(read_input(spark, data_dir, "raw_readings"), cutoff)[0],
        ON_ARRIVAL,
    )
    later_df = readings(spark, data_dir).filter(col("ingestion_time") >= cutoff)
    table = open_clean_table(Namespace.scratch(spark), like=earlier_df)
    table.append(earlier_df)
    table.add_column(
        "standard_value", "double", "The value in its sensor type's usual unit"
    )
    table.append(later_df.withColumn("standard_value", to_standard_unit()))
    return table.read().select(
        "device_id",
        "event_time",
        "sensor_type",
        "reading_value",
        "unit",
        "standard_value",
    )
