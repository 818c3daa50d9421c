"""Tests that monitors and alerts produce the same tables regardless of batching, restarts or replays."""

import time
from collections import defaultdict
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, pmod, unix_seconds

from gaugeline.functions.times import MILLISECOND, SECOND
from gaugeline.operators.anomalies import detect_anomalies
from gaugeline.plans import monitors_sql
from gaugeline.plans.inputs import AS_OF, readings
from gaugeline.plans.monitors import latency_percentiles_stream
from gaugeline.sources.files import read_input
from gaugeline.sources.tables import AppendTable
from gaugeline.streaming import alerts, monitors
from gaugeline.streaming.sinks import catch_up, await_queries
from tests.compare import assert_matches_sql, assert_near_rank, to_records, to_tuples
from tests.crashes import delete_last_commit
from tests.rows import at, create_clean_df, delivery, create_input_df


def run_in_batches(namespace, batches, create_stream):
    """Append each batch and run the stream, then replay its last micro-batch to simulate crash recovery."""
    source = AppendTable(namespace, "source", batches[0].schema, "")
    for batch_df in batches:
        source.append(batch_df)
        create_stream(namespace, source).drained()
        [checkpoint] = Path(namespace.location).rglob("checkpoint")
        delete_last_commit(checkpoint)
        result_df = create_stream(namespace, source).drained()
    return result_df


def split_into_shuffled_batches(df):
    return [
        df.filter(pmod(F.hash("arrived_at"), lit(3)) == index) for index in range(3)
    ]


def split_into_nearly_ordered_batches(df):
    """Split into consecutive batches by event time, with rows up to 100 seconds out of order."""
    jittered_time = unix_seconds("event_time") + pmod(
        F.hash("event_time", "device_id"), lit(100)
    )
    batch_index = sum(
        (jittered_time >= at(boundary).timestamp()).cast("int")
        for boundary in (-400, -340, 500)
    )
    return [df.filter(batch_index == index) for index in range(4)]


@pytest.mark.parametrize(
    ("start", "sql"),
    [
        (monitors.track_quality, monitors_sql.QUALITY_METRICS_STREAM),
        (monitors.track_device_state, monitors_sql.DEVICE_STATE_STREAM),
        (
            partial(monitors.track_silences, as_of=AS_OF),
            monitors_sql.SITE_SILENCE_STREAM,
        ),
    ],
    ids=["quality", "device_state", "silence"],
)
def test_raw_monitors_handle_out_of_order_input(
    spark, namespace, awkward_dir, start, sql
):
    batches = split_into_shuffled_batches(
        read_input(spark, awkward_dir, "raw_readings")
    )
    result_df = run_in_batches(namespace, batches, start).drop(
        monitors.ARRIVAL_HOUR_COLUMN
    )
    assert_matches_sql(result_df, sql, awkward_dir)


@pytest.mark.parametrize(
    ("start", "only_anomalies", "sql"),
    [
        (alerts.track_anomaly_rate, False, monitors_sql.SLIDING_ANOMALY_RATE_STREAM),
        (alerts.track_alarms, False, monitors_sql.ALARM_TRANSITIONS_STREAM),
        (alerts.track_episodes, True, monitors_sql.ANOMALY_EPISODES_STREAM),
        (alerts.track_coincidences, True, monitors_sql.COINCIDENT_ANOMALIES_STREAM),
    ],
    ids=["rate", "alarms", "episodes", "coincidences"],
)
def test_alerts_preserve_state_across_restarts(
    spark, namespace, awkward_dir, start, only_anomalies, sql
):
    clean_df = readings(spark, awkward_dir)
    batches = split_into_nearly_ordered_batches(
        detect_anomalies(clean_df) if only_anomalies else clean_df
    )
    assert_matches_sql(run_in_batches(namespace, batches, start), sql, awkward_dir)


def test_alarm_waits_for_watermark_and_ignores_late_rows(spark, namespace):
    steps = [
        ([(0, 99), (10, 99), (20, 99), (130, 60)], []),
        ([(5, 60), (140, 60)], [(at(20), "raised")]),
        ([(150, 60), (269, 99)], [(at(20), "raised")]),
        ([(270, 99)], [(at(20), "raised"), (at(150), "cleared")]),
    ]
    source = AppendTable(namespace, "source", create_clean_df(spark, []).schema, "")
    for batch, expected in steps:
        source.append(create_clean_df(spark, [delivery("d", *row) for row in batch]))
        transitions_df = alerts.track_alarms(namespace, source).drained()
        assert (
            sorted(to_tuples(transitions_df.select("event_time", "transition")))
            == expected
        )


def test_outage_duration_increases_without_new_data(spark, namespace):
    raw = AppendTable.store(
        namespace, "raw", create_input_df(spark, [delivery("d", 0, arrived=0)]), ""
    )
    for now, expected in [(60, []), (90, [("north", at(0), None, 90.0)])]:
        assert (
            to_tuples(monitors.track_silences(namespace, raw, as_of=at(now)).drained())
            == expected
        )


@pytest.mark.parametrize("present", ["true", "sensor_type <> 'vibration'"])
def test_coincidence_stream_evicts_old_anomalies_from_state(
    spark, namespace, awkward_dir, present
):
    anomalies_df = detect_anomalies(readings(spark, awkward_dir)).filter(present)
    stream = alerts.track_coincidences(
        namespace, AppendTable.store(namespace, "a", anomalies_df, "")
    )
    await_queries(query := stream.start())
    first_state, last_state = (
        query.recentProgress[index].stateOperators[0] for index in (0, -1)
    )
    assert last_state.numRowsTotal < first_state.numRowsTotal / 10


def assert_lag_percentiles(result_df, clean_df):
    lags = defaultdict(list)
    for row in to_records(clean_df):
        minute = row["ingestion_time"].replace(second=0, microsecond=0)
        lags[minute, row["sensor_type"]].append(row["ingest_lag_ms"])
    rows = to_records(result_df)
    assert sorted(
        (row["arrival_minute"], row["sensor_type"]) for row in rows
    ) == sorted(lags)
    for row in rows:
        group = lags[row["arrival_minute"], row["sensor_type"]]
        assert row["n_readings"] == len(group)
        for percentile in (50, 95, 99):
            assert_near_rank(row[f"p{percentile}_lag_ms"], group, percentile)


def test_lag_percentiles_are_within_rank_tolerance(spark, any_dir):
    assert_lag_percentiles(
        latency_percentiles_stream(spark, any_dir), readings(spark, any_dir)
    )


def test_lag_sketches_are_merged_across_restarts(spark, namespace, awkward_dir):
    clean_df = readings(spark, awkward_dir)
    batches = [
        clean_df.filter(pmod(F.hash("event_time"), lit(2)) == index)
        for index in range(2)
    ]
    assert_lag_percentiles(
        run_in_batches(namespace, batches, monitors.track_lag_percentiles), clean_df
    )


def test_lag_percentiles_include_two_day_old_arrivals(spark, namespace):
    recent_df, old_df = (
        create_clean_df(spark, [delivery("d", second)]) for second in (0, -2 * 86_400)
    )
    result_df = run_in_batches(
        namespace, [recent_df, old_df], monitors.track_lag_percentiles
    )
    assert_lag_percentiles(result_df, recent_df.union(old_df))


def test_lag_sketches_stay_within_rank_tolerance_for_large_groups(spark, namespace):
    clean_df = spark.range(400_000).selectExpr(
        "timestamp_seconds(id % 60) AS ingestion_time",
        "'flow' AS sensor_type",
        "double(hash(id)) AS ingest_lag_ms",
    )
    batches = [
        clean_df.filter("ingest_lag_ms < 0"),
        clean_df.filter("ingest_lag_ms >= 0"),
    ]
    assert_lag_percentiles(
        run_in_batches(namespace, batches, monitors.track_lag_percentiles), clean_df
    )


def test_total_outage_is_detected_without_restart(spark, namespace):
    raw = AppendTable(namespace, "raw", create_input_df(spark, []).schema, "")
    stream = monitors.track_silences(namespace, raw, patience=8 * SECOND)
    query = stream.start(100 * MILLISECOND)
    raw.append(
        create_input_df(spark, [delivery("d", 0)]).withColumn(
            "arrived_at", current_timestamp()
        )
    )
    catch_up(query)
    deadline = time.monotonic() + 60
    while stream.table.read().isEmpty() and time.monotonic() < deadline:
        time.sleep(0.5)
    assert to_tuples(stream.table.read().select("site", "resumed_at")) == [
        ("north", None)
    ]


def test_skewed_site_minute_join_is_spread_across_tasks(spark, namespace):
    sensor_types = "temperature", "vibration"
    burst = [
        delivery(f"{sensor}{n}", 30, 99.0, kind=sensor)
        for sensor in sensor_types
        for n in range(60)
    ]
    anomalies = AppendTable.store(
        namespace, "a", detect_anomalies(create_clean_df(spark, burst)), ""
    )
    pairs_df = alerts.track_coincidences(namespace, anomalies).drained()
    rows_per_task = [
        n for _, n in to_tuples(pairs_df.groupBy("_metadata.file_name").count())
    ]
    assert sum(rows_per_task) == 60 * 60 > 2 * max(rows_per_task)
