"""Backlogs are cleaned without storing state for keys that would be evicted immediately."""

from dataclasses import replace

import pytest

from gaugeline.functions.times import MILLISECOND
from gaugeline.operators.cleaning import (
    ON_ARRIVAL,
    to_valid_readings,
    distinct_deliveries,
)
from gaugeline.operators.quality import DEFAULT_RULES, CLOCK_NOT_AHEAD
from gaugeline.plans import layers as jobs
from gaugeline.plans import layers_sql
from gaugeline.plans.layers import REPLAY_SETTINGS, create_empty_raw_table
from gaugeline.streaming.layers import Layers
from gaugeline.streaming.sinks import catch_up, await_queries, for_each_batch
from gaugeline.streaming.visibility import FlushTimer
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from tests.crashes import delete_last_commit
from tests.rows import at, delivery, create_input_df, write_data_folder

ALWAYS_BURST_CONFIG = replace(REPLAY_SETTINGS, burst_bytes=0)


@pytest.fixture
def raw(spark, namespace):
    return create_empty_raw_table(namespace, create_input_df(spark, []))


@pytest.fixture
def keys_stored(monkeypatch):
    """Return a callable that counts the keys the latest cleaning query wrote to its state store."""
    start_clean, queries = Layers.start_clean, []

    def start_and_record_query(*args):
        queries.append(start_clean(*args))
        return queries[-1]

    monkeypatch.setattr(Layers, "start_clean", start_and_record_query)
    return lambda: sum(
        operator.numRowsUpdated
        for progress in queries[-1].recentProgress
        for operator in progress.stateOperators
    )


def make_ten_duplicated_readings(start=0):
    """Build ten readings, each delivered twice. The last two are within the watermark delay."""
    seconds = range(start, start + 1000, 100)
    return [
        delivery("d", s, value, s + lag)
        for s in seconds
        for value, lag in [(1, 9), (70, 1)]
    ]


def assert_first_deliveries_kept(layers, seconds):
    clean_df = layers.clean.read().select("event_time", "reading_value")
    assert_rows(clean_df, [(at(second), 70.0) for second in seconds])


def test_rebuild_stores_only_recent_keys_in_state(spark, namespace, raw, keys_stored):
    raw.append(create_input_df(spark, make_ten_duplicated_readings()))
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    layers.drain_clean()
    layers.rebuild(replace(REPLAY_SETTINGS, limits={"temperature": 65.0}))
    assert keys_stored() == 2
    assert_first_deliveries_kept(layers, range(0, 1000, 100))
    assert layers.anomalies.read().count() == 10


def test_cleans_rows_arriving_during_stream_startup(spark, namespace, raw, monkeypatch):
    resume_stream = raw.resume_stream

    def append_and_resume(checkpoint):
        raw.append(
            create_input_df(
                spark, make_ten_duplicated_readings() + make_ten_duplicated_readings(50)
            )
        )
        return resume_stream(checkpoint)

    raw.append(create_input_df(spark, make_ten_duplicated_readings()[::2]))
    monkeypatch.setattr(raw, "resume_stream", append_and_resume)
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    layers.drain_clean()
    assert_first_deliveries_kept(layers, range(0, 1000, 50))


def test_restart_right_after_backlog_creates_no_duplicates(spark, namespace, raw):
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
    try:
        for _ in range(2):
            raw.append(
                create_input_df(
                    spark, [delivery("d", s, 70.0) for s in (0, 779, 780, 781, 900)]
                )
            )
            layers.drain_clean()
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    assert_first_deliveries_kept(layers, (0, 779, 780, 781, 900))


def test_interrupted_backlog_is_written_and_counted_exactly_once(
    spark, namespace, raw, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    raw.append(create_input_df(spark, make_ten_duplicated_readings()))
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(layers.rule_counts, "replace", simulate_crash)
        layers.drain_clean()
    raw.append(
        create_input_df(
            spark, make_ten_duplicated_readings() + make_ten_duplicated_readings(1000)
        )
    )
    layers.drain_clean()
    assert_first_deliveries_kept(layers, range(0, 2000, 100))
    assert ("known_sensor_type", "warn", 20, 0) in to_tuples(layers.rule_counts.read())


def test_resumes_from_checkpoint_with_all_keys_in_state(spark, namespace, raw):
    layers = Layers(namespace, raw, REPLAY_SETTINGS)

    def write_batch(batch_df, label):
        layers.clean.append(to_valid_readings(batch_df, ON_ARRIVAL), label)

    raw.append(create_input_df(spark, make_ten_duplicated_readings()))
    await_queries(
        for_each_batch(
            distinct_deliveries(raw.stream(), ON_ARRIVAL), layers.clean, write_batch
        )
    )
    raw.append(create_input_df(spark, make_ten_duplicated_readings(900)))
    layers.drain_clean()
    assert_first_deliveries_kept(layers, range(0, 1900, 100))


def test_running_stream_stores_only_recent_keys_in_state(
    spark, namespace, raw, keys_stored
):
    layers = Layers(namespace, raw, ALWAYS_BURST_CONFIG)
    query = layers.start_clean(50 * MILLISECOND)
    for start in (0, 900):
        raw.append(
            create_input_df(spark, make_ten_duplicated_readings(start)), f"load {start}"
        )
        catch_up(query)
    assert keys_stored() == 2 + 3
    assert_first_deliveries_kept(layers, range(0, 1900, 100))
    assert ("known_sensor_type", "warn", 19, 0) in to_tuples(layers.rule_counts.read())


def test_consecutive_bursts_and_replay_create_no_duplicates(spark, namespace, raw):
    policy = replace(ON_ARRIVAL, rules=[*DEFAULT_RULES, CLOCK_NOT_AHEAD])
    layers = Layers(namespace, raw, replace(ALWAYS_BURST_CONFIG, cleaning=policy))
    boundary_rows = [delivery("d", second, 70.0) for second in (779, 780, 781)]
    invalid_rows = [delivery("fast", 450, arrived=0), delivery("d", None, arrived=0)]
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
    try:
        query = layers.start_clean(50 * MILLISECOND)
        for start in (0, 500):
            raw.append(
                create_input_df(
                    spark,
                    make_ten_duplicated_readings(start) + boundary_rows + invalid_rows,
                )
            )
            catch_up(query)
        query.stop()
        delete_last_commit(layers.clean.checkpoint.path)
        raw.append(create_input_df(spark, make_ten_duplicated_readings(1000)))
        catch_up(layers.start_clean(50 * MILLISECOND))
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    assert_first_deliveries_kept(layers, [*range(0, 2000, 100), 779, 780, 781])
    counts = to_tuples(layers.rule_counts.read())
    assert ("clock_not_ahead", "guard", 24, 2) in counts
    assert ("event_time_not_null", "drop", 25, 1) in counts


@pytest.mark.parametrize(
    "job",
    [
        jobs.clean_readings_stream,
        jobs.expire_old_readings,
        jobs.run_with_stored_settings,
        jobs.reset_and_reload,
        jobs.resume_rollup_after_stop,
    ],
)
def test_jobs_store_only_recent_keys_of_last_load_in_state(
    spark, tmp_path, keys_stored, job
):
    data_dir = write_data_folder(
        tmp_path,
        raw_readings=make_ten_duplicated_readings(-2200)
        + make_ten_duplicated_readings(100),
    )
    assert_matches_sql(
        job(spark, data_dir), getattr(layers_sql, job.__name__.upper()), data_dir
    )
    assert keys_stored() == 2


def test_large_flush_reaches_all_layers_with_only_recent_keys_in_state(
    spark, namespace, raw, keys_stored
):
    layers = Layers(
        namespace, raw, replace(ALWAYS_BURST_CONFIG, limits={"temperature": 65.0})
    )
    with layers.running(50 * MILLISECOND) as queries:
        timer = FlushTimer(layers, queries)
        timer.flush(create_input_df(spark, make_ten_duplicated_readings()))
    added_counts_df = timer.report().select(
        "n_raw", "n_clean", "n_windows", "n_anomalies"
    )
    assert_rows(added_counts_df, [(20, 10, 8, 10)])
    assert keys_stored() == 2
