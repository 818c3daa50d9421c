"""Tests for the streaming layers across micro-batches, restarts, crashes and resets."""

import os
import time
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugeline.functions.times import MILLISECOND, SECOND
from gaugeline.model import EVENT_DATE
from gaugeline.operators.cleaning import ON_ARRIVAL, ON_PROCESSING
from gaugeline.operators.quality import DEFAULT_RULES, CLOCK_NOT_AHEAD, QualityRule
from gaugeline.plans import layers_sql
from gaugeline.plans.inputs import CUTOFF, split_by_arrival
from gaugeline.plans.layers import (
    REPLAY_SETTINGS,
    create_empty_raw_table,
    create_layers,
    run_all_layers,
)
from gaugeline.sources import tables
from gaugeline.sources.catalog import CatalogSource
from gaugeline.sources.files import read_input
from gaugeline.streaming.alerts import track_episodes
from gaugeline.streaming.layers import Layers, LayerSettings
from gaugeline.streaming.sinks import (
    append_stream,
    catch_up,
    await_queries,
    read_source_stream,
    keep_running,
)
from gaugeline.streaming.visibility import FlushTimer
from tests.compare import assert_matches_sql, assert_rows, to_records, to_tuples
from tests.crashes import delete_last_commit
from tests.rows import NAN, at, delivery, create_input_df


@pytest.fixture
def raw(spark, namespace):
    return create_empty_raw_table(namespace, create_input_df(spark, []))


@pytest.mark.parametrize(
    "policy", [ON_ARRIVAL, ON_PROCESSING], ids=["arrival", "processing"]
)
def test_drops_duplicates_and_late_rows_across_restarts(spark, namespace, raw, policy):
    settings = LayerSettings(replace(policy, lateness=20 * SECOND), window=10 * SECOND)
    steps = [
        ([("a", 1), ("a", 1), ("b", 9), ("c", 10)], "abc", []),
        ([("a", 1), ("d", 50)], "abcd", [(0, 2), (10, 1)]),
        ([("late", 3), ("on the mark", 30), ("e", 31)], "abcde", [(0, 2), (10, 1)]),
        ([("d", 50), ("f", 60)], "abcdef", [(0, 2), (10, 1), (30, 1)]),
    ]
    for batch, expected_devices, expected_windows in steps:
        raw.append(create_input_df(spark, [delivery(*row) for row in batch]))
        layers = Layers(namespace, raw, settings)
        layers.drain()
        assert_rows(
            layers.clean.read().select("device_id"),
            [(name,) for name in expected_devices],
        )
        closed_windows_df = layers.rollup.read().select("window_start", "n_readings")
        assert_rows(
            closed_windows_df, [(at(start), count) for start, count in expected_windows]
        )


def test_stored_reading_is_never_overwritten(spark, namespace, raw):
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    for value, arrived in [(1.0, 9), (2.0, 5)]:
        raw.append(create_input_df(spark, [delivery("d", 0, value, arrived)]))
        layers.drain_clean()
    assert to_tuples(layers.clean.read().select("reading_value")) == [(1.0,)]


def test_rule_failures_are_counted_and_expired_state_is_evicted(spark, namespace, raw):
    rows = [delivery("d", second) for second in (0, 100, 300)] + [
        delivery("v", 300, kind="voltage")
    ]
    raw.append(
        create_input_df(
            spark, [*rows, delivery(None, 0), delivery("d", NAN, arrived=0)]
        )
    )
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    layers.drain_clean()
    assert_rows(
        layers.rule_counts.read(), [(r.name, r.action, 5, 1) for r in DEFAULT_RULES]
    )
    assert layers.clean.read().count() == 4

    raw.append(create_input_df(spark, [delivery("d", 301)]))
    query = layers.start_clean()
    await_queries(query)
    # State holds three recent readings, plus one key for the device that sent no event time.
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3 + 1


def test_rule_counts_are_exact_while_running_and_after_replay(spark, namespace, raw):
    rules = [QualityRule("warm", "reading_value > 50", "drop"), *DEFAULT_RULES]
    layers = Layers(namespace, raw, LayerSettings(replace(ON_ARRIVAL, rules=rules)))
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    try:
        with layers.running(50 * MILLISECOND) as queries:
            for batch_number in range(1, 5):
                raw.append(
                    create_input_df(
                        spark,
                        [delivery("cold", batch_number, 1.0), delivery("repeat", 0)],
                    )
                )
                catch_up(*queries)
                assert ("warm", "drop", 1, batch_number) in to_tuples(
                    layers.rule_counts.read()
                )
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    raw.append(create_input_df(spark, [delivery("cold", 0, 1.0)]))
    layers.drain_clean()
    delete_last_commit(layers.clean.checkpoint.path)
    layers.drain_clean()
    assert ("warm", "drop", 1, 5) in to_tuples(layers.rule_counts.read())


def test_tables_are_tagged_with_their_layer(spark, namespace, raw):
    layers = Layers(namespace, raw)
    tags = [
        spark.sql(f"SHOW TBLPROPERTIES {table.name} ('quality')").first().value
        for table in (layers.clean, layers.rollup, layers.anomalies)
    ]
    assert tags == ["silver", "gold", "gold"]


def test_batch_replayed_after_crash_is_written_exactly_once(spark, namespace, raw):
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    for second in (500, 499):
        raw.append(
            create_input_df(spark, [delivery("d", second, 99.0), delivery("d", 0)])
        )
        layers.drain()
    counts_before = layers.row_counts()
    for table in (layers.clean, layers.rollup, layers.anomalies):
        delete_last_commit(table.checkpoint.path)
    layers.drain()
    assert (
        layers.row_counts()
        == counts_before
        == {"raw": 4, "clean": 3, "rollup": 1, "anomalies": 2}
    )


def test_rerun_without_new_rows_is_idempotent(spark, namespace, awkward_dir):
    first_run_rows = to_tuples(run_all_layers(spark, awkward_dir, namespace))
    assert_rows(run_all_layers(spark, awkward_dir, namespace), first_run_rows)


@pytest.mark.parametrize("always_on", [False, True])
def test_backlog_rows_are_not_dropped_as_late(
    spark, namespace, raw, awkward_dir, always_on
):
    for batch_df in split_by_arrival(
        read_input(spark, awkward_dir, "raw_readings"), CUTOFF
    ):
        raw.append(batch_df)
        layers = Layers(namespace, raw, REPLAY_SETTINGS)
        if always_on:
            with layers.running(100 * MILLISECOND) as queries:
                catch_up(*queries)
        else:
            layers.drain()
    assert_matches_sql(
        layers.clean.read(), layers_sql.RESUME_CLEAN_AFTER_STOP, awkward_dir
    )
    closed_windows_df = layers.rollup.read().drop(EVENT_DATE)
    assert_matches_sql(
        closed_windows_df, layers_sql.RESUME_ROLLUP_AFTER_STOP, awkward_dir
    )


def test_row_with_null_device_id_advances_watermark(spark, namespace, raw):
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    for batch in (
        [("a", 0), (None, 1000)],
        [("late", 880), ("b", 881), ("c", 2000), ("d", 3000)],
    ):
        raw.append(create_input_df(spark, [delivery(*row) for row in batch]))
        layers.drain_clean()
    assert_rows(layers.clean.read().select("device_id"), [(name,) for name in "abcd"])


def test_guard_rule_prevents_clock_skew_from_advancing_watermark(spark, namespace, raw):
    policy = replace(ON_ARRIVAL, rules=[*DEFAULT_RULES, CLOCK_NOT_AHEAD])
    layers = Layers(namespace, raw, LayerSettings(policy))
    for batch in (
        [("a", 0), ("fast", 9e6, 60.0, 1)],
        [("b", 500), ("fast", 300, 60.0, 2)],
    ):
        raw.append(create_input_df(spark, [delivery(*row) for row in batch]))
        layers.drain_clean()
    assert ("clock_not_ahead", "guard", 2, 2) in to_tuples(layers.rule_counts.read())
    assert_rows(layers.clean.read().select("device_id"), [("a",), ("b",)])


def test_always_on_layers_keep_up_with_live_producer(spark, namespace, raw):
    layers = Layers(namespace, raw)
    with layers.running(100 * MILLISECOND) as queries:
        timer = FlushTimer(layers, queries)
        for index in range(3):
            now = (datetime.now(UTC) - at(0)).total_seconds()
            timer.flush(
                create_input_df(
                    spark, [delivery(f"{index}-{n}", now, 50.0 + n) for n in range(50)]
                )
            )
    assert not spark.streams.active
    flushes_df = timer.report().select(
        "n_clean", "n_anomalies", "rollup_p95_ms", "target_met"
    )
    assert_rows(flushes_df, [(50, 9, None, True)] * 3)
    assert 0 < layers.clean.read().agg(F.max("ingest_lag_ms")).first()[0] < 5000


def test_slow_sink_misses_latency_target(spark, namespace, raw, monkeypatch):
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    original_append, delays = layers.clean.append, [5]

    def slow_append(*args):
        time.sleep(delays.pop() if delays else 0)
        original_append(*args)

    with layers.running(100 * MILLISECOND) as queries:
        timer = FlushTimer(layers, queries)
        timer.flush(create_input_df(spark, [delivery("d", 200)]))
        monkeypatch.setattr(layers.clean, "append", slow_append)
        timer.flush(
            create_input_df(
                spark, [delivery("d", 80), delivery("d", 80), delivery("d", 400)]
            )
        )
    slow_flush = to_records(timer.report())[1]
    assert [
        slow_flush[name] for name in ("n_raw", "n_late", "n_clean", "n_windows")
    ] == [3, 2, 1, 1]
    assert (
        5000 < slow_flush["clean_p95_ms"] <= slow_flush["rollup_p95_ms"]
        and not slow_flush["target_met"]
    )


def test_resumed_streams_list_only_recent_appends(spark, namespace, raw, monkeypatch):
    monkeypatch.setattr(tables, "_RESUME_OVERLAP", 2)
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    hours = [499_989, 499_999, 499_999, 500_000, 499_990]
    for index, hour in enumerate(hours):
        monkeypatch.setattr(tables, "current_hour", lambda hour=hour: hour)
        raw.append(
            create_input_df(spark, [delivery("d", index, 99.0)]), f"load-{index}"
        )
        layers.drain()
    assert layers.row_counts() == {"raw": 5, "clean": 5, "rollup": 0, "anomalies": 5}
    assert (
        raw.has("load-0") and not raw.has("load-?") and raw.position() == (500_000, 2)
    )

    sink = create_empty_raw_table(namespace, raw.read(), "listed")
    await_queries(append_stream(read_source_stream(raw, layers.clean), sink))
    assert sink.read().count() == 1 + 2


def test_periodic_restarts_do_not_lose_or_duplicate_rows(spark, namespace, raw):
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    starts = []

    def start_query():
        starts.append(raw.append(create_input_df(spark, [delivery("d", len(starts))])))
        return layers.start_clean(100 * MILLISECOND if len(starts) < 3 else None)

    keep_running(start_query, renewal=3 * SECOND)
    assert layers.clean.read().count() == len(starts) >= 3


def test_stream_can_start_from_empty_gold_table(spark, namespace, raw):
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    episodes = track_episodes(namespace, layers.anomalies)
    downstream_query = episodes.start(100 * MILLISECOND)
    for event_times in ([-500, -10], [10, 900]):
        raw.append(
            create_input_df(
                spark, [delivery("d", second, 99.0) for second in event_times]
            )
        )
        layers.drain()
        catch_up(downstream_query)
    closed_episodes_df = episodes.table.read().select("started_at", "n_anomalies")
    assert_rows(closed_episodes_df, [(at(-500), 1), (at(-10), 2)])


def test_reset_stops_running_streams_and_clears_state(spark, namespace, raw):
    layers = Layers(namespace, raw, REPLAY_SETTINGS)
    with layers.running(100 * MILLISECOND) as queries:
        raw.append(create_input_df(spark, [delivery("d", 0, 99.0), delivery("d", 900)]))
        catch_up(*queries)
        with pytest.raises(RuntimeError, match="already feeding"):
            layers.drain()
        layers.reset()
        assert not spark.streams.active
    assert set(layers.row_counts().values()) == {0}

    raw.append(create_input_df(spark, [delivery("d", 0, 99.0)]))
    layers.drain()
    assert layers.row_counts() == {"raw": 1, "clean": 1, "rollup": 0, "anomalies": 1}


def test_layers_read_catalog_source_regardless_of_file_age(spark, namespace):
    table_name = f"{namespace.name}.theirs"
    for second, days_old in [(0, 0), (500, 8)]:
        existing_files = set(Path(namespace.location).rglob("*.parquet"))
        create_input_df(spark, [delivery("d", second, 99.0)]).write.mode(
            "append"
        ).saveAsTable(table_name)
        for file in set(Path(namespace.location).rglob("*.parquet")) - existing_files:
            os.utime(file, (time.time() - days_old * 86_400,) * 2)
        layers = Layers(namespace, CatalogSource(spark, table_name))
        layers.drain()
    assert layers.row_counts() == {"raw": 2, "clean": 2, "rollup": 1, "anomalies": 2}


def test_input_files_cannot_be_reset(namespace, small_dir):
    with pytest.raises(ValueError, match="keep_raw"):
        create_layers(namespace, small_dir).reset()
