"""Test that cleaning partitions large loads by time range to bound task and file sizes."""

from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gaugeline.deployment import Deployment
from gaugeline.functions.times import MILLISECOND
from gaugeline.operators import stretches
from gaugeline.operators.cleaning import (
    ON_ARRIVAL,
    deduplicate_micro_batch,
    normalize_types,
)
from gaugeline.operators.quality import DEFAULT_RULES, CLOCK_NOT_AHEAD
from gaugeline.plans import layers as jobs
from gaugeline.plans import layers_sql, maintenance, maintenance_sql
from gaugeline.sources.catalog import scan_table
from gaugeline.sources.tables import Namespace
from gaugeline.streaming.layers import Layers, TableNames
from gaugeline.streaming.visibility import FlushTimer
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from tests.rows import at, delivery, create_input_df, write_data_folder

ROWS_PER_TASK = 8


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(stretches, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def run_job(spark, namespace, tmp_path, monkeypatch):
    """Run a job in ``namespace`` on two hours of deliveries and check it against reference SQL."""

    def run_and_verify(job, sql, **tables):
        data_dir = write_data_folder(
            tmp_path,
            raw_readings=make_duplicate_deliveries(range(-3600, 3600, 90)),
            **tables,
        )
        assert_matches_sql(job(spark, data_dir), sql, data_dir)

    monkeypatch.setattr(Namespace, "scratch", lambda _: namespace)
    return run_and_verify


def make_duplicate_deliveries(seconds):
    return [
        delivery("d", s, value, s + lag)
        for s in seconds
        for value, lag in [(1, 9), (70, 1)]
    ]


def assert_range_partitioned_by_time(namespace, table_name=TableNames.clean):
    """Assert that files have at most ``ROWS_PER_TASK`` rows and non-overlapping time ranges."""
    stored_df = scan_table(namespace.spark, f"{namespace.name}.{table_name}")
    agg_exprs = F.min("event_time"), F.max("event_time"), count("*")
    file_stats = sorted(
        row[1:]
        for row in to_tuples(stored_df.groupBy("_metadata.file_path").agg(*agg_exprs))
    )
    assert max(n_rows for _, _, n_rows in file_stats) <= ROWS_PER_TASK
    assert all(earlier[1] < later[0] for earlier, later in pairwise(file_stats))


def test_backlog_is_cleaned_in_bounded_tasks(namespace, run_job):
    run_job(jobs.clean_readings_stream, layers_sql.CLEAN_READINGS_STREAM)
    assert_range_partitioned_by_time(namespace)


def test_range_partitioning_preserves_edge_case_readings(spark, awkward_dir):
    clean_df = jobs.clean_readings_stream(spark, awkward_dir)
    assert_matches_sql(clean_df, layers_sql.CLEAN_READINGS_STREAM, awkward_dir)


@pytest.mark.parametrize("time", [0, None])
def test_devices_with_same_event_time_are_split_across_tasks(spark, time):
    df = normalize_types(
        create_input_df(spark, [delivery(f"d{n}", time, arrived=1) for n in range(160)])
    )
    task_sizes_df = (
        stretches.choose_time_partitioner(df).deal(df).groupBy(stretches.TASK).count()
    )
    assert max(size for _, size in to_tuples(task_sizes_df)) <= 3 * ROWS_PER_TASK


def test_hot_key_falls_back_to_map_side_deduplication(spark):
    raw_df = create_input_df(
        spark,
        make_duplicate_deliveries(range(40)) + make_duplicate_deliveries([20] * 20),
    )
    assert stretches.choose_time_partitioner(normalize_types(raw_df)) is None


def test_running_stream_cleans_large_flush_in_bounded_tasks(spark, namespace):
    raw_table = jobs.create_empty_raw_table(namespace, create_input_df(spark, []))
    layers = Layers(namespace, raw_table, replace(jobs.REPLAY_SETTINGS, burst_bytes=0))
    with layers.running(50 * MILLISECOND) as queries:
        timer = FlushTimer(layers, queries)
        timer.flush(
            create_input_df(spark, make_duplicate_deliveries(range(0, 3600, 90)))
        )
    assert_rows(timer.report().select("n_raw", "n_clean", "n_windows"), [(80, 40, 38)])
    assert_range_partitioned_by_time(namespace)


def test_expiry_keeps_file_sizes_bounded(namespace, run_job):
    run_job(jobs.expire_old_readings, layers_sql.EXPIRE_OLD_READINGS)
    assert_range_partitioned_by_time(namespace)


def test_expiry_rewrites_at_most_one_clean_file_per_load(spark, namespace):
    def count_rows_per_file():
        return set(
            to_tuples(layers.clean.read().groupBy("_metadata.file_path").count())
        )

    layers = Layers(
        namespace,
        jobs.create_empty_raw_table(namespace, create_input_df(spark, [])),
        jobs.REPLAY_SETTINGS,
    )
    layers.raw.append(
        create_input_df(spark, make_duplicate_deliveries(range(0, 3600, 90)))
    )
    layers.drain_clean()
    counts_before = count_rows_per_file()
    layers.expire(at(1800))
    counts_after = count_rows_per_file()
    assert sum(n_rows for _, n_rows in counts_after) == 20
    assert len(counts_after - counts_before) <= 1


def test_deployment_with_clock_guard_cleans_in_bounded_tasks(namespace, run_job):
    run_job(jobs.run_with_stored_settings, layers_sql.RUN_WITH_STORED_SETTINGS)
    assert Deployment(namespace).settings.guard_clocks
    assert_range_partitioned_by_time(namespace)


def test_future_dated_deliveries_are_not_deduplicated_within_time_range(spark):
    policy = replace(ON_ARRIVAL, rules=[*DEFAULT_RULES, CLOCK_NOT_AHEAD])
    future_rows = [delivery("d", 900, 5.0, arrived=0)] * 2
    df = normalize_types(
        create_input_df(
            spark, make_duplicate_deliveries(range(0, 3600, 90)) + future_rows
        )
    )
    deduplicated_df = deduplicate_micro_batch(
        df, policy, stretches.TimeRangePartitioner(0, 600 * 10**6, 4)
    )
    assert_rows(
        deduplicated_df.groupBy("reading_value").count(), [(70.0, 40), (5.0, 2)]
    )


def test_reload_is_cleaned_in_bounded_tasks(namespace, run_job):
    run_job(jobs.reset_and_reload, layers_sql.RESET_AND_RELOAD)
    assert_range_partitioned_by_time(namespace)


def test_resumed_rollup_reads_both_range_partitioned_loads(namespace, run_job):
    run_job(jobs.resume_rollup_after_stop, layers_sql.RESUME_ROLLUP_AFTER_STOP)
    assert_range_partitioned_by_time(namespace)


def test_repaired_history_is_written_in_bounded_tasks(namespace, run_job):
    uploads = [
        ("d", "south", "temperature", 7.0, None, None, at(s), at(5000))
        for s in (90, 100)
    ]
    run_job(
        maintenance.rollup_repair,
        maintenance_sql.ROLLUP_REPAIR,
        backfill_readings=uploads,
    )
    assert_range_partitioned_by_time(namespace, "reading_history")
