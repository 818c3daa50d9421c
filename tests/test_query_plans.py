"""Properties of the physical plans that matter on large tables."""

import re

import pytest

from gaugeline.history import LayerHistory, ReadingHistory
from gaugeline.operators import reports
from gaugeline.operators.backfill import upsert_uploads
from gaugeline.plans import (
    anomalies,
    delivery,
    fleet,
    inspection,
    series,
    series_sql,
    trends,
    trends_sql,
)
from gaugeline.plans import reports as report_jobs
from gaugeline.plans.inputs import AS_OF, readings
from gaugeline.plans.layers import create_layers
from gaugeline.sources.scratch import materialize
from tests.compare import assert_matches_sql

LAST_DATE_PARTITION_FILTER = r"PartitionFilters: \[[^]]*event_date#\d+ >= 2025-03-05"


def get_executed_plan(df):
    """Run ``df`` and return its final adaptive physical plan with full scan metadata."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_lookback_filters_are_pushed_down_to_table_scan(spark, namespace, small_dir):
    clean_df = readings(spark, small_dir)
    history = ReadingHistory(namespace, like=clean_df)
    history.load(clean_df)
    stored_df = history.table.read()
    assert "GreaterThanOrEqual(ingestion_time" in get_executed_plan(
        reports.throughput(stored_df, AS_OF)
    )
    feed_plan = get_executed_plan(reports.anomaly_feed(stored_df, as_of=AS_OF))
    assert "GreaterThanOrEqual(event_time" in feed_plan
    assert re.search(LAST_DATE_PARTITION_FILTER, feed_plan)
    assert "TakeOrderedAndProject" in feed_plan
    assert "Exchange" not in feed_plan


def test_reports_prune_date_partitions_of_streaming_tables(namespace, small_dir):
    layers = create_layers(namespace, small_dir)
    layers.drain()
    tables = {
        reports.trend_series: layers.rollup,
        reports.anomaly_feed: layers.anomalies,
    }
    for report, table in tables.items():
        assert re.search(
            LAST_DATE_PARTITION_FILTER,
            get_executed_plan(report(table.read(), as_of=AS_OF)),
        )


def test_lookback_filters_prune_clean_table_partitions(namespace, small_dir):
    layers = create_layers(namespace, small_dir)
    layers.drain()
    history = LayerHistory(namespace, layers)
    throughput_plan = get_executed_plan(history.snapshot().report("throughput", AS_OF))
    assert re.search(r"PartitionFilters: \[[^]]*append_hour#\d+L >= ", throughput_plan)
    history.compact()
    overview_plan = get_executed_plan(
        history.snapshot().report("freshness_overview", AS_OF)
    )
    scans = [
        line
        for line in overview_plan.splitlines()
        if re.search("FileScan.*reading_history", line)
    ]
    assert scans
    assert all(
        re.search(r"PartitionFilters: \[[^]]*= 2025-03-05", scan) for scan in scans
    )


@pytest.mark.parametrize(
    "job", [report_jobs.freshness, report_jobs.throughput, inspection.horizon_counts]
)
def test_lookback_filters_are_pushed_down_to_both_raw_scans(
    spark, small_dir, monkeypatch, job
):
    captured_dfs, df_class = [], type(spark.range(0))
    original_first = df_class.first
    monkeypatch.setattr(
        df_class, "first", lambda df: captured_dfs.append(df) or original_first(df)
    )
    assert "GreaterThanOrEqual(event_time,1.74" in get_executed_plan(
        job(spark, small_dir)
    )
    assert "GreaterThanOrEqual(arrived_at" in get_executed_plan(*captured_dfs)


def test_upsert_uses_one_join_and_scans_each_side_once(spark, small_dir):
    uploads_df = materialize(readings(spark, small_dir))
    stored_df = materialize(uploads_df.selectExpr("*", "'kept' AS origin"))
    plan = get_executed_plan(upsert_uploads(stored_df, uploads_df))
    assert (plan.count("Join"), plan.count("FileScan")) == (1, 2)


def test_raw_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    feed_plan = get_executed_plan(report_jobs.anomaly_feed(spark, small_dir))
    assert "GreaterThanOrEqual(event_time" in feed_plan
    read_schema = (
        "ReadSchema: struct<device_id:string,event_time:double,arrived_at:timestamp>"
    )
    assert read_schema in get_executed_plan(
        report_jobs.freshness_overview(spark, small_dir)
    )


def test_partial_deduplication_runs_before_shuffle(spark, small_dir):
    plan = get_executed_plan(readings(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"WindowGroupLimit .*Partial", plan.split("Exchange hashpartitioning")[1]
    )


@pytest.mark.parametrize(
    "job",
    [
        anomalies.anomalies_with_site_limits,
        anomalies.anomaly_bursts,
        anomalies.anomaly_context,
        delivery.late_deliveries,
        delivery.latency_by_flush_interval,
        delivery.latency_target_by_site,
        delivery.throughput_history,
        fleet.reading_gaps,
        series.resample_to_minutes,
        series.rolling_outliers,
        series.smoothed_readings,
        series.stuck_sensors,
        series.time_above_limit,
        trends.sensor_correlation,
    ],
    ids=lambda job: job.__name__,
)
def test_plans_avoid_repeated_raw_scans_python_udfs_and_cross_joins(
    spark, small_dir, job
):
    plan = get_executed_plan(job(spark, small_dir))
    assert plan.count("raw_readings.parquet") <= 1
    assert not re.search("Python|InPandas|CartesianProduct|NestedLoopJoin", plan)


def test_level_shift_alarms_aggregate_before_map_in_pandas(spark, small_dir):
    plan = get_executed_plan(series.level_shift_alarms(spark, small_dir))
    assert "partial_avg(reading_value" in plan.split("MapInPandas")[1]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (series.time_above_limit, series_sql.TIME_ABOVE_LIMIT),
        (trends.hourly_rollup, trends_sql.HOURLY_ROLLUP),
    ],
    ids=["dates", "hours"],
)
def test_results_are_independent_of_session_time_zone(spark, awkward_dir, job, sql):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches_sql(job(non_utc_session, awkward_dir), sql, awkward_dir)
