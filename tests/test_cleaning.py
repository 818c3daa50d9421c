"""Test cleaning, quality rules, anomalies, rollups and reports against hand-computed results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import explode, lit, unix_micros

from gaugeline.functions.times import as_timestamp
from gaugeline.operators import quality, reports
from gaugeline.operators.anomalies import classify_status, detect_anomalies
from gaugeline.operators.cleaning import (
    CleaningPolicy,
    clean_readings,
    deduplicate,
    normalize_types,
)
from gaugeline.operators.rollup import window_rollup
from tests.compare import assert_rows, to_records, to_tuples
from tests.rows import (
    INF,
    NAN,
    PROFILES,
    at,
    create_clean_df,
    delivery,
    create_input_df,
)

EDGE_CASE_DELIVERIES = [
    delivery("d1", 0, 60.0, 1.5, "s1"),
    delivery("d1", 0, 61.0, 4, "s1"),
    delivery("d1", 59.75, 90.0, 60.25, "s1", status="WARN"),
    delivery("d1", 60, 90.125, 60.75, "s1"),
    delivery("d2", 10, 40.0, 12, "s1", "humidity", "%", "ALERT"),
    delivery("d3", 20, 9.0, 23, "s2", "vibration", None, None),
    delivery("d3", 30, 2.0, 31, "s2", "vibration", "mm/s", None),
    delivery("d4", 40, 999.0, 45, "s2", "voltage", "V"),
    delivery(None, 50, 120.0, 51, "s2", "pressure", "kPa", "ALERT"),
    delivery("d5", None, 101.0, 52, "s2", "pressure", "kPa"),
    delivery("d5", 200, 101.25, 202, "s2", "pressure", "kPa", "alert"),
]


@pytest.fixture(scope="module")
def clean(spark):
    return create_clean_df(spark, EDGE_CASE_DELIVERIES)


def test_keeps_first_delivery_and_drops_null_keys(clean):
    values = [60.0, 90.0, 90.125, 40.0, 9.0, 2.0, 999.0, 101.25]
    assert_rows(clean.select("reading_value"), [(value,) for value in values])


def test_deduplication_breaks_ties_ascending_with_nulls_first_and_nan_last(spark):
    versions = [(NAN, None), (INF, "C"), (INF, None)]
    rows = [delivery("d", 0, value, unit=unit) for value, unit in versions]
    for ordered_rows in (rows, rows[::-1]):
        assert_rows(
            create_clean_df(spark, ordered_rows).select("reading_value", "unit"),
            [(INF, None)],
        )


def test_invalid_event_times_become_null(spark):
    epoch_seconds = [NAN, INF, -1.0, 4e9, 1.7e12, None, 0.0, 1.9999999]
    raw_df = spark.range(1).select(explode(lit(epoch_seconds)).alias("event_time"))
    normalized_df = normalize_types(raw_df).select(unix_micros("event_time"))
    assert to_tuples(normalized_df) == [(None,)] * 6 + [(0,), (1_999_999,)]


def test_ingestion_time_defaults_to_processing_time(spark):
    start_time = datetime.now().astimezone()
    [reading] = to_records(clean_readings(create_input_df(spark, [delivery("d", 0)])))
    assert start_time <= reading["ingestion_time"] <= datetime.now().astimezone()
    lag = reading["ingestion_time"] - at(0)
    assert reading["ingest_lag_ms"] == pytest.approx(lag.total_seconds() * 1000)


def test_cleaning_is_idempotent(clean):
    policy = CleaningPolicy(clock=at(500), first_by=["ingestion_time"])
    first_pass_df = clean_readings(clean, policy)
    assert_rows(clean_readings(first_pass_df, policy), to_tuples(first_pass_df))


def test_as_timestamp_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        as_timestamp(datetime(2025, 1, 1))


def test_audit_counts_each_rule_before_dropping_rows(spark):
    deduplicated_df = deduplicate(
        normalize_types(create_input_df(spark, EDGE_CASE_DELIVERIES)),
        first_by=["arrived_at"],
    )
    assert_rows(
        quality.audit_rules(deduplicated_df),
        [
            ("device_id_not_null", "drop", 9, 1),
            ("event_time_not_null", "drop", 9, 1),
            ("known_sensor_type", "warn", 9, 1),
        ],
    )


def test_null_fails_custom_rule(clean):
    rules = [
        quality.QualityRule("metric", "unit <> 'V'", "drop"),
        quality.QualityRule("calm", "status = 'OK'"),
    ]
    dropped_df = clean.exceptAll(quality.drop_invalid(clean, rules))
    assert_rows(dropped_df.select("unit"), [("V",), (None,)])
    labelled_df = quality.label_failures(clean, rules).filter("site = 's2'")
    assert_rows(
        labelled_df.select("unit", "failed_rules", "dropped"),
        [
            (None, "calm,metric", True),
            ("mm/s", "calm", False),
            ("V", "metric", True),
            ("kPa", "calm", False),
        ],
    )


def test_rule_rejects_unknown_action():
    with pytest.raises(ValueError, match="action"):
        quality.QualityRule("any", "true", "fail")


@pytest.mark.parametrize(
    ("arguments", "values"),
    [((), [90.125, 40.0, 9.0]), (({"voltage": 250},), [40.0, 999.0]), (({},), [40.0])],
)
def test_anomalies_are_alerts_or_strictly_above_the_limit(clean, arguments, values):
    anomalies_df = detect_anomalies(clean, *arguments).select("reading_value")
    assert_rows(anomalies_df, [(value,) for value in values])


def test_status_thresholds_are_exclusive(spark):
    status_by_value = {
        63.0: "OK",
        67.0: "OK",
        62.875: "WARN",
        90.0: "WARN",
        90.125: "ALERT",
        NAN: "ALERT",
    }
    rows = [delivery("d", time, value) for time, value in enumerate(status_by_value)]
    rows.append(delivery("d", 99, 1.0, kind="voltage"))
    labelled_df = classify_status(
        create_clean_df(spark, rows),
        create_input_df(spark, PROFILES, "sensor_profiles"),
    )
    assert_rows(
        labelled_df.select("reading_value", "derived_status"),
        [*status_by_value.items(), (1.0, None)],
    )


def test_rollup_windows_are_half_open(clean):
    assert_rows(
        window_rollup(clean),
        [
            (at(0), at(60), "s1", "humidity", 40.0, 40.0, 40.0, 1, 1, 2000.0),
            (at(0), at(60), "s1", "temperature", 75.0, 60.0, 90.0, 2, 0, 1000.0),
            (at(0), at(60), "s2", "vibration", 5.5, 2.0, 9.0, 2, 0, 2000.0),
            (at(0), at(60), "s2", "voltage", 999.0, 999.0, 999.0, 1, 0, 5000.0),
            (at(60), at(120), "s1", "temperature", 90.125, 90.125, 90.125, 1, 0, 750.0),
            (at(180), at(240), "s2", "pressure", 101.25, 101.25, 101.25, 1, 0, 2000.0),
        ],
    )


def test_freshness_covers_five_minutes_and_overview_covers_all_history(clean):
    assert to_tuples(reports.freshness(clean, as_of=at(360))) == [
        (3, at(202), at(360), 158, 1, 2)
    ]
    assert to_tuples(reports.freshness_overview(clean, as_of=at(360))) == [
        (3, at(202), 158, 1, 5)
    ]


def test_only_overview_reports_staleness_without_recent_readings(clean):
    assert to_tuples(reports.freshness(clean, as_of=at(600))) == [
        (0, None, at(600), None, None, None)
    ]
    assert to_tuples(reports.freshness_overview(clean, as_of=at(600))) == [
        (0, at(202), 398, 1, 5)
    ]


def test_lookback_window_includes_lower_bound_and_future_rows(clean):
    assert to_tuples(reports.throughput(clean, as_of=at(262))) == [(1, 8, 8, 0.0)]
    assert to_tuples(reports.throughput(clean, as_of=at(120.25))) == [(3, 8, 8, 0.1)]
