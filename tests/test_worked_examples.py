"""Test jobs on small synthetic inputs against hand-calculated results.

Times are seconds after midnight. Report lookback windows are measured from second 3610.
"""

import json

import pytest

from gaugeline.model import RAW_FIELDS
from gaugeline.plans import anomalies, fleet, ingest, inspection, reports, trends
from gaugeline.plans import delivery as deliveries
from tests.compare import assert_rows, to_tuples
from tests.rows import NAN, PROFILES, at, delivery, write_data_folder


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, raw_rows=(), **tables):
        data_dir = write_data_folder(
            tmp_path, raw_readings=raw_rows, sensor_profiles=PROFILES, **tables
        )
        return job(spark, data_dir)

    return run_job


def test_trends_exclude_window_spanning_cutoff_and_round_half_away_from_zero(run):
    raw_rows = [
        delivery("across", 2750),
        delivery("a", 2760, 0.125, arrived=2760.00025, status="ALERT"),
        delivery("b", 2761, -0.125, arrived=2760.99975, site="east"),
        delivery("ahead", 9000, 1.0),
        delivery("ahead", 9001, 2.0),
    ]
    expected = [
        (at(9000), "north", "temperature", 1.5, 2, 0, 1000.0),
        (at(2760), "east", "temperature", -0.13, 1, 0, -0.3),
        (at(2760), "north", "temperature", 0.13, 1, 1, 0.3),
    ]
    assert_rows(run(reports.recent_trends, raw_rows), expected, ordered=True)


def test_recent_anomalies_use_inclusive_cutoff_and_exclusive_threshold(run):
    raw_rows = [
        delivery("too old", 3009.5, 99.0),
        delivery("on the bound", 3010, 90.5, arrived=3010.00125),
        delivery("on the limit", 3500, 90.0),
        delivery("lower case", 3500, status="alert"),
        delivery("b", 3500, status="ALERT"),
        delivery("a", 3500, NAN),
    ]
    result_df = run(reports.recent_anomalies, raw_rows).select(
        "device_id", "ingest_lag_ms"
    )
    assert to_tuples(result_df) == [("a", 1000.0), ("b", 1000.0), ("on the bound", 1.3)]


@pytest.mark.parametrize(
    ("job", "limit"),
    [
        (reports.recent_trends, 50),
        (reports.recent_anomalies, 50),
        (inspection.latest, 100),
    ],
)
def test_row_limit_breaks_ties_by_ascending_name(run, job, limit):
    raw_rows = [
        delivery(f"{n:03d}", 3500, 99.0, site=f"{n:03d}") for n in reversed(range(120))
    ]
    result_df = run(job, [*raw_rows, delivery("z", 3600, 99.0, site="z")]).select(
        "site"
    )
    assert to_tuples(result_df) == [("z",), *((f"{n:03d}",) for n in range(limit - 1))]


def test_lookback_ignores_duplicates_of_old_readings(run):
    old_rows = [delivery("old", -86_400 * days) for days in range(1, 30)]
    redeliveries = [
        delivery("old", -86_400 * days, arrived=3600) for days in range(1, 31)
    ]
    raw_rows = [
        *old_rows,
        *redeliveries,
        delivery("edge", 0, arrived=3310),
        delivery("before", 0, arrived=9.5),
    ]
    assert to_tuples(run(reports.throughput, raw_rows)) == [(1, 2, 2, 0.0)]
    assert to_tuples(run(reports.freshness, raw_rows)) == [
        (2, at(3600), at(3610), 10, 3310, 2_595_600)
    ]


def test_site_counts_include_duplicates_and_sort_by_count_then_name(run):
    raw_rows = [delivery(None, 0, site=site) for site in "cbbaac" + "ddd"]
    assert to_tuples(run(inspection.count_by, raw_rows)) == [
        ("d", 3),
        ("a", 2),
        ("b", 2),
        ("c", 2),
    ]


LATE_ARRIVAL_DELIVERIES = [
    delivery("saved", 10),
    delivery(None, 200, arrived=200.1),
    delivery("same second", 0, arrived=200.9),
    delivery("saved", 10, arrived=201),
    *[delivery("on the mark", 80, arrived=201)] * 2,
    delivery("just in time", 80.5, arrived=201),
]


def test_late_reading_is_lost_unless_previously_delivered_on_time(run):
    lost_row = ("on the mark", "north", at(80), at(201), at(80), True)
    redelivered_row = ("saved", "north", at(10), at(201), at(80), False)
    assert_rows(
        run(deliveries.late_deliveries, LATE_ARRIVAL_DELIVERIES),
        [lost_row, lost_row, redelivered_row],
    )


def test_lateness_sweep_reports_data_loss_per_watermark_delay(run):
    rows_with_loss = [
        (10, 5, 3, 0.75),
        (30, 4, 2, 0.5),
        (60, 4, 2, 0.5),
        (120, 3, 1, 0.25),
    ]
    rows_without_loss = [(delay, 0, 0, 0.0) for delay in (300, 600, 1800)]
    assert_rows(
        run(deliveries.lateness_allowance_sweep, LATE_ARRIVAL_DELIVERIES),
        rows_with_loss + rows_without_loss,
    )


def test_clock_skew_is_flagged_only_beyond_five_seconds_from_lower_median(run):
    lags_by_device = {
        "fast": [-5],
        "edge": [-4],
        "usual": [1, 99],
        "slow edge": [6],
        "slow": [0, 7, 8],
    }
    raw_rows = [
        delivery(device, n, arrived=n + lag)
        for device, lags in lags_by_device.items()
        for n, lag in enumerate(lags)
    ]
    expected = [
        ("fast", 1, -5000.0, 6000.0, "ahead"),
        ("edge", 1, -4000.0, 5000.0, "ok"),
        ("usual", 2, 1000.0, 0.0, "ok"),
        ("slow edge", 1, 6000.0, -5000.0, "ok"),
        ("slow", 3, 7000.0, -6000.0, "behind"),
    ]
    assert_rows(run(fleet.clock_skew_by_device, raw_rows), expected)


def test_device_staleness_assigns_first_matching_state(run):
    registered_devices = [(name, "north", "temperature", 10) for name in "abcd"]
    raw_rows = [
        delivery("b", 3308.5, site="east"),
        delivery("c", 3400, site="east"),
        delivery("c", 0),
    ]
    expected = [
        ("a", "north", None, None, None, "never_seen"),
        ("b", "north", "east", at(3309.5), 301, "silent"),
        ("c", "north", "east", at(3401), 209, "moved"),
        ("d", "north", "north", at(3310), 300, "live"),
        ("e", None, "north", at(1), 3609, "unlisted"),
    ]
    raw_rows += [delivery("d", 3309), delivery("e", 0)]
    assert_rows(
        run(fleet.device_staleness, raw_rows, fleet_devices=registered_devices),
        expected,
    )


def test_completeness_counts_reporting_intervals_not_readings(run):
    registered_devices = [
        (name, "north", "flow", interval)
        for name, interval in [("a", 2000), ("b", 7200), ("c", 0)]
    ]
    raw_rows = [delivery("a", time) for time in (-3601, -3600, -3599, -1601, 3599)]
    raw_rows.append(delivery("b", 3600))
    expected = [("a", "north", 4, 2, 0.5), ("b", "north", 1, 0, 0.0)]
    assert_rows(
        run(fleet.device_completeness, raw_rows, fleet_devices=registered_devices),
        expected,
    )


def test_high_volume_threshold_is_one_percent_of_deliveries(run):
    delivery_counts = {"loud": 296, "": 3, "quiet": 1, None: 50}
    raw_rows = [
        delivery(device, 0)
        for device, count in delivery_counts.items()
        for _ in range(count)
    ]
    assert_rows(run(fleet.chatty_devices, raw_rows), [("loud", 296, 300), ("", 3, 300)])


def test_only_case_and_padding_count_as_misspelling(run):
    raw_rows = [
        delivery(name, n)
        for n, name in enumerate(["a-1", "A-1", "A-1", " a-1 ", "a_1"])
    ]
    result_df = run(
        fleet.misspelt_devices, raw_rows, fleet_devices=[("a-1", "north", "flow", 10)]
    )
    assert_rows(result_df, [("A-1", "a-1", 2, at(3)), (" a-1 ", "a-1", 1, at(4))])


def test_gap_counts_before_backfill_match_reading_gaps(spark, medium_dir):
    gaps_before_df = fleet.gaps_left_by_backfill(spark, medium_dir).filter(
        "n_gaps_before > 0"
    )
    gap_counts_df = fleet.reading_gaps(spark, medium_dir).groupBy("device_id").count()
    assert_rows(
        gaps_before_df.select("device_id", "n_gaps_before"), to_tuples(gap_counts_df)
    )


def test_sent_vs_landed_deduplicates_readings_per_producer_run(run):
    run_outcomes = {1: (at(4), 5), 2: (at(0), 0), 3: (None, None)}
    runs = [
        (run_id, "north", at(0), ended_at, 2.0, n_sent)
        for run_id, (ended_at, n_sent) in run_outcomes.items()
    ]
    raw_rows = [delivery("d", 0), delivery("d", 0), delivery("d", 1), delivery(None, 2)]
    raw_rows += [delivery("d", 0, run=other_run_id) for other_run_id in (2, 9, None)]
    expected = [
        (1, 5, 4, 2, 3, 0.5),
        (2, 0, 1, 1, -1, None),
        (3, None, 0, 0, None, None),
    ]
    assert_rows(
        run(deliveries.sent_vs_landed, raw_rows, producer_runs=runs).drop("site"),
        expected,
    )


def test_burst_requires_three_anomalies_and_ten_percent_rate_per_minute(run):
    counts_by_minute = {
        0: (3, 27),
        1: (4, 0),
        2: (3, 28),
        3: (2, 0),
        4: (3, 0),
        6: (3, 1),
    }
    raw_rows = [
        delivery(f"d{n}", 60 * minute, 99.0 if n < n_anomalies else 60.0)
        for minute, (n_anomalies, n_normal) in counts_by_minute.items()
        for n in range(n_anomalies + n_normal)
    ]
    bursts = [(0, 120, 34, 7, 4), (240, 300, 3, 3, 3), (360, 420, 4, 3, 3)]
    expected = [(at(start), at(end), *counts) for start, end, *counts in bursts]
    assert_rows(run(anomalies.anomaly_bursts, raw_rows).drop("site"), expected)


def test_top_three_anomalous_devices_per_site_break_ties_by_name(run):
    raw_rows = [delivery(name, time, 99.0) for time, name in enumerate("ddcba")]
    raw_rows += [delivery("a", 9), delivery("a", 10, site="calm")]
    expected = [
        (1, "d", 2, 2, 1.0, at(1)),
        (2, "a", 2, 1, 0.5, at(4)),
        (3, "b", 1, 1, 1.0, at(3)),
    ]
    assert_rows(run(anomalies.top_anomalous_devices, raw_rows).drop("site"), expected)


def test_status_agreement_compares_reported_and_derived_statuses(run):
    readings = [(67.0, "OK"), (65.0, "OK"), (90.0, None), (90.5, "alert")]
    raw_rows = [
        delivery("d", n, value, status=status)
        for n, (value, status) in enumerate(readings)
    ]
    result_df = run(
        anomalies.status_agreement, [*raw_rows, delivery("v", 0, kind="voltage")]
    ).drop("site")
    expected = [
        ("OK", "OK", 2, 0.5),
        ("missing", "WARN", 1, 0.25),
        ("other", "ALERT", 1, 0.25),
    ]
    assert_rows(result_df, expected)


def test_fleet_trend_weights_by_reading_count_and_uses_time_based_windows(run):
    raw_rows = [
        delivery("a", 0, 1.0),
        delivery("a", 1, 2.0),
        delivery("b", 0, 6.0, site="east"),
    ]
    raw_rows += [
        delivery("a", 60, 7.0),
        delivery("a", 61, NAN),
        delivery("a", 300, 1.0),
    ]
    expected = [
        (at(0), 2, 3, 3.0, 3.0, None),
        (at(60), 1, 1, 7.0, 4.0, 3.0),
        (at(300), 1, 1, 1.0, 4.0, None),
    ]
    assert_rows(
        run(trends.fleet_trend_by_sensor, raw_rows).drop("sensor_type"), expected
    )


def test_json_to_gold_emits_only_closed_windows(run):
    raw_rows = [
        delivery("d", 0, 95.0),
        delivery("d", 0, 1.0),
        delivery("d", 59, 65.0, status="ALERT"),
    ]
    raw_rows += [delivery("d", 60), delivery("d", 180)]
    payloads = [
        *(json.dumps(dict(zip(RAW_FIELDS, row))) for row in raw_rows),
        '{"cut off',
    ]
    lines = [
        (line_id, None, at(200), payload) for line_id, payload in enumerate(payloads)
    ]
    expected = [(at(0), at(60), "north", "temperature", 80.0, 2, 1, 2)]
    assert_rows(run(ingest.json_to_gold, ingest_lines=lines), expected)


def test_limit_change_impact_covers_readings_until_next_change(run):
    limits = {1: 80.0, 2: 95.0, 3: None}
    changes = [
        (n, "north", "temperature", limit, at(10 * n)) for n, limit in limits.items()
    ]
    readings = [
        (9, 85.0),
        (10, 85.0),
        (11, 80.0),
        (12, 99.0),
        (20, 95.0),
        (21, 91.0),
        (30, 91.0),
    ]
    raw_rows = [delivery("d", *row) for row in readings]
    result_df = run(anomalies.limit_change_impact, raw_rows, limit_changes=changes)
    assert_rows(
        result_df.select("change_id", "n_added", "n_hidden"),
        [(1, 1, 0), (2, 0, 2), (3, 0, 0)],
    )
