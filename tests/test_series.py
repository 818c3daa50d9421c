"""Compare time-sliced and iterative operators with sequential reference implementations."""

import statistics
from datetime import timedelta

import pytest

from gaugeline.functions.times import MINUTE, SECOND
from gaugeline.operators import anomalies, baselines, series
from gaugeline.operators.slices import choose_device_slice_widths, choose_slice_width
from gaugeline.plans import anomalies_sql, fleet_sql, series_sql
from gaugeline.plans import series as jobs
from gaugeline.plans.inputs import readings
from gaugeline.sources.files import read_input
from tests.compare import (
    assert_matches_sql,
    assert_near_rank,
    assert_rows,
    to_finite_records,
    group_records,
    to_records,
    to_tuples,
)
from tests.rows import create_clean_df, delivery

BUCKET_WIDTHS = [7 * SECOND, timedelta(days=3)]


@pytest.mark.parametrize("width", BUCKET_WIDTHS, ids=str)
@pytest.mark.parametrize(
    ("operator", "tables", "sql"),
    [
        (series.reading_gaps, ["fleet_devices"], fleet_sql.READING_GAPS),
        (series.stuck_stretches, [], series_sql.STUCK_SENSORS),
        (series.unit_switches, [], series_sql.UNIT_SWITCHES),
        (series.rolling_outliers, [], series_sql.ROLLING_OUTLIERS),
        (anomalies.anomaly_context, [], anomalies_sql.ANOMALY_CONTEXT),
        (series.resample, [], series_sql.RESAMPLE_TO_MINUTES),
        (series.time_above_limit, ["sensor_profiles"], series_sql.TIME_ABOVE_LIMIT),
        (
            anomalies.anomalies_under_site_limits,
            ["limit_changes", "sensor_profiles"],
            anomalies_sql.ANOMALIES_WITH_SITE_LIMITS,
        ),
    ],
    ids=[
        "gaps",
        "stuck",
        "units",
        "outliers",
        "context",
        "resample",
        "above",
        "site_limits",
    ],
)
def test_results_are_independent_of_slice_width(
    spark, awkward_dir, operator, tables, sql, width
):
    lookup_dfs = [read_input(spark, awkward_dir, name) for name in tables]
    result = operator(
        readings(spark, awkward_dir), *lookup_dfs, slice_width=width
    ).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, sql, awkward_dir)


@pytest.mark.parametrize(
    ("max_rows", "width"),
    [(600, 5 * MINUTE), (599, MINUTE), (20, 10 * SECOND), (0, SECOND / 10)],
)
def test_slice_width_adapts_to_highest_volume_device(spark, max_rows, width):
    rows = [delivery("busy", i / 2) for i in range(1200)] + [delivery("calm", 0)]
    assert choose_slice_width(create_clean_df(spark, rows), max_rows=max_rows) == width


def compute_reference_ewma(clean_df, half_life=MINUTE):
    for (device,), rows in group_records(
        to_finite_records(clean_df), "device_id"
    ).items():
        ewma = rows[0]["reading_value"]
        last_event_time = rows[0]["event_time"]
        for row in rows:
            decay = 0.5 ** ((row["event_time"] - last_event_time) / half_life)
            ewma = decay * ewma + (1 - decay) * row["reading_value"]
            last_event_time = row["event_time"]
            yield device, last_event_time, row["reading_value"], ewma


def test_smoothing_matches_reference_ewma(spark, any_dir):
    expected = list(compute_reference_ewma(readings(spark, any_dir)))
    assert_rows(jobs.smoothed_readings(spark, any_dir), expected)


@pytest.mark.parametrize("width", BUCKET_WIDTHS, ids=str)
@pytest.mark.parametrize("half_life", [SECOND / 10, 30 * MINUTE], ids=str)
def test_ewma_matches_reference_across_half_lives_and_widths(
    spark, awkward_dir, half_life, width
):
    clean_df = readings(spark, awkward_dir)
    assert_rows(
        series.with_exponential_moving_average(clean_df, half_life, width),
        list(compute_reference_ewma(clean_df, half_life)),
    )


def test_ewma_preserves_constant_series_exactly(spark):
    clean_df = create_clean_df(spark, [delivery("d", i * 37.3, 0.1) for i in range(50)])
    assert set(
        to_tuples(
            series.with_exponential_moving_average(clean_df).select("smoothed_value")
        )
    ) == {(0.1,)}


def test_level_shift_state_persists_across_arrow_batches(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    alarms = jobs.level_shift_alarms(session, awkward_dir).toArrow()
    assert set(alarms["direction"].to_pylist()) == {"up", "down"}
    assert_matches_sql(alarms, series_sql.LEVEL_SHIFT_ALARMS, awkward_dir)


def compute_reference_sigma_clipping(clean_df):
    for key, rows in group_records(
        to_finite_records(clean_df), "site", "sensor_type"
    ).items():
        values, iterations = [row["reading_value"] for row in rows], 0
        while iterations < 10:
            mean, sigma = statistics.mean(values), statistics.pstdev(values)
            inliers = [value for value in values if abs(value - mean) <= 2.5 * sigma]
            if len(inliers) == len(values):
                break
            values, iterations = inliers, iterations + 1
        mean, sigma = statistics.mean(values), statistics.pstdev(values)
        yield *key, mean, sigma, len(values), len(rows) - len(values), iterations


def test_sigma_clipping_matches_reference(spark, any_dir):
    expected = list(compute_reference_sigma_clipping(readings(spark, any_dir)))
    assert_rows(jobs.clipped_baselines(spark, any_dir), expected)


def test_sigma_clipping_stops_after_ten_iterations(spark):
    exponential_rows = [delivery("d", i, 3.0**i) for i in range(40)]
    constant_rows = [delivery("e", i, 0.1, site="south") for i in range(7)]
    clean_df = create_clean_df(spark, exponential_rows + constant_rows)
    expected = list(compute_reference_sigma_clipping(clean_df))
    assert sorted(row[-1] for row in expected) == [0, 10]
    assert_rows(baselines.clipped_baselines(clean_df), expected)


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    groups = group_records(
        to_finite_records(readings(spark, any_dir)), "site", "sensor_type"
    )
    result = to_records(jobs.value_quantiles_approx(spark, any_dir))
    assert sorted((row["site"], row["sensor_type"]) for row in result) == sorted(groups)
    for row in result:
        values = [
            reading["reading_value"]
            for reading in groups[row["site"], row["sensor_type"]]
        ]
        assert row["n_readings"] == len(values)
        assert (row["min_value"], row["max_value"]) == (min(values), max(values))
        for percentile in (1, 50, 95, 99):
            assert_near_rank(row[f"p{percentile:02d}"], values, percentile)


def test_only_high_volume_devices_get_narrow_slices(spark, awkward_dir):
    clean_df = readings(spark, awkward_dir)
    widths_df = choose_device_slice_widths(clean_df, max_rows=300)
    assert 0 < widths_df.count() < clean_df.select("device_id").distinct().count()
    outliers_df = series.rolling_outliers(clean_df, slice_width=widths_df)
    assert_matches_sql(outliers_df, series_sql.ROLLING_OUTLIERS, awkward_dir)
