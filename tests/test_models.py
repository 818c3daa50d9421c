"""Tests that check models against exact linear algebra or measure accuracy on held-out readings."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from gaugeline.functions.times import MINUTE
from gaugeline.models import breach, clusters, drift, forecast, joint, status
from gaugeline.operators.cleaning import ON_ARRIVAL, clean_readings
from gaugeline.plans import models as jobs
from gaugeline.plans.inputs import CUTOFF, readings
from gaugeline.sources.files import read_input
from tests.compare import (
    assert_rows,
    to_finite_records,
    group_records,
    to_records,
    to_tuples,
)
from tests.rows import PROFILES, at, create_clean_df, delivery, create_input_df


def get_event_minute(row):
    return row["event_time"].replace(second=0, microsecond=0)


def phase(row):
    return ((row["event_time"] - CUTOFF) % (5 * MINUTE)).total_seconds()


def build_design_matrix(rows):
    angles = np.array([phase(row) for row in rows]) * math.tau / 300
    return np.column_stack([np.ones(len(rows)), np.sin(angles), np.cos(angles)])


def fit_least_squares(rows):
    fits = {}
    non_alert_rows = [row for row in rows if row["status"] != "ALERT"]
    for (device,), series in group_records(non_alert_rows, "device_id").items():
        if len(series) >= 20 and len({phase(row) // 30 for row in series}) >= 4:
            values = np.array([row["reading_value"] for row in series])
            weights = np.linalg.lstsq(build_design_matrix(series), values)[0]
            sigma = np.sqrt(
                np.mean((values - build_design_matrix(series) @ weights) ** 2)
            )
            fits[device] = len(series), weights, float(sigma) if np.ptp(values) else 0.0
    return fits


def test_drift_fits_match_least_squares(spark, any_dir):
    fits = fit_least_squares(to_finite_records(readings(spark, any_dir)))
    expected = [
        (device, count, float(weights[0]), math.hypot(*weights[1:]), sigma)
        for device, (count, weights, sigma) in fits.items()
    ]
    assert_rows(jobs.drift_model_fit(spark, any_dir), expected)


def test_drift_outliers_are_scored_with_pre_cutoff_fit(spark, any_dir):
    rows = to_finite_records(readings(spark, any_dir))
    fits = fit_least_squares([row for row in rows if row["event_time"] < CUTOFF])
    expected = []
    for row in rows:
        _, weights, sigma = fits.get(row["device_id"], (0, None, 0.0))
        if row["event_time"] >= CUTOFF and sigma:
            fitted = float(build_design_matrix([row])[0] @ weights)
            if abs(score := (row["reading_value"] - fitted) / sigma) > 2.5:
                key = row["device_id"], row["event_time"]
                expected.append((*key, row["reading_value"], fitted, score))
    assert_rows(jobs.drift_residual_outliers(spark, any_dir), expected)


def test_device_with_constant_readings_has_zero_variance_and_is_not_scored(spark):
    values = [round(60 + step * 0.137, 3) for step in range(50)]
    rows = [
        delivery(str(value), -7.0 * step, value)
        for value in values
        for step in range(1, 200)
    ]
    constant_df = create_clean_df(spark, rows).repartition(7)
    fits_df = drift.fit_drift(constant_df)
    assert to_tuples(fits_df.select("amplitude", "noise_sigma")) == [(0.0, 0.0)] * 50
    changed_df = create_clean_df(
        spark, [delivery(str(value), 5, 80.0) for value in values]
    )
    assert drift.drift_outliers(changed_df, fits_df).isEmpty()
    behaviour_df = clusters.device_behaviour(
        constant_df, create_input_df(spark, PROFILES, "sensor_profiles")
    )
    assert to_tuples(behaviour_df.select("spread")) == [(0.0,)] * 50


def compute_minute_means(clean_df):
    non_alert_rows = [
        row for row in to_finite_records(clean_df) if row["status"] != "ALERT"
    ]
    means = {}
    for row in non_alert_rows:
        row["minute"] = get_event_minute(row)
    for (*key, minute), rows in group_records(
        non_alert_rows, "site", "sensor_type", "minute"
    ).items():
        mean = statistics.fmean(row["reading_value"] for row in rows)
        means.setdefault(tuple(key), {})[minute] = mean
    return means


def test_every_series_with_enough_history_gets_finite_forecast(spark, any_dir):
    start = CUTOFF + 45 * MINUTE
    expected = [
        (*key, start + step * MINUTE, means.get(start + step * MINUTE))
        for key, means in compute_minute_means(readings(spark, any_dir)).items()
        if sum(minute < start for minute in means) >= 30
        for step in range(15)
    ]
    result = jobs.minute_forecast(spark, any_dir).toArrow()
    assert_rows(result.drop_columns("forecast_value"), expected)
    assert all(map(math.isfinite, result["forecast_value"].to_pylist()))


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_halves_naive_baseline_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    start = CUTOFF + 45 * MINUTE
    series = compute_minute_means(readings(spark, data_dir))
    model_errors, naive_errors = [], []
    for site, sensor_type, _, forecast_value, actual in to_tuples(
        jobs.minute_forecast(spark, data_dir)
    ):
        if actual is not None:
            means = series[site, sensor_type]
            model_errors.append(abs(forecast_value - actual))
            naive_errors.append(
                abs(means[max(minute for minute in means if minute < start)] - actual)
            )
    assert statistics.median(model_errors) <= statistics.median(naive_errors) / 2


def test_forecast_does_not_leak_future_data(spark, small_dir):
    clean_df = readings(spark, small_dir)
    full_forecast_df, pre_cutoff_forecast_df = (
        forecast.forecast_minutes(df, CUTOFF).drop("actual_value")
        for df in (clean_df, clean_df.filter(col("event_time") < CUTOFF))
    )
    assert_rows(full_forecast_df, to_tuples(pre_cutoff_forecast_df))


def test_status_is_predicted_for_every_post_cutoff_reading(spark, any_dir):
    post_cutoff_rows = [
        row
        for row in to_finite_records(readings(spark, any_dir))
        if row["event_time"] >= CUTOFF
    ]
    result = jobs.status_classifier(spark, any_dir).toArrow()
    expected = [
        (row["device_id"], row["event_time"], row["status"]) for row in post_cutoff_rows
    ]
    assert_rows(result.drop_columns("predicted_status"), expected)
    assert set(result["predicted_status"].to_pylist()) <= {"OK", "WARN", "ALERT"}


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_status_classifier_meets_accuracy_thresholds(spark, request, folder):
    result_df = jobs.status_classifier(spark, request.getfixturevalue(folder))
    confusion_matrix = Counter(
        to_tuples(result_df.select("status", "predicted_status"))
    )

    def compute_accuracy(*labels):
        total = sum(
            count for (actual, _), count in confusion_matrix.items() if actual in labels
        )
        return sum(confusion_matrix[label, label] for label in labels) / total

    assert compute_accuracy("OK", "WARN", "ALERT") >= 0.9
    assert compute_accuracy("ALERT") >= 0.8


def test_status_bands_fall_back_from_unit_to_type(spark):
    def make_labelled_rows(unit, values, limit):
        return [
            delivery(
                unit,
                time,
                value,
                unit=unit,
                status="ALERT" if value > limit else "WARN",
            )
            for time, value in enumerate(values)
        ]

    train_rows = make_labelled_rows(
        "C", np.linspace(0, 300, 900), 90
    ) + make_labelled_rows("F", range(100, 300), 194)
    model = status.train_status_bands(create_clean_df(spark, train_rows))
    cases = [
        ("temperature", "F"),
        ("temperature", "C"),
        (" Temperature", None),
        ("flow", "C"),
    ]
    test_rows = [
        delivery("d", n, 150, kind=sensor_type, unit=unit)
        for n, (sensor_type, unit) in enumerate(cases)
    ]
    predictions_df = status.predict_status(
        create_clean_df(spark, test_rows), model
    ).orderBy("event_time")
    assert [row.predicted_status for row in predictions_df.collect()] == [
        "WARN",
        "ALERT",
        "ALERT",
        "OK",
    ]


def test_breach_examples_and_labels_match_reference(spark, any_dir):
    profiles_df = read_input(spark, any_dir, "sensor_profiles")
    limits = dict(to_tuples(profiles_df.select("sensor_type", "upper_limit")))
    breach_flags = {}
    for row in to_finite_records(readings(spark, any_dir)):
        if row["sensor_type"] in limits:
            exceeds_limit = row["reading_value"] > limits[row["sensor_type"]]
            breach_flags.setdefault(
                (row["device_id"], get_event_minute(row)), []
            ).append(exceeds_limit)
    expected = []
    for (device, minute), current_flags in breach_flags.items():
        if minute >= CUTOFF and not any(current_flags):
            future_flags = sum(
                (
                    breach_flags.get((device, minute + n * MINUTE), [])
                    for n in range(1, 6)
                ),
                [],
            )
            expected.append(
                (
                    device,
                    minute,
                    2 * sum(future_flags) > len(future_flags) if future_flags else None,
                )
            )
    result = jobs.limit_breach_warning(spark, any_dir).toArrow()
    assert_rows(result.drop_columns("risk"), expected)
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


def test_breach_risk_meets_auc_threshold(spark, medium_dir):
    rows = to_records(jobs.limit_breach_warning(spark, medium_dir))
    positive_scores, negative_scores = (
        np.array([row["risk"] for row in rows if row["breached"] is label])
        for label in (True, False)
    )
    assert len(positive_scores) >= 20
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.7


def test_breach_training_and_features_do_not_leak_future_data(spark, awkward_dir):
    clean_df = readings(spark, awkward_dir)
    profiles_df = read_input(spark, awkward_dir, "sensor_profiles")
    full_df = breach.build_breach_examples(clean_df, profiles_df)
    pre_cutoff_df = breach.build_breach_examples(
        clean_df.filter(col("event_time") < CUTOFF), profiles_df
    )
    filtered_df = full_df.filter(col("window_start") < CUTOFF)
    assert_rows(filtered_df.drop("breached"), to_tuples(pre_cutoff_df.drop("breached")))
    weights = [
        breach.train_breach_model(examples_df, CUTOFF)
        for examples_df in (full_df, pre_cutoff_df)
    ]
    assert_rows(weights[0], to_tuples(weights[1]), tolerance=1e-6)


def test_devices_are_assigned_to_nearest_centroid(spark, any_dir):
    periodic_profiles_df = read_input(spark, any_dir, "sensor_profiles").filter(
        "amplitude > 0"
    )
    profiles = {row[0]: row for row in to_tuples(periodic_profiles_df)}
    matched_rows = [
        r
        for r in to_finite_records(readings(spark, any_dir))
        if r["sensor_type"] in profiles
    ]
    expected = []
    for (device,), rows in group_records(matched_rows, "device_id").items():
        scales = np.array([profiles[row["sensor_type"]][2:4] for row in rows])
        z = np.clip(
            ([row["reading_value"] for row in rows] - scales[:, 0]) / scales[:, 1],
            -3,
            3,
        )
        if len(rows) >= 20:
            expected.append((device, float(z.mean()), float(z.std())))
    result = jobs.device_clusters(spark, any_dir).toArrow()
    assert_rows(result.drop_columns("cluster"), expected)
    if not expected:
        return

    points = np.column_stack([result["level"], result["spread"]])
    labels = result["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (
        distances.min(axis=1).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_joint_scores_are_mahalanobis_distances(spark):
    rng = random.Random(1)
    baselines = {"temperature": 65, "humidity": 45, "vibration": 3, "pressure": 100}

    def make_minute_rows(minute, **offsets):
        shared_offset = rng.gauss(0, 1)
        offsets = {
            sensor: shared_offset + rng.gauss(0, 0.1) for sensor in baselines
        } | offsets
        return [
            delivery(
                sensor, minute * 60, baselines[sensor] + offsets[sensor], kind=sensor
            )
            for sensor in baselines
        ]

    train_rows = [row for minute in range(100) for row in make_minute_rows(-minute - 1)]
    train_df = joint.site_minute_means(create_clean_df(spark, train_rows))
    correlated_rows = make_minute_rows(0, **dict.fromkeys(baselines, 1.5))
    divergent_rows = make_minute_rows(
        1, **dict.fromkeys(baselines, 1.0) | {"humidity": -1.5}
    )
    incomplete_rows = make_minute_rows(2, **dict.fromkeys(baselines, 1.0))[1:3]
    test_df = joint.site_minute_means(
        create_clean_df(spark, correlated_rows + divergent_rows + incomplete_rows)
    )
    model = joint.fit_joint_behaviour(train_df)
    scored_rows = to_records(
        joint.score_joint_behaviour(test_df, model).orderBy("window_start")
    )
    assert [row["n_types"] for row in scored_rows] == [4, 4, 2]
    assert [row["is_odd"] for row in scored_rows] == [False, True, False]
    assert (scored_rows[1]["window_start"], scored_rows[1]["main_type"]) == (
        at(60),
        "humidity",
    )

    train_matrix = np.array(to_tuples(train_df.select(*baselines)))
    covariance = np.cov(train_matrix.T) + np.diag(
        0.01 * train_matrix.var(axis=0, ddof=1) + 1e-6
    )
    for row in scored_rows:
        observed = [
            index for index, sensor in enumerate(baselines) if row[sensor] is not None
        ]
        delta = [
            row[sensor] for sensor in baselines if row[sensor] is not None
        ] - train_matrix.mean(axis=0)[observed]
        distance = math.sqrt(
            delta @ np.linalg.solve(covariance[np.ix_(observed, observed)], delta)
        )
        assert row["score"] == pytest.approx(distance)


def test_joint_scores_are_finite_and_cover_post_cutoff_minutes(spark, any_dir):
    rows = to_records(jobs.multisensor_anomaly_score(spark, any_dir))
    assert len({(row["site"], row["window_start"]) for row in rows}) == len(rows)
    assert (
        len(rows)
        == joint.site_minute_means(readings(spark, any_dir, since=CUTOFF)).count()
    )
    for row in rows:
        assert 0 <= row["score"] < math.inf if row["n_types"] else row["score"] is None
        assert row["odd_within_limits"] == (row["is_odd"] and not row["n_anomalies"])


def test_detects_faults_injected_into_held_out_minutes(spark, medium_dir):
    clean_df = clean_readings(
        read_input(spark, medium_dir, "coupled_readings"), ON_ARRIVAL
    )
    minute_means_df = (
        joint.site_minute_means(clean_df)
        .filter(col("window_start") < CUTOFF)
        .dropna()
        .cache()
    )
    is_held_out = F.minute("window_start") % 4 == 0
    model = joint.fit_joint_behaviour(minute_means_df.filter(~is_held_out))
    normal_df = (
        minute_means_df.filter(is_held_out)
        .join(model, "site")
        .filter("means[0] IS NOT NULL")
    )
    # Inject synthetic faults: mirror temperature about its mean where it is over one standard deviation away.
    deviation = col("temperature") - col("means")[0]
    faulty_df = normal_df.filter(deviation**2 > col("covariance")[0][0])
    faulty_df = faulty_df.withColumn("temperature", col("temperature") - 2 * deviation)

    def compute_anomaly_rate(df):
        scored_df = joint.score_joint_behaviour(
            df.select(minute_means_df.columns), model
        )
        return scored_df.agg(avg(col("is_odd").cast("int"))).first()[0]

    assert (
        compute_anomaly_rate(normal_df) < 0.1 and compute_anomaly_rate(faulty_df) > 0.9
    )


def test_site_without_model_is_not_scored(spark):
    minute_means_df = joint.site_minute_means(
        create_clean_df(spark, [delivery("d", 0)])
    )
    scored_df = joint.score_joint_behaviour(
        minute_means_df, joint.fit_joint_behaviour(minute_means_df.limit(0))
    )
    assert_rows(scored_df.select("score", "is_odd", "main_type"), [(None, False, None)])


def test_fallback_breach_weights_are_flagged(spark, caplog):
    no_breach_df = create_clean_df(
        spark, [delivery("d", -60 * minute) for minute in range(30)]
    )
    examples_df = breach.build_breach_examples(
        no_breach_df, create_input_df(spark, PROFILES, "sensor_profiles")
    )
    assert_rows(
        breach.train_breach_model(examples_df, CUTOFF).select("is_fallback").distinct(),
        [(True,)],
    )
    assert "hand-set" in caplog.text
