"""Jobs that train models on earlier readings in a data directory and score later ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions.times import MINUTE
from gaugeline.models import breach, clusters, drift, forecast, joint, status
from gaugeline.plans.inputs import CUTOFF, readings
from gaugeline.sources.files import read_input
from gaugeline.sources.scratch import materialize
from gaugeline.sources.tables import Namespace, SnapshotTable


def _stored(
    model: DataFrame, table_name: str, comment: str, namespace: Namespace | None
) -> DataFrame:
    namespace = namespace or Namespace.scratch(model.sparkSession)
    return SnapshotTable.store(namespace, table_name, model, comment).read()


def drift_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's baseline, drift amplitude and noise level."""
    return drift.fit_drift(readings(spark, data_dir)).drop("sin_weight", "cos_weight")


def drift_residual_outliers(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Fit the drift model on readings before ``cutoff`` and return outliers among the rest."""
    model_df = materialize(drift.fit_drift(readings(spark, data_dir, until=cutoff)))
    return drift.drift_outliers(
        readings(spark, data_dir, "reading_value", since=cutoff), model_df
    )


def minute_forecast(
    spark: SparkSession, data_dir: str, start: datetime = CUTOFF + 45 * MINUTE
) -> DataFrame:
    """Return forecast and actual per-minute means for the 15 minutes from ``start``."""
    return forecast.forecast_minutes(readings(spark, data_dir), start)


def status_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Train and store a status classifier on readings before ``cutoff``, then classify the rest."""
    bands_df = status.train_status_bands(readings(spark, data_dir, until=cutoff))
    model_df = _stored(
        bands_df, "status_model", "Value bands of each status", namespace
    )
    return status.predict_status(
        readings(spark, data_dir, since=cutoff), model_df
    ).select("device_id", "event_time", "status", "predicted_status")


def limit_breach_warning(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Score each device's risk of a sustained breach in the next five minutes, from ``cutoff`` on."""
    profiles_df = read_input(spark, data_dir, "sensor_profiles")
    examples_df = materialize(
        breach.build_breach_examples(
            readings(spark, data_dir, "reading_value"), profiles_df
        )
    )
    weights_df = breach.train_breach_model(examples_df, until=cutoff)
    model_df = _stored(
        weights_df, "breach_model", "Weights of the breach warning", namespace
    )
    scored_df = breach.score_breach_risk(
        examples_df.filter(col("window_start") >= cutoff), model_df
    )
    return scored_df.select("device_id", "window_start", "risk", "breached")


def device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices of all sensor types into four clusters by level and variability."""
    profiles_df = read_input(spark, data_dir, "sensor_profiles")
    readings_df = readings(spark, data_dir, through="reading_value")
    return clusters.cluster_devices(clusters.device_behaviour(readings_df, profiles_df))


def multisensor_anomaly_score(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Score each site and minute from ``cutoff`` on with a multivariate model of earlier readings."""
    fitted_df = joint.fit_joint_behaviour(
        joint.site_minute_means(readings(spark, data_dir, until=cutoff))
    )
    model_df = _stored(
        fitted_df, "joint_model", "Mean and covariance of each site's types", namespace
    )
    features_df = joint.site_minute_means(readings(spark, data_dir, since=cutoff))
    return joint.score_joint_behaviour(features_df, model_df)
