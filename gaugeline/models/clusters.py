"""Cluster devices of all sensor types into steady, cycling and miscalibrated groups."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, get, lit, stddev_pop

from gaugeline.functions.measures import zero_if_constant
from gaugeline.functions.values import clamp, has_finite_value
from gaugeline.parallel import run_in_parallel
from gaugeline.sources.scratch import materialize

# Clamp deviations to this many amplitudes so that spikes do not dominate a device's features.
_MAX_DEVIATION = 3.0


def device_behaviour(
    readings: DataFrame, profiles: DataFrame, min_readings: int = 20
) -> DataFrame:
    """Compute each device's ``level`` and ``spread`` around its type's baseline, in amplitudes."""
    scales = profiles.filter(col("amplitude") > 0).select(
        "sensor_type", "baseline", "amplitude"
    )
    deviation = (col("reading_value") - col("baseline")) / col("amplitude")
    return (
        readings.filter(has_finite_value())
        .join(scales, "sensor_type")
        .withColumn("z", clamp(deviation, -_MAX_DEVIATION, _MAX_DEVIATION))
        .groupBy("device_id")
        .agg(
            count("*").alias("n"),
            avg("z").alias("level"),
            zero_if_constant("z", stddev_pop("z")).alias("spread"),
        )
        .filter(col("n") >= min_readings)
        .drop("n")
    )


def cluster_devices(behaviour: DataFrame, k: int = 4, n_init: int = 4) -> DataFrame:
    """Add ``cluster`` using k-means on level and spread. Clusters are numbered by ascending level.

    A single run may converge to a poor local optimum, so the best of ``n_init`` runs is kept.
    """
    points = materialize(behaviour).withColumn(
        "features", array_to_vector(array("level", "spread"))
    )
    if points.isEmpty():
        return points.select(*behaviour.columns, lit(0).alias("cluster"))

    estimators = [
        KMeans(k=k, seed=seed, initSteps=k, maxIter=100, tol=1e-9)
        for seed in range(n_init)
    ]
    models = run_in_parallel(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = [tuple(centre) for centre in best_model.clusterCenters()]
    cluster_ids = lit([sorted(centres).index(centre) for centre in centres])
    return best_model.transform(points).select(
        *behaviour.columns, get(cluster_ids, "prediction").alias("cluster")
    )
