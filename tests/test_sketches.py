"""Test that sketches stay within their error bounds on groups too large for exact results."""

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from gaugeline.operators.baselines import value_quantiles
from gaugeline.operators.delivery import active_devices
from tests.compare import assert_near_rank, to_records, to_tuples


@pytest.mark.parametrize("partitions", [3, 200])
def test_large_group_percentiles_are_within_rank_tolerance(spark, partitions):
    n_rows = 600_011
    shuffled_df = spark.range(n_rows, numPartitions=partitions).selectExpr(
        "'north' AS site",
        "'flow' AS sensor_type",
        f"double(id * 7919 % {n_rows}) AS reading_value",
    )
    [row] = to_records(value_quantiles(shuffled_df))
    for percentile in (1, 50, 95, 99):
        assert_near_rank(row[f"p{percentile:02d}"], range(n_rows), percentile)


def test_active_device_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    deliveries_df = spark.range(200_000).select(
        (col("id") % 150_000).cast("string").alias("device_id"),
        lit("flow").alias("sensor_type"),
        timestamp_seconds(floor(col("id") / 100_000) * 60).alias("arrived_at"),
    )
    estimates, estimates_with_duplicates = (
        to_tuples(active_devices(df).orderBy("arrival_minute").select("active_devices"))
        for df in (deliveries_df, deliveries_df.union(deliveries_df).repartition(5))
    )
    assert [count for (count,) in estimates] == pytest.approx(
        [100_000, 150_000], rel=0.05
    )
    assert estimates_with_duplicates == estimates
