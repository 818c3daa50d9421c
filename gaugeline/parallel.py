"""Increase parallelism for workloads with too few partitions to use all cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_Result = TypeVar("_Result")


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has far fewer partitions, e.g. one gzip file."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], _Result]
) -> list[_Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
