"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, when

from gaugeline.functions.reuse import self_join_key
from gaugeline.operators.slices import cumulative_window


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    bucket_width: float,
    count: str = "n_rows",
    repeats: str | None = None,
) -> DataFrame:
    """Compute each group's size ``n`` and nearest-rank percentiles, at rank ``ceil(n * p/100)``.

    Rows are pre-aggregated into value counts, then assigned to buckets of ``bucket_width``.
    Cumulative bucket sizes locate each target rank, and only those buckets are sorted. A task
    thus handles one bucket's distinct values or one group's buckets, never all of a group's rows.

    Args:
        df: Input with non-null ``keys`` and a finite ``value_col``.
        keys: Grouping columns; empty for a global aggregate.
        value_col: The column to rank.
        percents: Mapping of output column name to percentile, from 1 to 100.
        bucket_width: Bucket width, in the unit of ``value_col``. Does not affect the result.
        count: Name of the output column for ``n``.
        repeats: Optional frequency weight column; by default each row counts once.
    """
    bucket_keys = ["_bucket", *keys]
    value_counts = (
        df.groupBy(value_col, *keys)
        .agg((F.sum(repeats) if repeats else F.count("*")).alias("_n"))
        .withColumn("_bucket", self_join_key(floor(col(value_col) / bucket_width)))
        .repartition(*bucket_keys)
    )

    def reaches(rank: Column, percent: int) -> Column:
        return rank * 100 >= col(count) * percent

    window = Window.partitionBy(*keys)
    offset = col("_below")
    size = col("_size")
    contains_rank = [
        reaches(offset + size, p) & ~reaches(offset, p) for p in percents.values()
    ]
    # Ordering by the minimum value stops that column being pruned, so both sides reuse one shuffle.
    target_buckets = (
        value_counts.groupBy(*bucket_keys)
        .agg(F.sum("_n").alias("_size"), F.min(value_col).alias("_least"))
        .withColumn(
            "_below",
            F.sum(size).over(cumulative_window(window.orderBy("_least"))) - size,
        )
        .withColumn(count, F.sum(size).over(window))
        .filter(reduce(or_, contains_rank))
    )

    rank = offset + F.sum("_n").over(
        cumulative_window(Window.partitionBy(*bucket_keys).orderBy(value_col))
    )
    percentiles = [
        F.min(when(reaches(col("_rank"), percent), col(value_col))).alias(name)
        for name, percent in percents.items()
    ]
    ranked = value_counts.join(target_buckets, bucket_keys).withColumn("_rank", rank)
    return ranked.groupBy(*keys).agg(
        coalesce(F.max(count), lit(0)).alias(count), *percentiles
    )
