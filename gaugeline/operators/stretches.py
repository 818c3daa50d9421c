"""Range-partition a large batch by event time, scaling the partition count with its size.

With hash partitioning into a fixed number of tasks, each task's sort grows with the batch and every
file contains rows from every minute. A task that handles one time range sorts a bounded number of
rows. Its output file can also be pre-aggregated before the next shuffle, and expires as a whole.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, pmod, xxhash64

from gaugeline.functions.times import epoch_micros, floor_div

# About 100 MB in a sort buffer.
ROWS_PER_TASK = 500_000

TASK = "_task"


def _place() -> Column:
    """Return event time in microseconds, salted by device so simultaneous readings can be split.

    The salt is under a second. Rows with a null event time are hashed across the whole timeline.
    """
    device_hash = xxhash64("device_id")
    return coalesce(
        epoch_micros("event_time") + pmod(device_hash, 10**6), pmod(device_hash, 2**52)
    )


@dataclass(frozen=True)
class TimeRangePartitioner:
    """Assigns ranges of ``width`` microseconds, aligned to ``origin``, to tasks round-robin."""

    origin: int
    width: int
    n_tasks: int

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by a new ``TASK`` column derived from device ID and event time."""
        partition_id = pmod(floor_div(_place() - self.origin, self.width), self.n_tasks)
        return rows.withColumn(TASK, partition_id.cast("int")).repartitionById(
            self.n_tasks, TASK
        )


def choose_time_partitioner(rows: DataFrame) -> TimeRangePartitioner | None:
    """Choose a partitioner sized for the peak event rate in ``rows``. This affects only the plan.

    Returns None when hash partitioning is better: for small inputs, and for one heavily duplicated
    reading, which time ranges cannot split but which can be deduplicated before the shuffle.
    """
    n_rows = rows.count()
    if n_rows <= ROWS_PER_TASK:
        return None
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(ceil(n_rows / ROWS_PER_TASK), 2 * cores)
    sampled_times = rows.sample(min(1.0, 2000 * n_buckets / n_rows), seed=0).select(
        _place().alias("at")
    )
    probabilities = [i / n_buckets for i in range(n_buckets + 1)]
    bounds = [
        int(quantile)
        for quantile in sampled_times.approxQuantile(
            "at", probabilities, 0.02 / n_buckets
        )
    ]
    width = min((upper - lower for lower, upper in pairwise(bounds)), default=0)
    # Quantile buckets in low-volume periods span several ranges, so allocate extra partitions.
    return TimeRangePartitioner(bounds[1], width, 2 * n_buckets) if width else None
