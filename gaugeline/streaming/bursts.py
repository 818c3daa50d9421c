"""Prevent a large load from bloating the state store of a running cleaning stream.

Most keys in such a load would be stored by one micro-batch and evicted by the next. Their records
are deduplicated within the batch instead, and only the remaining ones go through the state store.
"""

import re
from itertools import accumulate

from pyspark.sql import DataFrame

from gaugeline.operators.cleaning import (
    CleaningPolicy,
    normalize_types,
    finalized_time_range,
)
from gaugeline.operators.stretches import TimeRangePartitioner, choose_time_partitioner
from gaugeline.sources.folders import Folder, OwnedFolder
from gaugeline.sources.tables import AppendTable, Table
from gaugeline.streaming.progress import list_batch_files, read_checkpoint_progress

_BOUNDS_FILE = "bounds.csv"
_BOUNDS_SCHEMA = "_late_before long, _settled_from long, _settled_before long"


class LargeBatchTracker:
    """Tracks the :func:`finalized_time_range` of each micro-batch reading at least ``min_bytes``.

    A running stream's plan is fixed, but the finalized range changes from batch to batch. Tasks
    therefore read it from a single-line file, which the sink writes before computing the batch.
    Each instance serves one run of the stream from ``raw`` into ``table``.
    """

    def __init__(
        self, raw: AppendTable, table: Table, policy: CleaningPolicy, min_bytes: int
    ):
        self._raw = raw
        self._table = table
        self._policy = policy
        self._min_bytes = min_bytes
        self._folder = OwnedFolder(table.checkpoint, prefix="settled")
        self._folder.remove_at_exit()
        self._late_before = -(2**63)
        self._settled = range(0)
        self._announce(range(0))

    def bounds(self) -> DataFrame:
        """Return one row with the late-data cutoff from earlier batches and the current range."""
        bounds_df = self._raw.spark.read.csv(
            f"{self._folder.path}/{_BOUNDS_FILE}", _BOUNDS_SCHEMA
        )
        # Avoid a broadcast, which would read the file at planning time, before the sink writes it.
        return bounds_df.hint("shuffle_replicate_nl")

    def settle(self, batch_id: int) -> tuple[range, TimeRangePartitioner | None]:
        """Determine and publish a micro-batch's finalized time range before it is computed.

        Return the range and a partitioner for the batch (``None`` if the range is empty).
        """
        spark, finalized_range = self._raw.spark, range(0)
        files = list_batch_files(self._table, batch_id)
        cumulative_sizes = accumulate(Folder(spark, file).size() for file in files)
        if any(size >= self._min_bytes for size in cumulative_sizes):
            escaped_paths = (re.sub(r"[\\*?[\]{}]", r"\\\g<0>", file) for file in files)
            batch_df = spark.read.schema(self._raw.schema).parquet(*escaped_paths)
            finalized_range = finalized_time_range(
                batch_df, self._policy, read_checkpoint_progress(self._table).watermark
            )
        if finalized_range or self._settled:
            self._announce(finalized_range)
        return finalized_range, (
            choose_time_partitioner(normalize_types(batch_df))
            if finalized_range
            else None
        )

    def _announce(self, finalized_range: range) -> None:
        if self._settled:
            # Spark would not start dropping duplicates in this range until one batch later.
            self._late_before = self._settled.stop
        self._settled = finalized_range
        # Use fixed-width values: the stream lists the file only once, so its size must not change.
        bounds = (
            f"{bound:020d}"
            for bound in (
                self._late_before,
                finalized_range.start,
                finalized_range.stop,
            )
        )
        self._folder.write_text(_BOUNDS_FILE, ",".join(bounds))
