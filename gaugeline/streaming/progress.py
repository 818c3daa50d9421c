"""Inspect a stream's checkpoint for its progress and the input of its current or next batch."""

import json
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame

from gaugeline.sources.files import ParquetSource, Source
from gaugeline.sources.tables import AppendTable, Table


@dataclass(frozen=True)
class CheckpointProgress:
    """Progress recorded in a stream's checkpoint.

    Attributes:
        watermark: Watermark after the last committed batch, in epoch microseconds.
        n_branches: Number of query plan branches that read a source, or 0 if the stream has never
            run. Spark cannot resume from the checkpoint if this number changes.
        is_interrupted: Whether a batch was left uncommitted and will be replayed.
    """

    watermark: int = 0
    n_branches: int = 0
    is_interrupted: bool = False


def read_checkpoint_progress(table: Table) -> CheckpointProgress:
    """Return the progress of the stream that writes to ``table``."""
    checkpoint = table.checkpoint

    def read_latest_entry(log_name: str) -> tuple[str | None, list[str]]:
        batch_id = max((checkpoint / log_name).names("[0-9]*"), key=int, default=None)
        if batch_id is None:
            return None, []
        return batch_id, (checkpoint / log_name).read_text(batch_id).splitlines()[1:]

    (started_id, offsets), (committed_id, commit) = read_latest_entry(
        "offsets"
    ), read_latest_entry("commits")
    watermark_ms = json.loads(commit[0])["nextBatchWatermarkMs"] if commit else 0
    return CheckpointProgress(
        1000 * watermark_ms, len(offsets[1:]), started_id != committed_id
    )


def read_backlog(
    source: Source, table: Table, progress: CheckpointProgress
) -> DataFrame | None:
    """Return the rows guaranteed to be in the next batch for ``table``, or None if unknown.

    Assumes the stream has no read options. More rows may arrive before it starts.
    """
    if progress.is_interrupted:
        return None
    if isinstance(source, AppendTable):
        return source.unread(table.checkpoint)
    return (
        source.read()
        if isinstance(source, ParquetSource) and not progress.n_branches
        else None
    )


def list_batch_files(table: Table, batch_id: int) -> list[str]:
    """List a started batch's input files for the first branch of the stream into ``table``."""
    offset_log = table.checkpoint / "offsets"
    source_log = table.checkpoint / "sources/0"

    def read_log_offset(batch: int) -> int:
        offset = offset_log.read_text(str(batch)).splitlines()[2] if batch >= 0 else "-"
        return -1 if offset == "-" else json.loads(offset)["logOffset"]

    offset_range = range(
        read_log_offset(batch_id - 1) + 1, read_log_offset(batch_id) + 1
    )
    if not offset_range:
        return []
    paths = [
        f"{source_log.path}/{name}"
        for n in offset_range
        for name in source_log.names(f"{{{n},{n}.compact}}")
    ]
    entries_df = table.spark.read.json(paths, "path string, batchId long")
    batch_entries = entries_df.filter(entries_df.batchId.isin(*offset_range)).collect()
    return sorted({unquote(entry.path) for entry in batch_entries})
