"""Exactly-once streaming sinks for tables.

Every query started here stores its checkpoint with its target table, so it resumes after a stop
or a crash. With ``every`` the query runs at that trigger interval until it is stopped. Without it,
the query processes all available data and terminates. ``load_size`` is the row count of a new
query's initial load, which determines how its state is partitioned.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeline.functions.times import MINUTE, format_duration
from gaugeline.session import sized_for_state
from gaugeline.sources.files import Source
from gaugeline.sources.tables import AppendTable, AppendOnlyTable, Table


@dataclass(frozen=True)
class StreamingTable:
    """A table and the stream that maintains it.

    Attributes:
        table: The output table.
        start: Starts or resumes the stream. Accepts the trigger interval ``every``.
        state: Optional second table that stores the stream's state and checkpoint.
    """

    table: Table
    start: Callable[..., StreamingQuery]
    state: Table | None = None

    def drained(self) -> DataFrame:
        """Process the backlog, then read the table."""
        await_queries(self.start())
        return self.table.read()

    def reset(self) -> None:
        """Stop the stream, truncate the table, and clear the checkpoint and state."""
        tables = [self.table, self.state] if self.state else [self.table]
        stop_streams(*tables)
        for table in tables:
            table.clear()


def read_source_stream(source: Source, table: Table, **options: str) -> DataFrame:
    """Read ``source`` as the input stream for ``table``, without listing processed appends."""
    if isinstance(source, AppendTable):
        return source.resume_stream(table.checkpoint, **options)
    return source.stream(**options)


def _build_stream_writer(
    stream_df: DataFrame, table: Table, every: timedelta | None
) -> DataStreamWriter:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_duration(every)}
    )
    writer = stream_df.writeStream.queryName(table.stream_name).trigger(**trigger)
    return writer.option("checkpointLocation", table.checkpoint.path)


def append_stream(
    stream_df: DataFrame,
    table: AppendOnlyTable,
    every: timedelta | None = None,
    load_size: int | None = None,
) -> StreamingQuery:
    """Append ``stream_df`` through Spark's file sink, which must be the table's only writer."""
    writer = (
        _build_stream_writer(stream_df, table, every)
        .format("parquet")
        .outputMode("append")
    )
    with sized_for_state(stream_df.sparkSession, load_size):
        return writer.toTable(table.name, partitionBy=table.partition_by)


def for_each_batch(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, str], None],
    every: timedelta | None = None,
    load_size: int | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new or updated rows and a batch label.

    A batch that is replayed after a failure has the same label, so table writes that use the
    label are idempotent.
    """
    stream_name = table.stream_name

    def write_with_label(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{stream_name}.{batch_id:010d}")

    with sized_for_state(stream_df.sparkSession, load_size):
        return (
            _build_stream_writer(stream_df, table, every)
            .outputMode("update")
            .foreachBatch(write_with_label)
            .start()
        )


def parse_batch_id(label: str) -> int:
    """Extract the micro-batch ID from a label generated by :func:`for_each_batch`."""
    return int(label.rpartition(".")[2])


def make_stream_starter(
    source: Source,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    write_batch: Callable[[DataFrame, str], None],
) -> Callable[..., StreamingQuery]:
    """Return a function that starts :func:`for_each_batch` on the transformed ``source``.

    The function accepts the trigger interval ``every``.
    """
    return lambda every=None: for_each_batch(
        transform(read_source_stream(source, table)), table, write_batch, every
    )


def append_idempotent(table: AppendTable, batch_df: DataFrame, label: str) -> None:
    """Evaluate a micro-batch exactly once, and append it unless it was already written."""
    if table.has(label):
        # This replayed batch is already written, but it must still run to commit its state.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.append(batch_df, label)


def await_queries(*queries: StreamingQuery, within: timedelta = timedelta.max) -> bool:
    """Wait for all queries to terminate, and return whether they did so ``within`` the timeout.

    Queries are stopped on timeout. If one fails, the others are stopped and its error is raised.
    """
    deadline = time.monotonic() + within.total_seconds()
    try:
        pending = list(queries)
        while pending and time.monotonic() < deadline:
            pending = [
                query for query in pending if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
    return not pending


def keep_running(
    *starters: Callable[[], StreamingQuery], renewal: timedelta = 15 * MINUTE
) -> None:
    """Run streams until they are stopped, restarting them after each ``renewal`` interval.

    A stream lists all appends since its starting offset. Periodic restarts keep that file
    listing small for long-running streams.
    """
    while not await_queries(*(start() for start in starters), within=renewal):
        continue


def catch_up(*queries: StreamingQuery) -> None:
    """Wait until running queries, ordered upstream first, have written all available rows."""
    for query in queries:
        # The first call may return after a poll that listed the source just before rows arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def feeding(table: Table) -> StreamingQuery | None:
    """Return the session's active query that writes to ``table``, if any."""
    stream_name = table.stream_name
    return next(
        (query for query in table.spark.streams.active if query.name == stream_name),
        None,
    )


def stop_streams(*tables: Table) -> None:
    """Stop the session's active queries that write to ``tables``."""
    for query in filter(None, map(feeding, tables)):
        query.stop()
