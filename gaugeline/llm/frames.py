"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, when, xxhash64
from pyspark.sql.types import StructType

from gaugeline.llm.arrays import batch_by_bytes
from gaugeline.sources.scratch import materialize

Measure = Callable[[pa.LargeStringArray], Sequence[np.ndarray | pa.Array]]
_Task = Callable[[Iterator], Iterator]

# Assumes rows of a few numeric columns, which limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def unique_column_name() -> str:
    """Generate a column name that won't collide with any input column."""
    return f"_{uuid4().hex}"


def releasing_memory(task: _Task) -> _Task:
    """Wrap ``task`` to release unused Arrow memory on completion, so idle workers don't hold it."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten ``struct_col`` into top-level columns, replacing any with the same name."""
    tmp_col = unique_column_name()
    rows = rows.withColumn(tmp_col, struct_col)
    fields = rows.schema[tmp_col].dataType.names
    return rows.withColumns({field: col(tmp_col)[field] for field in fields}).drop(
        tmp_col
    )


def with_text_measures(
    docs: DataFrame,
    measure_factory: Callable[[], Measure],
    schema: str,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema``, computed only from ``text`` and without a shuffle.

    ``measure_factory`` is called once per task. The function it returns receives batches of about
    ``batch_bytes`` of text, with nulls replaced by empty strings, and returns one array per column.
    """
    return_type = StructType.fromDDL(schema)

    @arrow_udf(return_type)
    @releasing_memory
    def text_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = measure_factory()
        for batch in batches:
            for texts in batch_by_bytes(batch, batch_bytes):
                yield pa.StructArray.from_arrays(measure(texts), return_type.names)

    # Mark the UDF nondeterministic so that a filter on its output doesn't evaluate it again.
    return with_struct_fields(
        docs, text_measures.asNondeterministic()(col("text").cast("string"))
    )


def filter_on_derived_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter ``docs`` on columns added by ``transform``, returning only the original columns."""
    aliases = [
        name if name == "text" else unique_column_name() for name in docs.columns
    ]
    return (
        transform(docs.toDF(*aliases))
        .filter(condition)
        .select(aliases)
        .toDF(*docs.columns)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def stratified_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int, seed: int
) -> DataFrame:
    """Sample up to ``max_per_class`` ids per class, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` needs ``doc_id`` and a binary (0 or 1) column named by ``label_col``. Ids with
    missing or conflicting labels are excluded. The sample is deterministic for a given ``seed``,
    and only ids are shuffled to select it. If an id has several texts, the minimum is used.
    """
    label = col(label_col).cast("int")
    resolved_labels = materialize(
        labels.groupBy("doc_id")
        .agg(when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sort_keys = xxhash64("doc_id", lit(seed)), "doc_id"
    negatives, positives = (
        resolved_labels.filter(col("label") == value)
        .orderBy(*sort_keys)
        .limit(max_per_class)
        for value in (0, 1)
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    return sampled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
