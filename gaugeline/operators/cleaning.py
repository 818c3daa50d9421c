"""Cast, deduplicate, validate and timestamp raw deliveries, in batch or streaming mode."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    reflect,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from gaugeline.functions.times import (
    MILLISECOND,
    Time,
    format_duration,
    epoch_micros,
    from_epoch_seconds,
    as_timestamp,
    to_micros,
    millis_between,
    shift,
    compute_watermark,
)
from gaugeline.model import LATENESS, RAW_FIELDS, READING_KEY
from gaugeline.operators.quality import (
    DEFAULT_RULES,
    GUARD,
    QualityRule,
    drop_invalid,
    fails_any,
)
from gaugeline.operators.stretches import (
    TASK,
    TimeRangePartitioner,
    choose_time_partitioner,
)

# The initial watermark is the Unix epoch, so readings from a clock reset to zero would be late from
# the start. To avoid that, streaming state uses the event time shifted forward by this offset.
_STATE_LEAD = MILLISECOND


@dataclass(frozen=True)
class CleaningPolicy:
    """Configuration for turning raw deliveries into clean readings.

    Attributes:
        clock: Source of ``ingestion_time``. Defaults to the processing time.
        first_by: Columns that order duplicate deliveries of a reading. The first one is kept.
        rules: Quality rules on the delivered columns, with ``event_time`` already a timestamp.
        lateness: Watermark delay, which sets state retention and so how late a reading may be.
    """

    clock: Time = None
    first_by: Sequence[str] = ()
    rules: Sequence[QualityRule] = DEFAULT_RULES
    lateness: timedelta = LATENESS

    def admits(self) -> Column:
        """Return whether a typed delivery passes every guard rule."""
        return ~fails_any(rule for rule in self.rules if rule.action == GUARD)

    @property
    def has_guards(self) -> bool:
        """Whether any rule is a guard."""
        return any(rule.action == GUARD for rule in self.rules)


ON_PROCESSING = CleaningPolicy()

# For deliveries that record their arrival time. Unlike processing time, this is deterministic.
ON_ARRIVAL = CleaningPolicy(clock="arrived_at", first_by=("arrived_at",))


def normalize_types(deliveries: DataFrame) -> DataFrame:
    """Cast ``event_time`` to timestamp and the value to double. Failed casts become null."""
    if isinstance(
        deliveries.schema["event_time"].dataType, TimestampType | TimestampNTZType
    ):
        casts = {"event_time": col("event_time").cast("timestamp")}
    else:
        casts = {"event_time": from_epoch_seconds(col("event_time").try_cast("double"))}
    if "reading_value" in deliveries.columns:
        casts["reading_value"] = col("reading_value").try_cast("double")
    return deliveries.withColumns(casts)


def with_ingestion_time(df: DataFrame, clock: Time = None) -> DataFrame:
    """Set ``ingestion_time`` to ``clock``, overwriting any client-supplied value."""
    return df.withColumn("ingestion_time", as_timestamp(clock))


def with_ingest_lag(df: DataFrame) -> DataFrame:
    """Add ``ingest_lag_ms``, which is negative when a device clock runs ahead."""
    return df.withColumn(
        "ingest_lag_ms", millis_between("event_time", "ingestion_time")
    )


def apply_watermark(
    df: DataFrame, lateness: timedelta = LATENESS, time_col: str = "event_time"
) -> DataFrame:
    """Set a ``lateness`` watermark so the next stateful step drops late rows and evicts state."""
    return df.withWatermark(time_col, format_duration(lateness))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first row per key by ``order``, breaking ties on the other columns ascending.

    Spark also applies the rank filter before the shuffle, so even a heavily skewed key shuffles
    only one row from each input partition.
    """
    used_columns = {*keys, *(column for column in order if isinstance(column, str))}
    sort_columns = [*order, *(name for name in df.columns if name not in used_columns)]
    if not sort_columns:
        return df.distinct()
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_columns))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def deduplicate(
    df: DataFrame, keys: Sequence[str] = READING_KEY, first_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key by ``first_by``, even if the other columns differ.

    A stream keeps the row from the earliest micro-batch, and the watermark bounds the state. Within
    a batch ``dropDuplicates`` keeps an arbitrary row, so a stream with ``first_by`` uses a running
    minimum instead and must be written in update mode. Each key is still emitted only once.
    """
    if not df.isStreaming:
        return first_per_key(df, keys, first_by)
    if not first_by:
        return df.dropDuplicates(list(keys))

    other_columns = [name for name in df.columns if name not in (*keys, *first_by)]
    # The subquery is evaluated once per micro-batch. A key is new if it has only one batch id.
    random_id = xxhash64(reflect(lit("java.util.UUID"), lit("randomUUID")))
    batch_id = df.sparkSession.range(1, numPartitions=1).select(random_id).scalar()
    return (
        df.withColumn("_batch", batch_id)
        .groupBy(*keys)
        .agg(
            F.min(struct(*first_by, *other_columns)).alias("_first"),
            (F.min("_batch") == F.max("_batch")).alias("_is_new"),
        )
        .filter("_is_new")
        .select(*keys, "_first.*")
        .select(*df.columns)
    )


def finalized_time_range(
    backlog: DataFrame, policy: CleaningPolicy, watermark: int = 0
) -> range:
    """Return the event times, in epoch microseconds, first seen and finalized in a single batch.

    They are newer than anything a stream at ``watermark`` has seen, so none is late or already in
    state. After the batch containing ``backlog`` they are all behind the watermark, so none needs
    to be stored in state either.
    """
    accepted = normalize_types(backlog).filter(policy.admits())
    next_watermark = epoch_micros(
        compute_watermark(F.max("event_time"), policy.lateness)
    )
    return range(
        watermark + to_micros(policy.lateness),
        accepted.agg(next_watermark).first()[0] or 0,
    )


def distinct_deliveries(
    deliveries: DataFrame,
    policy: CleaningPolicy,
    finalized: range | DataFrame | None = None,
    watermark: int = 0,
) -> DataFrame:
    """Keep a stream's first on-time delivery per device and event time, ahead of validation.

    Nulls compare as equal, so the state keeps one key per device for null event times. Deliveries
    that fail a guard pass through without deduplication and affect neither state nor watermark.

    Args:
        deliveries: A stream of raw rows.
        policy: Delivery ordering, guard rules and allowed lateness.
        finalized: The :func:`finalized_time_range` of a single-batch run. Deliveries in this range
            bypass the state, and the sink deduplicates them with :func:`deduplicate_micro_batch`.
            A multi-batch run passes a one-row DataFrame that changes with each batch: the end of
            all earlier finalized ranges, and the start and end of the current one. A stream must
            be resumed with a range if and only if it was started with one, even an empty one.
        watermark: The watermark at which the stream stopped, in epoch microseconds.
    """
    df, time, needs_state = (
        normalize_types(deliveries),
        epoch_micros("event_time"),
        policy.admits(),
    )
    bounds = finalized.columns if isinstance(finalized, DataFrame) else []
    if bounds:
        late_before, start, stop = map(col, bounds)
        df = df.crossJoin(finalized).filter(
            ~needs_state | time.isNull() | (time >= late_before)
        )
        needs_state &= time.isNull() | ~time.between(start, stop - 1)
    elif finalized:
        needs_state &= time.isNull() | ~time.between(
            finalized.start, finalized.stop - 1
        )
    stateful, passthrough = (
        df.filter(predicate).drop(*bounds) for predicate in (needs_state, ~needs_state)
    )
    stateful = stateful.withColumn("_time", shift("event_time", _STATE_LEAD))
    if watermark:
        # Spark only drops late rows one batch after the watermark advances, and relies on state
        # until then. The previous run's finalized range is not in state, so filter explicitly.
        stateful = stateful.filter(time.isNull() | (epoch_micros("_time") > watermark))
    stateful = apply_watermark(stateful, policy.lateness, "_time")
    deduplicated = deduplicate(stateful, ("_time", "device_id"), policy.first_by).drop(
        "_time"
    )
    if policy.has_guards or finalized is not None:
        return deduplicated.unionByName(passthrough)
    return deduplicated


def _deduplicate_by_time_range(
    partitioner: TimeRangePartitioner | None,
    df: DataFrame,
    keys: Sequence[str],
    first_by: Sequence[str],
) -> DataFrame:
    """Run :func:`deduplicate` on keys that include event time, using ``partitioner`` if given."""
    if partitioner is None:
        return deduplicate(df, keys, first_by)
    return deduplicate(partitioner.deal(df), (*keys, TASK), first_by).drop(TASK)


def deduplicate_micro_batch(
    batch: DataFrame,
    policy: CleaningPolicy,
    partitioner: TimeRangePartitioner | None = None,
) -> DataFrame:
    """Remove duplicates in the finalized range of a :func:`distinct_deliveries` micro-batch."""
    if not policy.has_guards:
        return _deduplicate_by_time_range(
            partitioner, batch, READING_KEY, policy.first_by
        )
    # Deliveries that fail a guard get unique ids so they are not deduplicated. They are read
    # directly from files, so a retry assigns the same ids.
    tagged = batch.withColumn(
        "_apart", when(~policy.admits(), monotonically_increasing_id())
    )
    keys = (*READING_KEY, "_apart")
    return _deduplicate_by_time_range(partitioner, tagged, keys, policy.first_by).drop(
        "_apart"
    )


def to_valid_readings(
    deliveries: DataFrame, policy: CleaningPolicy, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop invalid rows from deduplicated deliveries and add ingestion time and lag."""
    fields = [name for name in RAW_FIELDS if name in deliveries.columns]
    readings = with_ingest_lag(
        with_ingestion_time(drop_invalid(deliveries, policy.rules), policy.clock)
    )
    return readings.select(*fields, "ingestion_time", "ingest_lag_ms", *extra_columns)


def clean_readings(
    deliveries: DataFrame,
    policy: CleaningPolicy = ON_PROCESSING,
    extra_columns: Sequence[str] = (),
    only: Column | None = None,
    by_time: bool = False,
) -> DataFrame:
    """Return one valid reading per device and event time, with its ingestion time and lag.

    Late deliveries are dropped in streaming mode only.

    Args:
        deliveries: Rows with the raw fields. Other columns are excluded from the result.
        policy: Clock, delivery ordering, quality rules and allowed lateness.
        extra_columns: Additional columns to pass through from the retained delivery.
        only: A predicate on the typed ``event_time`` that selects the readings to return.
        by_time: Whether to range-partition a large batch by event time, which suits a stored
            table. This triggers an eager scan of the event times.
    """
    time_filter = lit(True) if only is None else only
    if deliveries.isStreaming:
        return to_valid_readings(
            distinct_deliveries(deliveries, policy).filter(time_filter),
            policy,
            extra_columns,
        )
    df = normalize_types(deliveries).filter(policy.admits() & time_filter)
    partitioner = choose_time_partitioner(df) if by_time else None
    deduplicated = _deduplicate_by_time_range(
        partitioner, df, READING_KEY, policy.first_by
    )
    return to_valid_readings(deduplicated, policy, extra_columns)


def latest_per_device(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading by event time, breaking ties by earliest ingestion."""
    return first_per_key(
        readings, ["device_id"], [desc("event_time"), "ingestion_time"]
    )
