"""Validate incoming records against the fixed raw schema."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    exists,
    explode,
    greatest,
    inline_outer,
    isnan,
    isnotnull,
    isnull,
    lit,
    map_keys,
    struct,
    try_element_at,
    when,
)

from gaugeline.functions.records import (
    parse_numeric_fields,
    parse_json_fields,
    parse_verbatim_fields,
)
from gaugeline.functions.times import DAY, MINUTE, epoch_micros, is_usable_epoch
from gaugeline.model import RAW_FIELDS, REQUIRED_FIELDS

_NUMBER_FIELDS = ("reading_value", "event_time")
_TEXT_FIELDS = tuple(name for name in RAW_FIELDS if name not in _NUMBER_FIELDS)

# Verdict for a delivery that passes event-time validation and is eligible for the clean table.
PASSED = "passed"


def lacks_required_field() -> Column:
    """Return whether any required field of a raw row is null."""
    return greatest(*(isnull(name) for name in REQUIRED_FIELDS))


def validate_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the raw fields and add a rejection ``reason``, null if valid.

    The reason is the first of these that applies:

    * ``malformed``: the payload is not exactly one JSON object.
    * ``wrong_type``: a numeric field contains something other than a number, null or ``"NaN"``.
    * ``unknown_field``: a field is not in the raw schema.
    * ``missing_field``: a required field is absent or null.
    * ``bad_time``: the event time is outside the usable range.
    """
    payload = col("payload")
    decoded = struct(
        parse_verbatim_fields(payload, _TEXT_FIELDS).alias("_texts"),
        parse_numeric_fields(payload, _NUMBER_FIELDS).alias("_numbers"),
    )
    # The generator blocks predicate pushdown, which would make later filters re-parse the payload.
    parsed = lines.select("*", inline_outer(array(decoded)))

    text_cols = {name: try_element_at("_texts", lit(name)) for name in RAW_FIELDS}
    numeric_cols = {
        name: when(text_cols[name] == "NaN", float("nan")).otherwise(
            col("_numbers")[name]
        )
        for name in _NUMBER_FIELDS
    }
    type_mismatches = [
        text_cols[name].isNotNull() & isnull(name) for name in _NUMBER_FIELDS
    ]
    reason = (
        when(isnull("_texts"), "malformed")
        .when(greatest(*type_mismatches), "wrong_type")
        .when(
            exists(map_keys("_texts"), lambda name: ~name.isin(*RAW_FIELDS)),
            "unknown_field",
        )
        .when(lacks_required_field(), "missing_field")
        .when(~is_usable_epoch(col("event_time")), "bad_time")
    )
    typed = parsed.withColumns(text_cols | numeric_cols)
    return typed.select(*lines.columns, *RAW_FIELDS, reason.alias("reason"))


def select_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation, without their payload."""
    return validated.filter(isnull("reason")).drop("payload", "reason")


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the original lines that failed validation, each with its rejection reason."""
    return validated.filter(isnotnull("reason")).drop(*RAW_FIELDS)


def ingest_json(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split batch or streaming JSON lines into valid records and rejected lines."""
    validated = validate_json_lines(lines)
    return select_valid_records(validated), rejected_lines(validated)


def summarize_field_usage(lines: DataFrame) -> DataFrame:
    """Return the line count, sender count and first and last arrival for each top-level field."""
    field_names = array_distinct(map_keys(parse_json_fields(col("payload"))))
    return (
        lines.select(explode(field_names).alias("field"), "sender", "arrived_at")
        .groupBy("field", col("field").isin(*RAW_FIELDS).alias("expected"))
        .agg(
            count("*").alias("n_lines"),
            count_distinct("sender").alias("n_senders"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def validate_event_times(
    deliveries: DataFrame, max_ahead: timedelta = MINUTE, max_behind: timedelta = DAY
) -> DataFrame:
    """Validate each raw ``event_time`` against ``arrived_at`` and add the result as ``verdict``.

    The watermark is shared by all devices, so one clock far ahead makes every other row late.
    """
    event_time = col("event_time")
    offset_s = event_time - epoch_micros("arrived_at") / 1e6
    verdict = (
        when(event_time.isNull() | isnan(event_time), "no_time")
        .when(offset_s > max_ahead.total_seconds(), "ahead")
        .when(-offset_s > max_behind.total_seconds(), "behind")
        .otherwise(PASSED)
    )
    return deliveries.withColumn("verdict", verdict)
