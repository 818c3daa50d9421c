"""Named data quality rules: drop failing rows, count failures, or label each row."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from gaugeline.model import STATUSES, UPPER_LIMITS

# Actions for a row that fails a rule. WARN_ONLY just counts it. DROP removes it after
# deduplication. GUARD removes it before, so that it cannot advance the streaming watermark either.
WARN_ONLY, DROP, GUARD = ACTIONS = ("warn", "drop", "guard")


@dataclass(frozen=True)
class QualityRule:
    """A SQL condition that rows should meet. A null result counts as a failure."""

    name: str
    condition: str
    action: str = WARN_ONLY

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"rule {self.name}: action must be one of {ACTIONS}")

    def fails(self) -> Column:
        """Return whether a row fails the rule. The result is never null."""
        return ~coalesce(expr(self.condition), lit(False))


DEVICE_ID_NOT_NULL = QualityRule("device_id_not_null", "device_id IS NOT NULL", DROP)
EVENT_TIME_NOT_NULL = QualityRule("event_time_not_null", "event_time IS NOT NULL", DROP)
KNOWN_SENSOR_TYPE = QualityRule(
    "known_sensor_type", f"sensor_type IN {tuple(UPPER_LIMITS)}"
)

DEFAULT_RULES = (DEVICE_ID_NOT_NULL, EVENT_TIME_NOT_NULL, KNOWN_SENSOR_TYPE)

# The clock rules require ``arrived_at``. One clock far ahead would make all other rows late.
CLOCK_NOT_AHEAD = QualityRule(
    "clock_not_ahead",
    "event_time IS NULL OR event_time <= arrived_at + INTERVAL 1 MINUTE",
    GUARD,
)
CLOCK_NOT_BEHIND = QualityRule(
    "clock_not_behind",
    "event_time IS NULL OR event_time >= arrived_at - INTERVAL 24 HOURS",
    GUARD,
)
KNOWN_STATUS = QualityRule("known_status", f"status IN {STATUSES}")

# A stricter rule set for rows enriched by with_profile_unit().
PROFILE_RULES = (
    DEVICE_ID_NOT_NULL,
    EVENT_TIME_NOT_NULL,
    QualityRule("known_sensor_type", "profile_unit IS NOT NULL"),
    KNOWN_STATUS,
    QualityRule("unit_matches", "unit = profile_unit"),
)


def with_profile_unit(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``profile_unit``, the expected unit for the row's sensor type."""
    units = profiles.select("sensor_type", col("unit").alias("profile_unit"))
    return df.join(units, "sensor_type", "left").select(*df.columns, "profile_unit")


def fails_any(rules: Iterable[QualityRule]) -> Column:
    """Return whether a row fails at least one of ``rules``."""
    return reduce(or_, (rule.fails() for rule in rules), lit(False))


def is_dropped(rules: Sequence[QualityRule] = DEFAULT_RULES) -> Column:
    """Return whether a row fails any ``DROP`` or ``GUARD`` rule."""
    return fails_any(rule for rule in rules if rule.action != WARN_ONLY)


def drop_invalid(
    df: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Drop rows that fail any ``DROP`` or ``GUARD`` rule."""
    for rule in rules:
        if rule.action != WARN_ONLY:
            df = df.filter(rule.condition)
    return df


def label_failures(
    df: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``failed_rules`` (sorted, comma-separated rule names) and the ``dropped`` flag."""
    names = [
        when(rule.fails(), rule.name)
        for rule in sorted(rules, key=lambda rule: rule.name)
    ]
    return df.withColumns(
        {"failed_rules": concat_ws(",", *names), "dropped": is_dropped(rules)}
    )


def audit_rules(
    df: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per rule with its pass and fail counts, computed in a single scan."""
    outcomes = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.action).alias("action"),
            count_if(~rule.fails()).alias("n_passed"),
            count_if(rule.fails()).alias("n_failed"),
        )
        for rule in rules
    ]
    return df.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
