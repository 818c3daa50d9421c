"""Expression helpers that avoid redundant computation in Spark plans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def self_join_key(key: Column) -> Column:
    """Mark a derived, never-null numeric ``key`` non-nullable, for joining rows to their aggregate.

    With a nullable join key, Spark pushes a null filter down to only one side's scan. The two
    subplans then differ, which prevents scan and shuffle reuse.
    """
    return coalesce(key, lit(0))
