"""Strict parsing of JSON records with Spark's built-in parser."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)

from gaugeline.functions.reuse import bind

# Spark enables these two non-standard JSON extensions by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON string and number tokens. Numbers match only in value position.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"(?<=[:,\[\s])-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|(?!{_NUMBER_PATTERN})[^"])*+)({_NUMBER_PATTERN})'
)

# Matches a Spark-serialized number (quoted on overflow) or the start of a value that may hold one.
_MAYBE_NUMBER_PATTERN = r'^(?:[-\d.E]++$|["\[{])'


def parse_json_fields(payload: Column) -> Column:
    """Parse top-level fields into a map, or return null unless ``payload`` is exactly one JSON object.

    Strings are decoded and other values become JSON text, with numbers in Spark's formatting.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the
    payload is parsed as the first element of an array and accepted only if the next element is a
    sentinel. The sentinel is the payload's hash, which the payload is very unlikely to contain.
    """
    sentinel = xxhash64(payload).cast("string")
    json_array = concat(lit("["), payload, lit(',{"end":"'), sentinel, lit('"}]'))

    def extract_single_object(items: Column) -> Column:
        sentinel_matches = try_element_at(get(items, 1), lit("end")) == sentinel
        return when(sentinel_matches, get(items, 0))

    return bind(
        from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        extract_single_object,
    )


def parse_verbatim_fields(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse like :func:`parse_json_fields`, preserving number formatting in ``field_names``.

    Spark would normalize a firmware version ``1.10`` to ``1.1``. The rare payloads where that can
    happen are parsed a second time, with their numbers wrapped in marker-delimited strings.
    """
    marker = format_string("#%x#", xxhash64(payload))
    replacement = format_string('$1"%s$2%s"', marker, marker)
    wrapped_fields = parse_json_fields(
        regexp_replace(payload, lit(_NEXT_NUMBER_PATTERN), replacement)
    )
    unwrap_pattern = format_string('"?%s(.*?)%s"?', marker, marker)
    verbatim_fields = transform_values(
        wrapped_fields, lambda _, value: regexp_replace(value, unwrap_pattern, "$1")
    )

    def restore_number_format(fields: Column) -> Column:
        values = array(*(try_element_at(fields, lit(name)) for name in field_names))
        needs_reparse = exists(values, lambda value: value.rlike(_MAYBE_NUMBER_PATTERN))
        return when(needs_reparse, verbatim_fields).otherwise(fields)

    return bind(parse_json_fields(payload), restore_number_format)


def parse_numeric_fields(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse ``field_names`` into a struct. Each field is null unless it is an unquoted JSON number."""
    return from_json(
        payload,
        ", ".join(f"{name} double" for name in field_names),
        _STRICT_JSON_OPTIONS,
    )
