"""Compare Spark results with expected rows or with DuckDB."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB on the Parquet files in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in sql:
                # Use tables, not views: Parquet statistics omit NaN, which breaks predicate pushdown.
                conn.sql(f"CREATE TABLE {file.stem} AS FROM '{file}'")
        return conn.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def to_records(result):
    """Convert a DataFrame or Arrow table to a list of dicts, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_tuples(result):
    """Convert a DataFrame or Arrow table to a list of tuples, preserving row order."""
    return [tuple(row.values()) for row in to_records(result)]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in floats], list(map(repr, floats))


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(result, expected, ordered=False, tolerance=1e-9):
    """Assert that the rows of ``result`` match the ``expected`` tuples, with a float tolerance."""
    actual = to_tuples(result)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _get_column_types(table):
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_matches_sql(result, sql, data_dir, **options):
    """Assert that ``result`` has the columns, types and rows that DuckDB returns for ``sql``."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows(actual, to_tuples(expected), **options)


def assert_near_rank(value, values, percentile):
    """Assert that ``value`` occurs within ``1 + n / 10000`` ranks of the exact percentile."""
    sorted_values = sorted(values)
    rank_tolerance = 1 + len(values) // 10_000
    rank = -(-len(values) * percentile // 100)
    assert (
        value
        in sorted_values[max(0, rank - 1 - rank_tolerance) : rank + rank_tolerance]
    )


def group_records(rows, *keys):
    """Group ``rows`` by ``keys``, sorting each group by event time."""
    groups = {}
    for row in sorted(rows, key=lambda row: row["event_time"]):
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def to_finite_records(readings):
    """Return the readings that have a finite value, as a list of dicts."""
    return [row for row in to_records(readings) if math.isfinite(row["reading_value"])]
