"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import assert_rows, to_records, run_sql, to_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "42 ... 17",
    "é",
    "a\x00b\u00a0c\u2028d",
    "😀 😀",
    "x" * 50_000,
]


def table(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table)


def documents(spark, texts):
    """Create a DataFrame with one document per text and ``doc_id`` starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def to_arrow_array(texts):
    return pa.array(texts, pa.large_string())


def index_by_id(result, key="doc_id"):
    return {row[key]: row for row in to_records(result)}


def with_extra_columns(df, *names):
    """Add a dummy column for each of ``names``, plus one whose name needs quoting."""
    return df.select(
        "*", *(lit("clutter").alias(name) for name in (*names, "odd.name"))
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, num_words, alphabet="abcdefghiklmnoprstu"):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def assert_matches_sql_columns(result, sql, data_dir):
    """Assert that ``result`` matches the output of ``sql`` on the columns the query returns."""
    expected = run_sql(sql, data_dir)
    actual = result.select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_tuples(expected))
