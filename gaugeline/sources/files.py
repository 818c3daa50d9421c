"""File sources: Parquet tables in a data directory and landing directories of JSON Lines files."""

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.session import configure_session

_READING_SCHEMA = (
    "device_id string, site string, sensor_type string, reading_value double, "
    "unit string, status string"
)

INPUT_SCHEMAS = {
    "raw_readings": f"{_READING_SCHEMA}, event_time double, arrived_at timestamp, run_id bigint",
    "coupled_readings": f"{_READING_SCHEMA}, event_time double, arrived_at timestamp",
    "backfill_readings": f"{_READING_SCHEMA}, event_time timestamp, ingestion_time timestamp",
    "ingest_lines": "line_id bigint, sender string, arrived_at timestamp, payload string",
    "fleet_devices": "device_id string, site string, sensor_type string, interval_s int",
    "producer_runs": (
        "run_id bigint, site string, started_at timestamp, ended_at timestamp, "
        "flush_interval_s double, sent bigint"
    ),
    "limit_changes": (
        "change_id bigint, site string, sensor_type string, upper_limit double, "
        "valid_from timestamp"
    ),
    "sensor_profiles": (
        "sensor_type string, unit string, baseline double, amplitude double, "
        "noise_sigma double, upper_limit double"
    ),
}

# By default, a file stream silently skips files over a week older than the newest one it has read.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


class Source(Protocol):
    """A data source that supports both batch and streaming reads."""

    def read(self) -> DataFrame:
        """Read the current rows as a batch DataFrame."""

    def stream(self, **options: str) -> DataFrame:
        """Stream existing and new rows. ``options`` are passed to Spark's file stream source."""


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or directory, read with an explicit schema."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read the current rows as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, **options: str) -> DataFrame:
        """Stream existing and new rows."""
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        pattern = re.sub(r"([^/]+)/?$", r"{\1}", self.path)
        reader = self.spark.readStream.schema(self.schema).options(
            **(NO_FILE_AGE_LIMIT | options)
        )
        return reader.parquet(pattern)


@dataclass(frozen=True)
class LandingFolder:
    """A directory of JSON Lines files, read unparsed into the ``payload`` column.

    If ``stamped`` is set, an ``arrived_at`` column holds the source file's modification time.
    """

    spark: SparkSession
    path: str
    stamped: bool = False

    def read(self) -> DataFrame:
        """Read the current lines as a batch DataFrame."""
        return self._as_lines(self.spark.read.text(self.path))

    def stream(self, **options: str) -> DataFrame:
        """Stream lines from existing and new files."""
        return self._as_lines(
            self.spark.readStream.options(**(NO_FILE_AGE_LIMIT | options)).text(
                self.path
            )
        )

    def _as_lines(self, text_df: DataFrame) -> DataFrame:
        arrival_cols = [col("_metadata.file_modification_time").alias("arrived_at")]
        return text_df.select(
            col("value").alias("payload"), *(arrival_cols if self.stamped else [])
        )


def input_source(spark: SparkSession, data_dir: str, name: str) -> ParquetSource:
    """Return the source for the input table stored at ``<data_dir>/<name>.parquet``."""
    return ParquetSource(
        configure_session(spark), f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name]
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return input_source(spark, data_dir, name).read()
