"""Read catalog tables by name, including tables written by external systems."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.files import NO_FILE_AGE_LIMIT


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh the cached file listing and return a snapshot of the table's committed rows."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def stream_table(spark: SparkSession, name: str, **options: str) -> DataFrame:
    """Stream all existing and new rows from an append-only table."""
    return spark.readStream.options(**(NO_FILE_AGE_LIMIT | options)).table(name)


@dataclass(frozen=True)
class CatalogSource:
    """An existing, externally populated table used as the source for the layers or a monitor."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return scan_table(self.spark, self.name)

    def stream(self, **options: str) -> DataFrame:
        """Stream all existing and new rows."""
        return stream_table(self.spark, self.name, **options)
