"""Parquet catalog tables that are safe to read during writes.

Every write goes to a hidden staging directory that is renamed into place on completion, and only
expiry modifies existing files. A job that fails mid-write therefore leaves the table unchanged.
This requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import re
import time
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, regexp_extract
from pyspark.sql.types import StringType, StructType

from gaugeline.session import configure_session
from gaugeline.sources.catalog import scan_table, stream_table
from gaugeline.sources.expiry import delete_rows
from gaugeline.sources.files import NO_FILE_AGE_LIMIT
from gaugeline.sources.folders import Folder, OwnedFolder, PublishedFolder
from gaugeline.sources.scratch import get_scratch_path

# Number of versions a snapshot table retains so that in-flight queries can finish.
VERSIONS_KEPT = 5

# Limit file size: a row group is read by one task, and a partly expired file is rewritten in full.
ROWS_PER_FILE = 1_000_000

_EMPTY_VERSION = "0000000000"

# Table property recording the latest version whose partitions are registered in the catalog.
_VERSION_PROPERTY = "gaugeline.version"

# Directory levels of an append table: the epoch hour, then one directory per append, named by
# sequence number and label. The paths sort in append order.
APPEND_HOUR, _APPEND = "append_hour", "append"

# A resumed stream looks back this many appends, in case two writers committed out of order.
_RESUME_OVERLAP = 64


def current_hour() -> int:
    """Return the number of whole hours since the Unix epoch."""
    return int(time.time()) // 3600


def _hour_partition_name(hour: int) -> str:
    return f"{APPEND_HOUR}={hour:07d}"


def _iter_owned_appends(data_dir: Folder) -> Iterator[list[PublishedFolder]]:
    """Iterate over the append directories written by this process, grouped by hour."""
    hour_dirs = (data_dir / name for name in data_dir.names(f"{APPEND_HOUR}=*"))
    return filter(None, map(PublishedFolder.all_in, hour_dirs))


def _build_glob_from_number(partition_col: str, min_value: int) -> str:
    """Build a glob matching the ``partition_col`` directories numbered ``min_value`` or higher."""
    digits = f"{min_value:07d}"
    higher_prefixes = (
        f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d != "9"
    )
    return f"{partition_col}={{{','.join([digits, *higher_prefixes])}}}*"


def _disable_string_stats_options(schema: StructType) -> dict[str, bool]:
    """Return Parquet options that disable size and string column statistics to speed up writes.

    Any time range contains all devices and sites, so their min/max values never prune a file.
    """
    string_cols = (
        field.name for field in schema if isinstance(field.dataType, StringType)
    )
    column_options = (
        f"parquet.column.statistics.enabled#{name}" for name in string_cols
    )
    return dict.fromkeys(["parquet.size.statistics.enabled", *column_options], False)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(folder_name: str) -> str:
    column, value = folder_name.split("=")
    return f"PARTITION ({_quote_identifier(column)} = {_quote_literal(value)})"


@dataclass(frozen=True)
class Namespace:
    """A catalog schema and the folder that holds its tables."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, location: str) -> Namespace:
        """Open the schema ``name``, creating it if it does not exist."""
        configure_session(spark).sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} "
            f"COMMENT 'Sensor telemetry' LOCATION {_quote_literal(Folder(spark, location).path)}"
        )
        return cls(spark, name, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Create an empty schema in scratch storage. Its files are deleted on application exit."""
        name = f"scratch_{uuid4().hex[:12]}"
        return cls.create(spark, name, get_scratch_path(spark, name))

    def superseded_folders(self) -> Iterator[str]:
        """Yield the paths of obsolete directories: cleared generations and superseded versions.

        A process deletes only its own output, so these are left over from earlier processes.
        """
        root = Folder(self.spark, self.location)
        for table_dir in (root / name for name in root.names()):
            generations = [table_dir / name for name in table_dir.names("[0-9]" * 6)]
            yield from (generation.path for generation in generations[:-1])
            for data_dir in (generation / "data" for generation in generations[-1:]):
                versions = (
                    data_dir / name
                    for name in data_dir.names("[0-9]*")
                    if name != _EMPTY_VERSION
                )
                version_partitions = [
                    (version, version.names("*=*") or ["all"]) for version in versions
                ]
                yield from (
                    version.path
                    for version in _find_superseded_versions(version_partitions)
                )


def _find_superseded_versions(
    versions: Sequence[tuple[Folder, list[str]]],
) -> Iterator[Folder]:
    """Yield the versions whose partitions all have at least ``VERSIONS_KEPT`` newer versions.

    ``versions`` holds (directory, partitions) pairs, oldest first.
    """
    newer_counts: Counter[str] = Counter()
    for folder, partitions in reversed(versions):
        if partitions and all(
            newer_counts[partition] >= VERSIONS_KEPT for partition in partitions
        ):
            yield folder
        newer_counts.update(partitions)


class Table(ABC):
    """A catalog table with a comment. Opening it creates it if needed and never replaces it.

    The data and the checkpoint of the stream that writes it share a numbered generation directory,
    so :meth:`clear` resets both atomically. ``partition_by`` names a non-null calendar column,
    such as a date or an epoch hour. ``properties`` become table properties, for example
    ``quality="silver"``.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType,
        comment: str,
        partition_by: str | None = None,
        **properties: str,
    ):
        self.partition_by = partition_by
        self.spark = namespace.spark
        self.name = f"{_quote_identifier(namespace.name)}.{_quote_identifier(name)}"
        self._plain_name = f"{namespace.name}.{name}"
        self._root = Folder(self.spark, f"{namespace.location}/{name}")
        root_exists = self._root.exists()
        if self.spark.catalog.tableExists(self.name):
            self._check_location()
            schema = self.spark.table(self.name).schema
        else:
            self._register(schema, comment, properties)
        # Cache the schema, because resolving the table on every write would list all its files.
        self.schema = schema
        if root_exists:
            self._update_catalog()

    @property
    def checkpoint(self) -> Folder:
        """Checkpoint directory of the stream that writes to this table."""
        return self._root / f"{self._generation():06d}/checkpoint"

    @property
    def stream_name(self) -> str:
        """Name of the stream that writes to this table. It changes with the checkpoint location."""
        return f"{self._plain_name}.{self._generation()}"

    def read(self) -> DataFrame:
        """Return a snapshot of all committed rows. Safe to call during a write."""
        return scan_table(self.spark, self.name)

    def template(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema, without listing any files."""
        return self.spark.read.schema(self.schema).parquet()

    def add_column(self, name: str, sql_type: str, comment: str) -> None:
        """Add a column if it is missing. Existing rows are not rewritten and return null for it."""
        if name not in self.schema.names:
            column_ddl = f"{_quote_identifier(name)} {sql_type} COMMENT {_quote_literal(comment)}"
            self._alter(f"ADD COLUMNS ({column_ddl})")
            self.schema = self.spark.table(self.name).schema

    def clear(self) -> None:
        """Start an empty generation with the same definition. The old files are left in place."""
        (self._root / f"{self._generation() + 1:06d}").make()
        self._update_catalog()

    @abstractmethod
    def _location(self) -> Folder:
        """Return the directory that the catalog entry should point to."""

    def _generation(self) -> int:
        return max(map(int, self._root.names()), default=0)

    def _data(self) -> Folder:
        return self._root / f"{self._generation():06d}/data"

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Validate and reorder the columns to match the table. Writes never evolve the schema."""
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if dict(rows.dtypes) != expected_types:
            raise ValueError(
                f"{self._plain_name} has columns {expected_types}, not {dict(rows.dtypes)}"
            )
        return rows.select(*expected_types)

    def _register(
        self, schema: StructType, comment: str, properties: dict[str, str]
    ) -> None:
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING parquet",
            (
                f"PARTITIONED BY ({_quote_identifier(self.partition_by)})"
                if self.partition_by
                else "OPTIONS (recursiveFileLookup 'true')"
            ),
            f"LOCATION {_quote_literal(self._location().make().path)} COMMENT {_quote_literal(comment)}",
        ]
        if properties:
            pairs = (
                f"{_quote_literal(key)} = {_quote_literal(value)}"
                for key, value in properties.items()
            )
            clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
        self.spark.sql(" ".join(clauses))

    def _check_location(self) -> None:
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).first()[0]
        location = json.loads(metadata_json).get("location")
        if not location or not Folder(self.spark, location).path.startswith(
            f"{self._root.path}/"
        ):
            raise ValueError(
                f"{self._plain_name} already exists outside {self._root.path}"
            )

    def _update_catalog(self) -> None:
        self._alter(f"SET LOCATION {_quote_literal(self._location().make().path)}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


class AppendOnlyTable(Table):
    """An append-only table that can be written by Spark's file sink and read as a stream."""

    def stream(self, **options: str) -> DataFrame:
        """Stream existing and new rows. ``options`` are passed to Spark's file stream source."""
        return stream_table(self.spark, self.name, **options)

    def _location(self) -> Folder:
        return self._data()


class AppendTable(AppendOnlyTable):
    """An append-only table that stores each batch in its own directory, grouped by append hour.

    Appends are numbered and never grow, so readers can skip listing those already processed.
    """

    @classmethod
    def store(
        cls,
        namespace: Namespace,
        name: str,
        rows: DataFrame,
        comment: str,
        **properties: str,
    ) -> AppendTable:
        """Open or create a table with the schema of ``rows`` and append them."""
        table = cls(namespace, name, rows.schema, comment, **properties)
        table.append(rows)
        return table

    def position(self) -> tuple[int, int]:
        """Return the table's end offset: the latest append hour and its number of appends."""
        data_dir = self._data()
        hour_name = max(
            data_dir.names(f"{APPEND_HOUR}=*"), default=_hour_partition_name(0)
        )
        return int(hour_name.partition("=")[2]), (data_dir / hour_name).count()

    def read_from(self, hour: int = 0, seq_num: int = 0) -> DataFrame:
        """Read rows appended since a :meth:`position`, with the ``append_hour`` partition column."""
        data_dir = self._data()
        schema = StructType([*self.schema]).add(APPEND_HOUR, "long")
        hour_dir = data_dir / _hour_partition_name(hour)
        paths = [
            f"{hour_dir.path}/{name}"
            for name in hour_dir.names(_build_glob_from_number(_APPEND, seq_num))
        ]
        later_hours = data_dir.names(_build_glob_from_number(APPEND_HOUR, hour + 1))
        paths += [f"{data_dir.path}/{name}" for name in later_hours]
        reader = self.spark.read.schema(schema).option("basePath", data_dir.path)
        return reader.parquet(*paths).drop(_APPEND)

    def resume_stream(self, checkpoint: Folder, **options: str) -> DataFrame:
        """Like :meth:`stream`, but skip listing appends the checkpointed query has processed.

        A query with a per-trigger limit may process appends out of order, so it lists them all.
        """
        last_offset = self._last_taken(checkpoint)
        if not last_offset or any(
            name.lower().endswith("pertrigger") for name in options
        ):
            return self.stream(**options)
        hour = last_offset[0]
        seq_num = last_offset[1] - _RESUME_OVERLAP
        start_by_hour = {hour: max(seq_num, 0)}
        if seq_num < 0:
            start_by_hour[hour - 1] = max(
                seq_num + (self._data() / _hour_partition_name(hour - 1)).count(), 0
            )
        start_globs = (
            f"{_hour_partition_name(h)}/{_build_glob_from_number(_APPEND, n)}"
            for h, n in start_by_hour.items()
        )
        resume_glob = ",".join(
            [*start_globs, _build_glob_from_number(APPEND_HOUR, hour + 1)]
        )
        reader = self.spark.readStream.schema(self.schema).options(
            **(NO_FILE_AGE_LIMIT | options)
        )
        return reader.parquet(
            f"{self._data().path}/{{{resume_glob}}}", recursiveFileLookup=True
        )

    def unread(self, checkpoint: Folder) -> DataFrame:
        """Return the rows added after the latest append recorded in ``checkpoint``."""
        hour, seq_num = self._last_taken(checkpoint) or (0, -1)
        return self.read_from(hour, seq_num + 1).drop(APPEND_HOUR)

    def has(self, label: str) -> bool:
        """Return whether an append with ``label`` exists."""
        return self._find(label) is not None

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` atomically. The write is skipped if ``label`` has already been used."""
        data_dir = self._data()
        if (data_dir / "_spark_metadata").exists():
            raise ValueError(
                f"{self._plain_name} is fed by a file sink, which hides other rows"
            )
        if label and self.has(label):
            return
        rows = self._conform(rows)
        staging_dir = OwnedFolder(data_dir)
        writer = rows.write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.options(**_disable_string_stats_options(self.schema)).parquet(
            staging_dir.path
        )
        if self._holds_rows(staging_dir):
            # If the clock moved backwards, keep writing to the latest hour until it catches up.
            candidate_hours = data_dir.names(
                _build_glob_from_number(APPEND_HOUR, now := current_hour())
            )
            hour_name = max(candidate_hours, default=_hour_partition_name(now))
            seq_num = (data_dir / hour_name).make().count()
            staging_dir.publish(
                f"{hour_name}/{_APPEND}={seq_num:07d}-{label or uuid4().hex}"
            )
        else:
            # An empty append would trigger every downstream stream and slow down file listing.
            staging_dir.remove()

    def appended(self, label: str) -> DataFrame:
        """Return the rows appended with ``label``."""
        paths = [folder.path] if (folder := self._find(label)) else []
        return self.spark.read.schema(self.schema).parquet(*paths)

    def expire(self, time_col: str, cutoff: datetime) -> int:
        """Delete rows older than ``cutoff`` that this process appended, and reclaim their storage.

        Its appends to cleared generations are deleted too. Data written by other processes is never
        modified; the return value is the number of expired rows that remain for that reason. A
        query concurrently reading an affected file fails and can be retried.
        """
        is_expired = col(time_col) < cutoff
        data_dir = self._data()
        for generation in range(self._generation()):
            for append_dirs in _iter_owned_appends(
                self._root / f"{generation:06d}/data"
            ):
                for append_dir in append_dirs:
                    append_dir.remove()
        latest_hour_dir = data_dir / _hour_partition_name(self.position()[0])
        for append_dirs in _iter_owned_appends(data_dir):
            delete_rows(
                append_dirs, self.spark.read.schema(self.schema), is_expired, data_dir
            )
            for append_dir in append_dirs:
                # Keep the latest hour's empty directories: they count toward the next sequence number.
                if (
                    not append_dir.path.startswith(latest_hour_dir.path)
                    and not append_dir.count()
                ):
                    append_dir.remove()
        return self.read().filter(is_expired).count()

    def _last_taken(self, checkpoint: Folder) -> Sequence[int] | None:
        """Return the hour and sequence number of the latest append in the file source log."""
        log_dir = checkpoint / "sources/0"
        latest_log = max(
            log_dir.names(), key=lambda name: int(name.partition(".")[0]), default=None
        )
        if latest_log is None:
            return None
        pattern = f"{APPEND_HOUR}=([0-9]+)/{_APPEND}=([0-9]+)"
        offset = array(
            *(regexp_extract("value", pattern, n).cast("long") for n in (1, 2))
        )
        entries_df = self.spark.read.text((log_dir / latest_log).path).filter(
            col("value").rlike(pattern)
        )
        return entries_df.agg(F.max(offset)).first()[0]

    def _find(self, label: str) -> Folder | None:
        label = re.sub(r"[\\*?[\]{}]", r"\\\g<0>", label)
        # A stream replays only its last batch, so stop searching at the latest hour it wrote to.
        stream_glob = re.sub(r"(?<=\.)[0-9]{10}$", "*", label)
        data_dir = self._data()
        for start_hour in (current_hour() - 1, 0):
            for name in reversed(
                data_dir.names(_build_glob_from_number(APPEND_HOUR, start_hour))
            ):
                hour_dir = data_dir / name
                if matches := hour_dir.names(f"{_APPEND}=???????-{label}"):
                    return hour_dir / matches[0]
                if hour_dir.count(f"{_APPEND}=???????-{stream_glob}"):
                    return None
        return None

    def _holds_rows(self, output_dir: Folder) -> bool:
        """Return whether a completed write has any rows. An empty write still produces one file."""
        first_file, *other_files = output_dir.names()
        reader = self.spark.read.schema(self.schema)
        return (
            bool(other_files)
            or not reader.parquet((output_dir / first_file).path).isEmpty()
        )


class SnapshotTable(Table):
    """A single-writer table that is updated by overwriting it in full or by partition.

    Each overwrite creates a numbered version, and the catalog points to the latest version of each
    partition.
    """

    @cached_property
    def _own_versions(self) -> list[tuple[OwnedFolder, list[str]]]:
        """Versions written by this instance, oldest first, with the partitions they replaced."""
        return []

    @classmethod
    def store(
        cls,
        namespace: Namespace,
        name: str,
        rows: DataFrame,
        comment: str,
        **table_options: str,
    ) -> SnapshotTable:
        """Open or create a table with the schema of ``rows`` and write them with :meth:`replace`."""
        table = cls(namespace, name, rows.schema, comment, **table_options)
        table.replace(rows)
        return table

    def has(self, label: str) -> bool:
        """Return whether any retained version was written with ``label``."""
        return any(name.partition("-")[2] == label for name in self._data().names())

    def partitions(self) -> list[str]:
        """Return the table's sorted partition values."""
        return sorted(name.partition("=")[2] for name in self._known_partitions())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``rows``. The time range bounds their number."""
        values_df = rows.select(self.partition_by).distinct()
        return [
            row[0] for row in values_df.select(values_df[0].cast("string")).collect()
        ]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Return a snapshot of the committed rows, optionally filtered to ``partitions``."""
        df = super().read()
        return (
            df
            if partitions is None
            else df.filter(df[self.partition_by].isin(*partitions))
        )

    def replace(
        self, rows: DataFrame, label: str | None = None, covering: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``rows``, unless a version with ``label`` already exists.

        In a partitioned table, partitions absent from ``rows`` are left unchanged, unless they are
        listed in ``covering``, in which case they are emptied.
        """
        if label and self.has(label):
            return
        writer = self._conform(rows).write.mode("append")
        staging_dir = OwnedFolder(self._data())
        writer.parquet(staging_dir.path, partitionBy=self.partition_by)
        for value in covering:
            (staging_dir / f"{self.partition_by}={value}").make()
        version_num = int(self._newest_version().partition("-")[0]) + 1
        staging_dir.publish(
            version := f"{version_num:010d}-{label}" if label else f"{version_num:010d}"
        )

        if self.partition_by:
            written_partitions = staging_dir.names()
            self._point_partitions(dict.fromkeys(written_partitions, version), version)
        else:
            written_partitions = [self.name]
            self._update_catalog()
        self._own_versions.append((staging_dir, written_partitions))
        self._remove_superseded()

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        updates_df.persist()
        try:
            if not self.partition_by:
                self.replace(merge_fn(self.read(), updates_df), label)
            elif affected_partitions := self.partitions_of(updates_df):
                self.replace(
                    merge_fn(self.read(affected_partitions), updates_df), label
                )
        finally:
            updates_df.unpersist()

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Insert ``updates_df``, replacing any existing rows with the same non-null ``keys``."""

        def apply_updates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return existing_df.join(new_df, list(keys), "left_anti").unionByName(new_df)

        self.merge(updates_df, apply_updates, label)

    def _newest_version(self) -> str:
        return max(self._data().names(), default=_EMPTY_VERSION)

    def _location(self) -> Folder:
        return self._data() / (
            _EMPTY_VERSION if self.partition_by else self._newest_version()
        )

    def _update_catalog(self) -> None:
        super()._update_catalog()
        if not self.partition_by:
            return
        data_dir = self._data()
        registered = self._known_partitions()
        latest_versions = {
            name: version
            for version in data_dir.names()
            for name in (data_dir / version).names()
        }
        for name in registered - latest_versions.keys():
            self._alter(f"DROP {_partition_clause(name)}")
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        applied_version = properties.get(_VERSION_PROPERTY, "")
        generation = self._generation()
        pending_versions = {
            name: version
            for name, version in latest_versions.items()
            if name not in registered or f"{generation:06d}/{version}" > applied_version
        }
        if pending_versions:
            self._point_partitions(pending_versions, max(pending_versions.values()))

    def _known_partitions(self) -> set[str]:
        return {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _point_partitions(
        self, partition_versions: dict[str, str], latest_version: str
    ) -> None:
        data_dir = self._data()
        registered = self._known_partitions()
        add_clauses = []
        for name, version in partition_versions.items():
            location = _quote_literal(f"{data_dir.path}/{version}/{name}")
            if name in registered:
                self._alter(f"{_partition_clause(name)} SET LOCATION {location}")
            else:
                add_clauses.append(f"{_partition_clause(name)} LOCATION {location}")
        if add_clauses:
            self._alter(f"ADD IF NOT EXISTS {' '.join(add_clauses)}")
        applied_version = _quote_literal(f"{self._generation():06d}/{latest_version}")
        self._alter(
            f"SET TBLPROPERTIES ({_quote_literal(_VERSION_PROPERTY)} = {applied_version})"
        )

    def _remove_superseded(self) -> None:
        """Delete this instance's versions that it has overwritten at least ``VERSIONS_KEPT`` times."""
        superseded = list(_find_superseded_versions(self._own_versions))
        for folder in superseded:
            folder.remove()
        self._own_versions[:] = [
            entry for entry in self._own_versions if entry[0] not in superseded
        ]
