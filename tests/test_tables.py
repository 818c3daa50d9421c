"""Tests for stored tables: idempotent creation, atomic writes, and recovery."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit

from gaugeline.sources import scratch
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.tables import VERSIONS_KEPT, AppendTable, SnapshotTable
from gaugeline.streaming.landing import create_raw_table
from gaugeline.streaming.sinks import append_stream, await_queries
from tests.compare import assert_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "name string, day int")


def inject_task_failure(df):
    return df.repartition(4).filter(assert_true(col("name") != "bad").isNull())


def list_data_files(namespace):
    return set(Path(namespace.location).rglob("*.parquet"))


def test_raw_table_has_catalog_metadata(spark, namespace):
    table = create_raw_table(namespace)
    assert table.read().isEmpty()
    assert spark.catalog.getTable(table.name).description
    assert all(column.description for column in spark.catalog.listColumns(table.name))
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect())["quality"]
        == "bronze"
    )


def test_table_comment_escapes_quotes_and_backslashes(spark, namespace, rows):
    table = AppendTable(namespace, "t", rows(("a", 1)).schema, "it's a \\ table")
    assert spark.catalog.getTable(table.name).description == "it's a \\ table"


def test_append_with_same_label_is_idempotent(namespace, rows):
    table = AppendTable.store(namespace, "t", rows(("a", 1)), "")
    for _ in range(2):
        table.append(rows(("b", 2)), "second")
    assert_rows(table.read(), [("a", 1), ("b", 2)])
    assert_rows(table.appended("second"), [("b", 2)])


def test_empty_append_leaves_no_data_files(namespace, rows):
    table = AppendTable(namespace, "t", rows(("a", 1)).schema, "")
    table.append(rows(("a", 1)).filter("day > 1"), "nothing")
    assert not list_data_files(namespace)
    assert table.appended("nothing").isEmpty()


def test_failed_append_commits_no_rows_and_can_be_retried(namespace, rows):
    table = AppendTable.store(namespace, "t", rows(("a", 1)), "")
    with pytest.raises(Exception, match="is not true"):
        table.append(inject_task_failure(rows(("b", 2), ("bad", 3))), "load")
    assert_rows(table.read(), [("a", 1)])
    table.append(rows(("b", 2)), "load")
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_append_rejects_extra_columns(namespace, rows):
    table = AppendTable.store(namespace, "t", rows(("a", 1)), "")
    with pytest.raises(ValueError, match="has columns"):
        table.append(rows(("b", 2)).withColumn("extra", lit(1)))


def test_add_column_does_not_rewrite_files(namespace, rows):
    table = AppendTable.store(namespace, "t", rows(("a", 1)), "")
    files_before = list_data_files(namespace)
    for _ in range(2):
        table.add_column("extra", "int", "Added later")
    assert list_data_files(namespace) == files_before
    table.append(rows(("b", 2)).withColumn("extra", lit(7)))
    assert_rows(table.read(), [("a", 1, None), ("b", 2, 7)])


def test_clear_empties_table_without_deleting_files(namespace, rows):
    table = AppendTable.store(namespace, "t", rows(("a", 1)), "")
    files_before = list_data_files(namespace)
    checkpoint_before = table.checkpoint.path
    table.clear()
    assert table.read().isEmpty()
    assert list_data_files(namespace) == files_before
    assert table.checkpoint.path != checkpoint_before


def test_file_sink_table_rejects_batch_appends(namespace, rows):
    source = AppendTable.store(namespace, "source", rows(("a", 1)), "")
    sink = AppendTable(namespace, "sink", source.read().schema, "")
    await_queries(append_stream(source.stream(), sink))
    with pytest.raises(ValueError, match="file sink"):
        sink.append(rows(("b", 2)))


def test_existing_table_at_other_location_is_not_overwritten(
    spark, namespace, rows, tmp_path
):
    rows(("a", 1)).write.saveAsTable(
        f"{namespace.name}.t", path=str(tmp_path / "elsewhere")
    )
    with pytest.raises(ValueError, match="already exists"):
        AppendTable(namespace, "t", rows(("a", 1)).schema, "")
    assert_rows(spark.table(f"{namespace.name}.t"), [("a", 1)])


@pytest.mark.parametrize("layout", [{}, {"partition_by": "day"}])
def test_failed_replace_preserves_existing_rows(namespace, rows, layout):
    table = SnapshotTable.store(namespace, "t", rows(("a", 1)), "", **layout)
    with pytest.raises(Exception, match="is not true"):
        table.replace(inject_task_failure(rows(("b", 1), ("bad", 2))))
    assert_rows(table.read(), [("a", 1)])


def test_upsert_rewrites_only_affected_partitions(namespace, rows):
    initial_df = rows(("a", 1), ("b", 2), ("c", 2))
    table = SnapshotTable.store(namespace, "t", initial_df, "", partition_by="day")
    first_day_files = {
        path for path in list_data_files(namespace) if "day=1" in str(path)
    }
    table.upsert(rows(("b", 2), ("d", 3)), ["name"])
    assert_rows(table.read(), [("a", 1), ("b", 2), ("c", 2), ("d", 3)])
    assert {
        path for path in list_data_files(namespace) if "day=1" in str(path)
    } == first_day_files


def test_tables_are_recovered_after_catalog_entries_are_dropped(spark, namespace, rows):
    def open_tables():
        schema = rows(("a", 1)).schema
        return [
            AppendTable(namespace, "log", schema, ""),
            SnapshotTable(namespace, "whole", schema, ""),
            SnapshotTable(namespace, "split", schema, "", partition_by="day"),
        ]

    append_table, unpartitioned_table, partitioned_table = open_tables()
    append_table.append(rows(("old", 1)))
    append_table.clear()
    append_table.append(rows(("new", 1), ("kept", 2)))
    unpartitioned_table.replace(rows(("old", 1)))
    unpartitioned_table.replace(rows(("new", 1), ("kept", 2)))
    partitioned_table.replace(rows(("old", 1), ("kept", 2)))
    partitioned_table.replace(rows(("new", 1)))
    for table in (append_table, unpartitioned_table, partitioned_table):
        spark.sql(f"DROP TABLE {table.name}")
    for table in open_tables():
        assert_rows(table.read(), [("new", 1), ("kept", 2)])


def test_writer_deletes_only_its_own_superseded_versions(namespace, rows):
    def open_table():
        return SnapshotTable(
            namespace, "t", rows(("a", 1)).schema, "", partition_by="day"
        )

    open_table().replace(rows(("from an earlier run", 1)))
    previous_run_files = list_data_files(namespace)
    table = open_table()
    table.replace(rows(("still current", 2), ("outdated", 1)))
    for i in range(VERSIONS_KEPT + 3):
        table.replace(rows((str(i), 1)))
    assert_rows(table.read(), [("still current", 2), (str(VERSIONS_KEPT + 2), 1)])
    assert previous_run_files <= list_data_files(namespace)
    assert len(list_data_files(namespace)) == 1 + 2 + VERSIONS_KEPT


@pytest.mark.parametrize("layout", [{}, {"partition_by": "day"}])
def test_lists_superseded_folders_from_previous_runs(namespace, rows, layout):
    SnapshotTable.store(namespace, "t", rows(("cleared", 1)), "", **layout).clear()
    AppendTable.store(namespace, "log", rows(("kept", 1)), "")
    for i in range(VERSIONS_KEPT + 2):
        SnapshotTable.store(namespace, "t", rows((str(i), 1)), "", **layout)
    superseded_paths = sorted(
        path.rpartition("/t/")[2] for path in namespace.superseded_folders()
    )
    assert superseded_paths == [
        "000000",
        "000001/data/0000000001",
        "000001/data/0000000002",
    ]


def test_reopening_table_updates_only_stale_partition_locations(
    namespace, rows, monkeypatch
):
    table = SnapshotTable.store(
        namespace, "t", rows(("a", 1), ("b", 2)), "", partition_by="day"
    )
    with monkeypatch.context() as crash_patch:
        crash_patch.setattr(table, "_point_partitions", lambda *_: None)
        table.replace(rows(("c", 2)))
    alter_clauses = []
    original_alter = SnapshotTable._alter
    monkeypatch.setattr(
        SnapshotTable,
        "_alter",
        lambda self, clause: alter_clauses.append(clause)
        or original_alter(self, clause),
    )
    reopened_table = SnapshotTable(namespace, "t", table.schema, "", partition_by="day")
    assert sum(clause.startswith("PARTITION") for clause in alter_clauses) == 1
    assert_rows(reopened_table.read(), [("a", 1), ("c", 2)])


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    [file_path] = scratch.materialize(rows(("a", 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(spark)
