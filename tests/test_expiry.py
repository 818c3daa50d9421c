"""Expiry deletes only old rows and never causes a stream to reprocess a row."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from gaugeline.deployment import Deployment
from gaugeline.plans.layers import create_empty_raw_table, expire_old_readings
from gaugeline.sources import tables
from gaugeline.sources.folders import Folder, OwnedFolder, PublishedFolder
from gaugeline.streaming.sinks import append_stream, await_queries, read_source_stream
from tests.compare import assert_rows
from tests.rows import at, delivery, create_input_df, write_data_folder


@pytest.fixture
def raw(spark, namespace):
    return create_empty_raw_table(namespace, create_input_df(spark, []), "raw")


def append(table, *arrival_times):
    rows = [delivery("d", 0, value=second, arrived=second) for second in arrival_times]
    table.append(create_input_df(table.spark, rows).coalesce(1))


def values(table):
    return sorted(row[0] for row in table.read().select("reading_value").collect())


def list_raw_paths(namespace, pattern="part-*.parquet"):
    return sorted(Path(namespace.location, "raw").rglob(pattern))


def test_expiry_job_returns_expected_counts(spark, tmp_path):
    rows = [
        delivery("old", -3000, 99.0),
        delivery(None, -3000),
        delivery("slow", -1801, arrived=-1800),
        delivery("ahead", -1800, arrived=-1801),
        delivery("recent", -10),
        delivery("recent", -10, arrived=5),
        delivery("old", -3000, 99.0, arrived=6),
        delivery("new", 300),
    ]
    counts_df = expire_old_readings(
        spark, write_data_folder(tmp_path, raw_readings=rows)
    )
    assert_rows(counts_df, [("north", "temperature", 3, 2, 5, 3, 4, 4, 1)])


def test_streams_read_retained_rows_exactly_once_regardless_of_offset(
    namespace, raw, monkeypatch
):
    caught_up_sink, lagging_sink = (
        create_empty_raw_table(namespace, raw.template(), name) for name in ("a", "b")
    )
    for hour, arrival_times in [(7, [1]), (7, [2, 20]), (8, [30]), (8, [3])]:
        monkeypatch.setattr(tables, "current_hour", lambda hour=hour: hour)
        append(raw, *arrival_times)
    await_queries(
        append_stream(read_source_stream(raw, caught_up_sink), caught_up_sink)
    )

    assert raw.expire("arrived_at", at(20)) == 0
    mtime_by_file = {
        file: file.stat().st_mtime_ns for file in list_raw_paths(namespace)
    }
    assert [pq.read_metadata(file).num_rows for file in mtime_by_file] == [1, 1]
    assert len(list_raw_paths(namespace, "append=*")) == 3 and raw.position() == (8, 2)
    raw.expire("arrived_at", at(20))
    assert {
        file: file.stat().st_mtime_ns for file in list_raw_paths(namespace)
    } == mtime_by_file

    append(raw, 40)
    await_queries(
        *(
            append_stream(read_source_stream(raw, table), table)
            for table in (caught_up_sink, lagging_sink)
        )
    )
    assert values(caught_up_sink) == [1, 2, 3, 20, 30, 40]
    assert values(lagging_sink) == values(raw) == [20, 30, 40]


def test_expiry_of_large_append_rewrites_only_file_spanning_cutoff(
    namespace, raw, monkeypatch
):
    def count_rows_per_file():
        return {
            (file, pq.read_metadata(file).num_rows)
            for file in list_raw_paths(namespace)
        }

    monkeypatch.setattr(tables, "ROWS_PER_FILE", 10)
    append(raw, *range(100))
    counts_before = count_rows_per_file()
    raw.expire("arrived_at", at(35))
    assert [n_rows for _, n_rows in count_rows_per_file() - counts_before] == [5]
    assert values(raw) == list(range(35, 100))


def test_interrupted_expiry_preserves_unexpired_rows(raw, monkeypatch):
    append(raw, 1, 20)
    append(raw, 2, 30)
    replace_file = PublishedFolder.replace_file

    def replace_and_crash(*args):
        replace_file(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PublishedFolder, "replace_file", replace_and_crash)
        raw.expire("arrived_at", at(10))
    assert values(raw) == [2, 20, 30]
    raw.expire("arrived_at", at(10))
    assert values(raw) == [20, 30]


def test_expiry_deletes_only_files_written_by_current_process(spark, namespace, raw):
    external_files = []
    for generation in range(2):
        if generation:
            raw.clear()
        append(raw, 1)
        owned_file = list_raw_paths(namespace)[-1]
        # Copy the file directly, bypassing the table, to simulate an append by another process.
        external_dir = owned_file.parent.with_name("append=0000001-other")
        external_dir.mkdir()
        external_files.append(shutil.copy(owned_file, external_dir / owned_file.name))
    assert raw.expire("arrived_at", at(10)) == 1
    assert list_raw_paths(namespace) == external_files
    with pytest.raises(PermissionError):
        PublishedFolder(Folder(spark, str(external_dir.parent)), external_dir.name)


def test_replace_file_succeeds_when_plain_rename_fails(spark, tmp_path):
    root = Folder(spark, str(tmp_path))
    old_folder = OwnedFolder(root)
    new_folder = OwnedFolder(root)
    for folder, content in [(old_folder, "old"), (new_folder, "new")]:
        Path(folder.path.removeprefix("file:"), "rows").write_text(content)
    old_folder.publish("stored")
    published_folder = PublishedFolder(root, "stored")
    filesystem = published_folder._files
    published_folder._files = SimpleNamespace(
        rename=lambda *_: False, delete=filesystem.delete, getConf=filesystem.getConf
    )
    published_folder.replace_file("rows", new_folder, "rows")
    assert (tmp_path / "stored/rows").read_text() == "new"


def test_deployment_reports_still_include_expired_readings(spark, namespace):
    deployment = Deployment(namespace)
    raw_df = create_input_df(spark, [delivery("d", 0, 99.0), delivery("d", 600, 61.0)])
    deployment.raw.append(raw_df.select(deployment.raw.schema.names))
    assert deployment.expire(at(300)) == {"raw": 0, "clean": 0}
    assert values(deployment.raw) == values(deployment.layers.clean) == [61]
    assert_rows(
        deployment.snapshot().report("trend_series", at(900)).select("avg_value"),
        [(99.0,)],
    )
