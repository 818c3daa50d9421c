"""Tests that writing and streaming large loads avoids unnecessary overhead."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaugeline.plans import layers as jobs
from gaugeline.plans import layers_sql
from gaugeline.sources.catalog import scan_table
from gaugeline.sources.tables import Namespace
from gaugeline.streaming.landing import RAW_TABLE
from gaugeline.streaming.layers import TableNames
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import make_arrow_table, delivery, create_input_df, write_data_folder


@pytest.fixture
def session(spark, namespace, monkeypatch):
    """Return a session with isolated configuration whose jobs write their tables to ``namespace``."""
    isolated_session = spark.newSession()
    monkeypatch.setattr(
        Namespace, "scratch", lambda _: replace(namespace, spark=isolated_session)
    )
    return isolated_session


def test_append_omits_string_statistics_without_breaking_filters(spark, namespace):
    input_df = create_input_df(
        spark, [delivery(device, n, n) for n, device in enumerate(["a", "b", None])]
    )
    raw = jobs.create_empty_raw_table(namespace, input_df)
    raw.append(input_df.coalesce(1))
    (file,) = raw.read().inputFiles()
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    columns_with_stats = [
        column["path_in_schema"] for column in columns if column["is_stats_set"]
    ]
    assert columns_with_stats == ["reading_value", "event_time", "arrived_at", "run_id"]
    filter_cases = {
        "= 'a'": [0],
        "> 'a'": [1],
        "IS NULL": [2],
        "IS NOT NULL": [0, 1],
        "= 'c'": [],
    }
    for condition, values in filter_cases.items():
        filtered_df = (
            raw.read().filter(f"device_id {condition}").select("reading_value")
        )
        assert_rows(filtered_df, [(float(value),) for value in values])


def test_loading_half_the_input_writes_on_all_cores(session, namespace, tmp_path):
    cores = session.sparkContext.defaultParallelism
    data_dir = write_data_folder(tmp_path)
    arrow_table = make_arrow_table(
        "raw_readings", [delivery("d", s) for s in range(-999 * cores, 999 * cores)]
    )
    pq.write_table(arrow_table, tmp_path / "raw_readings.parquet", row_group_size=200)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    assert_matches_sql(
        jobs.reset_and_reload(session, data_dir), layers_sql.RESET_AND_RELOAD, data_dir
    )
    assert (
        len(scan_table(session, f"{namespace.name}.{RAW_TABLE}").inputFiles()) >= cores
    )
    assert session.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_cluster_commits_one_state_partition_per_core(
    session, namespace, tmp_path, monkeypatch
):
    cores = session.sparkContext.defaultParallelism
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    session.conf.set("spark.sql.shuffle.partitions", 2 * cores)
    data_dir = write_data_folder(
        tmp_path, raw_readings=[delivery("d", s) for s in range(-900, 900, 20)]
    )
    rollup_df = jobs.resume_rollup_after_stop(session, data_dir)
    assert_matches_sql(rollup_df, layers_sql.RESUME_ROLLUP_AFTER_STOP, data_dir)
    for table in (TableNames.clean, TableNames.rollup):
        partitions = Path(namespace.location, table).glob("*/checkpoint/state/0/[0-9]*")
        assert len(list(partitions)) == cores
    assert session.conf.get("spark.sql.shuffle.partitions") == str(2 * cores)
