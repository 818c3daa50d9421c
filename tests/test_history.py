"""Compaction, backfills and rollup repair are idempotent and process only the affected data."""

import pytest

from gaugeline.history import LayerHistory, ReadingHistory, RollupHistory
from gaugeline.model import EVENT_DATE, READING_KEY
from gaugeline.operators import reports
from gaugeline.operators.rollup import window_rollup
from gaugeline.operators.sieve import apply_bloom_filter
from gaugeline.plans import maintenance_sql
from gaugeline.plans.inputs import AS_OF, CUTOFF, split_by_arrival, readings
from gaugeline.plans.layers import REPLAY_SETTINGS, create_empty_raw_table
from gaugeline.sources.files import read_input
from gaugeline.sources.tables import AppendTable
from gaugeline.streaming.layers import Layers
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from tests.rows import at, create_clean_df, delivery, create_input_df


def upload(spark, device, time, value, site="north", upload_time=5000):
    row = (device, site, "temperature", value, None, None, at(time), at(upload_time))
    return create_input_df(spark, [row], "backfill_readings")


@pytest.fixture
def two_days(spark, namespace):
    clean_df = create_clean_df(spark, [delivery("d", -30, 1.0), delivery("d", 30, 2.0)])
    history = ReadingHistory(namespace, like=clean_df)
    rollup = RollupHistory(namespace, history)
    rollup.rebuild(history.compact_from(clean_df))
    return clean_df, history, rollup


def test_compaction_keeps_every_row_in_fewer_files(spark, namespace, awkward_dir):
    clean_df = readings(spark, awkward_dir)
    fragmented_df = AppendTable.store(
        namespace, "clean", clean_df.repartition(20), ""
    ).read()
    history = ReadingHistory(namespace, like=clean_df)
    assert sorted(history.compact_from(fragmented_df)) == [
        "1970-01-01",
        "2025-03-04",
        "2025-03-05",
    ]
    files = history.table.read().inputFiles()
    assert len(files) == 3
    history.compact_from(fragmented_df)
    assert history.table.read().inputFiles() == files
    assert_rows(history.table.read().select(clean_df.columns), to_tuples(clean_df))


def test_backfill_is_idempotent(spark, namespace, awkward_dir):
    clean_df = readings(spark, awkward_dir)
    backfill_df = read_input(spark, awkward_dir, "backfill_readings")
    history = ReadingHistory(namespace, like=clean_df)
    rollup = RollupHistory(namespace, history)
    rollup.rebuild(history.compact_from(clean_df))
    for _ in range(2):
        rollup.repair(backfill_df)
        history.merge_backfill(backfill_df)
    merged_df, repaired_df = (
        store.table.read().drop(EVENT_DATE) for store in (history, rollup)
    )
    assert_matches_sql(merged_df, maintenance_sql.BACKFILL_MERGE, awkward_dir)
    assert_matches_sql(repaired_df, maintenance_sql.ROLLUP_REPAIR, awkward_dir)


def test_backfill_preserves_other_partitions_and_deletes_empty_groups(spark, two_days):
    _, history, rollup = two_days

    def list_first_day_files():
        dfs = history.table.read(), rollup.table.read()
        return {file for df in dfs for file in df.inputFiles() if "2025-03-04" in file}

    files_before = list_first_day_files()
    backfill_df = upload(spark, "d", 30, 7.0, site="south")
    rollup.repair(backfill_df)
    history.merge_backfill(backfill_df)
    assert list_first_day_files() == files_before
    assert_rows(
        rollup.table.read().select("site", "avg_value"),
        [("north", 1.0), ("south", 7.0)],
    )
    assert_rows(
        rollup.table.read().drop(EVENT_DATE),
        to_tuples(window_rollup(history.table.read())),
    )


def test_repair_joins_only_readings_in_changed_groups(spark, namespace, monkeypatch):
    clean_df = create_clean_df(
        spark, [delivery("d", second, 1.0) for second in range(0, 600, 30)]
    )
    history = ReadingHistory(namespace, like=clean_df)
    history.load(clean_df)
    rollup = RollupHistory(namespace, history)
    rollup.rebuild()
    original_join = type(clean_df).join
    left_row_counts = []

    def count_and_join(df, other, on, how):
        if isinstance(on, list) and on == list(READING_KEY):
            left_row_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(clean_df), "join", count_and_join)
    rollup.repair(upload(spark, "d", 30, 7.0))
    assert left_row_counts == [1, 2]
    assert_rows(rollup.table.read().select("avg_value"), [(4.0,)] + [(1.0,)] * 9)


@pytest.mark.parametrize("words", [1, 50, 2**20])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(spark, words):
    filtered_df = apply_bloom_filter(
        spark.range(3000), spark.range(0, 3000, 3), ["id"], words
    )
    assert sorted(to_tuples(filtered_df.filter("id % 3 = 0"))) == [
        (n,) for n in range(0, 3000, 3)
    ]


def test_compaction_does_not_undo_a_correction(spark, two_days):
    clean_df, history, _ = two_days
    history.merge_backfill(upload(spark, "d", 30, 7.0))
    extended_df = clean_df.unionByName(create_clean_df(spark, [delivery("d", 90, 3.0)]))
    files_before = set(history.table.read().inputFiles())
    history.compact_from(extended_df)
    [unchanged_file] = files_before & set(history.table.read().inputFiles())
    assert "2025-03-04" in unchanged_file
    assert_rows(
        history.table.read().select("reading_value", "origin"),
        [(1.0, "kept"), (7.0, "replaced"), (3.0, "kept")],
    )


@pytest.fixture
def layers(spark, namespace):
    return Layers(
        namespace,
        create_empty_raw_table(namespace, create_input_df(spark, [])),
        REPLAY_SETTINGS,
    )


def assert_snapshot_matches_layers(snapshot, layers):
    clean_df = layers.clean.read()
    assert_rows(snapshot.clean.select(clean_df.columns), to_tuples(clean_df))
    assert_rows(snapshot.rollup, to_tuples(layers.rollup.read()), tolerance=1e-3)
    assert_rows(snapshot.anomalies, to_tuples(layers.anomalies.read()))
    for report in (reports.freshness_overview, reports.throughput):
        assert_rows(
            snapshot.report(report.__name__, AS_OF),
            to_tuples(report(clean_df, as_of=AS_OF)),
        )


def test_reports_read_same_rows_from_fewer_files_after_compaction(
    spark, namespace, layers, awkward_dir
):
    history = LayerHistory(namespace, layers)
    for batch_df in split_by_arrival(
        read_input(spark, awkward_dir, "raw_readings"), CUTOFF
    ):
        layers.raw.append(batch_df)
        layers.drain()
        assert_snapshot_matches_layers(snapshot_before := history.snapshot(), layers)
        n_files = len(snapshot_before.clean.inputFiles())
        history.compact()
        assert len(history.snapshot().clean.inputFiles()) <= 3 < n_files
    counts = layers.row_counts()
    layers.drain()
    assert layers.row_counts() == counts
    assert_snapshot_matches_layers(LayerHistory(namespace, layers).snapshot(), layers)


def test_interrupted_compaction_exposes_no_duplicates(
    spark, namespace, layers, monkeypatch
):
    layers.raw.append(
        create_input_df(spark, [delivery("d", time, 99.0) for time in (-30, 30, 3500)])
    )
    layers.drain()
    history = LayerHistory(namespace, layers)
    monkeypatch.setattr(history, "_derive", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        history.compact()
    reopened_history = LayerHistory(namespace, layers)
    assert_snapshot_matches_layers(reopened_history.snapshot(), layers)
    reopened_history.compact()
    assert_snapshot_matches_layers(reopened_history.snapshot(), layers)


def test_backfill_adds_and_removes_anomalies_in_reports(spark, namespace, layers):
    layers.raw.append(
        create_input_df(spark, [delivery("d", -30, 99.0), delivery("d", 600, 98.0)])
    )
    layers.drain()
    history = LayerHistory(namespace, layers)
    for time, value in [(-30, 60.0), (30, 97.0), (600, 61.0)]:
        history.backfill(upload(spark, "d", time, value))

    def read_report_values(report_name, column):
        return sorted(
            row[column]
            for row in history.snapshot().report(report_name, at(900)).collect()
        )

    assert read_report_values("anomaly_feed", "reading_value") == [97.0]
    assert read_report_values("trend_series", "avg_value") == [60.0, 97.0]
    layers.raw.append(create_input_df(spark, [delivery("d", 900)]))
    layers.drain()
    history.compact()
    assert read_report_values("trend_series", "avg_value") == [60.0, 61.0, 97.0]
