"""End-to-end CLI tests covering the deployment lifecycle from setup to reset."""

import json
import os

import pyarrow.parquet as pq
import pytest

from gaugeline.cli import main
from gaugeline.model import RAW_FIELDS
from tests.compare import assert_rows
from tests.rows import make_arrow_table, at, delivery


def test_deployment_lifecycle_from_setup_to_reset(spark, namespace, tmp_path, capsys):
    def run_cli(*args):
        main(
            [*args, "--schema", namespace.name, "--location", namespace.location], spark
        )
        return capsys.readouterr().out

    def read_values(table, column="reading_value"):
        spark.catalog.refreshTable(f"{namespace.name}.{table}")
        return sorted(
            row[column] for row in spark.table(f"{namespace.name}.{table}").collect()
        )

    initial_rows = [
        delivery("d", 0, 85.0),
        delivery("d", 0, 85.0),
        delivery("d", 400, 95.0),
    ]
    (tmp_path / "in").mkdir()
    lines = [json.dumps(dict(zip(RAW_FIELDS, row))) for row in initial_rows]
    (tmp_path / "in/lines.json").write_text("\n".join(lines))
    os.utime(tmp_path / "in/lines.json", (at(500).timestamp(),) * 2)

    run_cli("setup")
    with pytest.raises(SystemExit, match="rebuild"):
        run_cli("setup", "--limit", "temperature=80")
    run_cli("ingest", str(tmp_path / "in"))
    run_cli("run")
    assert "|known_sensor_type  |warn  |2       |0 " in run_cli("rules")
    assert read_values("sensor_anomalies") == [95.0]
    assert "|north|temperature|3    |2      |1 " in run_cli("status")
    assert "|temperature|1 " in run_cli(
        "report", "anomalies_by_sensor", "--as-of", "2025-03-05T00:10"
    )

    run_cli("dashboard", "--as-of", "2025-03-05T00:10")
    assert read_values("dashboard_anomaly_feed") == [95.0]
    run_cli("dashboard")
    assert read_values("dashboard_anomaly_feed") == []

    run_cli("watch")
    assert read_values("device_state") == [95.0]
    assert read_values("anomaly_episodes", "peak_value") == []

    run_cli("rebuild", "--limit", "temperature=80", "--guard-clocks")
    assert read_values("sensor_anomalies") == [85.0, 95.0]
    assert read_values("quality_metrics", "n_deliveries") == []
    run_cli("watch")
    assert read_values("quality_metrics", "n_deliveries") == [3]
    assert read_values("anomaly_episodes", "peak_value") == [85.0]

    correction = ("d", "north", "temperature", 70.0, "C", "OK", at(0), at(900))
    pq.write_table(
        make_arrow_table("backfill_readings", [correction]),
        tmp_path / "uploads.parquet",
    )
    run_cli("compact")
    run_cli("backfill", str(tmp_path / "uploads.parquet"))
    assert (
        read_values("reading_history")
        == read_values("rollup_history", "avg_value")
        == [70.0, 95.0]
    )

    new_rows = [delivery("d", 410, 81.0), delivery("fast clock", 9000, 99.0)]
    lines = [json.dumps(dict(zip(RAW_FIELDS, row))) for row in new_rows]
    (tmp_path / "in/more.json").write_text("\n".join(lines))
    os.utime(tmp_path / "in/more.json", (at(600).timestamp(),) * 2)
    run_cli("ingest", str(tmp_path / "in"))
    for command in ("run", "rebuild"):
        run_cli(command)
        run_cli("dashboard", "--as-of", "2025-03-05T00:10")
        assert read_values("dashboard_anomaly_feed") == [81.0, 95.0]
        assert read_values("dashboard_trend_series", "avg_value") == [70.0]
    assert "/sensor_anomalies/000001\n" in run_cli("superseded")

    run_cli("reset")
    assert read_values("sensor_readings") == read_values("sensor_readings_clean") == []


def test_job_writes_full_result_to_output_path(spark, empty_dir, tmp_path):
    main(["job", "row_count", empty_dir, "--output", str(tmp_path / "out")], spark)
    assert_rows(pq.read_table(tmp_path / "out"), [(0,)])


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert "Sensors frozen on one value" in " ".join(capsys.readouterr().out.split())
