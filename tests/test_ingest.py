"""Tests for validating JSON lines against the raw schema. All payloads, valid or not, are synthetic."""

import json
import os

import pytest

from gaugeline.operators.ingest import summarize_field_usage, ingest_json
from gaugeline.operators.quality import DEFAULT_RULES
from gaugeline.plans.ingest import load_landing_folder
from gaugeline.plans.layers import create_empty_raw_table
from gaugeline.sources.files import LandingFolder
from gaugeline.streaming.landing import EventTimeValidator, JsonIngest, RuleValidator
from gaugeline.streaming.sinks import await_queries
from tests.compare import assert_rows, to_tuples
from tests.rows import NAN, at, delivery, create_input_df

VALID_RECORD = {
    "device_id": "d1",
    "site": "gießerei",
    "sensor_type": "temperature",
    "reading_value": 66.5,
    "unit": "C",
    "status": "OK",
    "event_time": 1741132800.25,
}


def payload(*omitted, **overrides):
    return json.dumps(
        {
            key: value
            for key, value in (VALID_RECORD | overrides).items()
            if key not in omitted
        }
    )


def lines(spark, payloads):
    rows = [(index, "gate", at(index), text) for index, text in enumerate(payloads)]
    return create_input_df(spark, rows, "ingest_lines")


def test_rejected_lines_report_first_matching_reason(spark):
    cases = {
        "malformed": [
            None,
            "",
            "null",
            payload()[:-1],
            payload() + payload(),
            payload() + "]",
            payload() + ',{"end":"0"}]',
            f"[{payload()}]",
            payload().replace('"', "'"),
            payload(reading_value=NAN),
        ],
        "wrong_type": [
            payload(reading_value="66.5"),
            payload(reading_value="Infinity"),
            payload(reading_value=[1], battery=3),
            payload("site", event_time=True),
        ],
        "unknown_field": [payload(battery=None), payload("site", Site="x")],
        "missing_field": [
            "{}",
            payload(site=None),
            payload("reading_value", event_time=-1),
        ],
        "bad_time": [
            payload(event_time=time) for time in ("NaN", -0.5, 4e9, 1741132800250)
        ],
    }
    accepted_df, rejected_df = ingest_json(lines(spark, sum(cases.values(), [])))
    assert accepted_df.isEmpty()
    expected = [(text, reason) for reason, texts in cases.items() for text in texts]
    assert_rows(rejected_df.select("payload", "reason"), expected)


def test_numbers_in_string_fields_preserve_formatting(spark):
    literals = [
        "1.10",
        "1e3",
        "-0",
        "1E+999",
        "0.12345678901234567890123",
        "[-1.50,2,[3e0]]",
    ]
    literals += [
        r'{"a":1.50,"b":"\": 2.50, \\","c":"$1"}',
        f"[{','.join(['1.50'] * 20_000)}]",
    ]
    payloads = [
        payload(status="?").replace('"?"', text) for text in (*literals, '"1.10"')
    ]
    accepted_df, _ = ingest_json(lines(spark, payloads))
    expected = [(text, "gießerei", 66.5) for text in (*literals, "1.10")]
    assert_rows(accepted_df.select("status", "site", "reading_value"), expected)


def test_valid_records_are_parsed_but_not_normalized(spark):
    cases = [
        (payload("unit", "status"), {"unit": None, "status": None}),
        (f" {payload(reading_value=66)}\t", {"reading_value": 66.0}),
        (payload(reading_value="NaN"), {"reading_value": NAN}),
        (payload(status=1, unit={"a": [1]}), {"status": "1", "unit": '{"a":[1]}'}),
        (payload(device_id="", site=" A"), {"device_id": "", "site": " A"}),
        (payload(event_time=0), {"event_time": 0.0}),
    ]
    accepted_df, rejected_df = ingest_json(lines(spark, [text for text, _ in cases]))
    assert rejected_df.isEmpty()
    assert_rows(
        accepted_df.select(*VALID_RECORD),
        [tuple((VALID_RECORD | overrides).values()) for _, overrides in cases],
    )


def test_field_usage_counts_only_top_level_fields_once_per_line(spark):
    usage_df = summarize_field_usage(
        lines(spark, ['{"a":1,"a":{"b":2}}', '{"\\u0061":null,"site":1}', "[1]"])
    )
    assert_rows(
        usage_df, [("a", False, 2, 1, at(0), at(1)), ("site", True, 1, 1, at(1), at(1))]
    )


def test_every_landing_folder_line_is_stored_or_quarantined(spark, namespace, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(
        "\n".join([payload(), "", "junk", payload()]), "utf-8"
    )
    raw_df = load_landing_folder(spark, str(tmp_path / "in"), namespace)
    assert to_tuples(raw_df) == [tuple(VALID_RECORD.values())] * 2
    rejected_df = spark.table(f"{namespace.name}.rejected_lines")
    assert_rows(rejected_df, [("", "malformed"), ("junk", "malformed")])


def test_restarted_ingest_reads_only_new_files(spark, namespace, tmp_path):
    (tmp_path / "in").mkdir()
    for index in range(2):
        (tmp_path / f"in/{index}.json").write_text(
            f"{payload(reading_value=index)}\n{index}"
        )
        ingest = JsonIngest(namespace, LandingFolder(spark, str(tmp_path / "in")))
        await_queries(ingest.start())
    await_queries(ingest.start())
    assert_rows(ingest.raw.read().select("reading_value"), [(0.0,), (1.0,)])
    assert_rows(ingest.rejects.read().select("payload"), [("0",), ("1",)])


def test_file_with_old_modification_time_is_ingested(spark, namespace, tmp_path):
    (tmp_path / "in").mkdir()
    ingest = JsonIngest(
        namespace, LandingFolder(spark, str(tmp_path / "in"), stamped=True)
    )
    mtimes = [at(0), at(-1e7)]
    for index, mtime in enumerate(mtimes):
        (tmp_path / f"in/{index}.json").write_text(payload())
        os.utime(tmp_path / f"in/{index}.json", (0, mtime.timestamp()))
        await_queries(ingest.start())
    assert_rows(ingest.raw.read().select("arrived_at"), [(mtime,) for mtime in mtimes])


@pytest.mark.parametrize(
    ("time", "verdict"),
    [
        (60, "passed"),
        (60.5, "ahead"),
        (-86400, "passed"),
        (-86401, "behind"),
        (NAN, "no_time"),
    ],
)
def test_event_time_validator_classifies_deliveries(spark, namespace, time, verdict):
    input_df = create_input_df(spark, [delivery("d", time, arrived=0)])
    raw = create_empty_raw_table(namespace, input_df)
    raw.append(input_df)
    validator = EventTimeValidator(namespace, raw)
    await_queries(validator.start())
    assert to_tuples(validator.summary()) == [("north", verdict, 1, 1, at(0))]
    assert_rows(
        validator.guarded.read(), to_tuples(input_df) if verdict == "passed" else []
    )


def test_rule_validator_keeps_streamed_rows_with_warnings(spark, namespace):
    input_df = create_input_df(
        spark, [delivery("a", 0), delivery("b", 0, kind="flow"), delivery(None, 0)]
    )
    raw = create_empty_raw_table(namespace, input_df)
    raw.append(input_df)
    validator = RuleValidator(namespace, input_df, DEFAULT_RULES)
    await_queries(validator.start(raw.stream()))
    columns = ["device_id", "failed_rules"]
    assert_rows(
        validator.kept.read().select(columns), [("a", ""), ("b", "known_sensor_type")]
    )
    assert_rows(
        validator.quarantine.read().select(columns), [(None, "device_id_not_null")]
    )
