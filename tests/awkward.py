"""A small synthetic dataset with many edge cases.

Most timestamps are multiples of ten seconds, so rows often fall exactly on the boundaries of
windows, lookback periods, gaps and watermarks.
"""

import json
import math
import random

from gaugeline.model import RAW_FIELDS
from tests.rows import INF, NAN, PROFILES, at, delivery

# The last two sort in opposite orders in UTF-8 and UTF-16.
_SITES = ["north", "North ", "ｗest", "🏭"]
_SENSOR_PROFILES = [*PROFILES, ("voltage", "V", 230.0, 3.0, 1.0, 250.0)]
_EPOCH_OFFSET_SECONDS = -at(0).timestamp()


def _generate_series(rng, device, site, profile, times):
    sensor_type, unit, baseline, amplitude, noise, limit = profile
    phase = rng.uniform(0, 6)
    offset = rng.choice([0, 0, 0, 1.5, -1.5]) * amplitude
    mode, rows = "normal", []
    for time in times:
        if rng.random() < 0.06:
            mode = rng.choice(["normal", "normal", "normal", "high", "stuck", "quiet"])
        value = baseline + offset + amplitude * math.sin(phase + time * math.tau / 300)
        value = {"high": limit + rng.randint(0, 3), "stuck": baseline}.get(
            mode, round(value + rng.gauss(0, noise), 3)
        )
        if rng.random() < 0.02:
            value = rng.choice([NAN, INF, -INF, 0.0, -0.0, 1e6])
        status = rng.choices(["OK", "WARN", "ALERT", "alert", None], [70, 20, 4, 2, 4])[
            0
        ]
        arrival_time = (
            time
            + rng.choices([0, 0.5, 2, 6, -60, -70, 120, 130, 900], [30] * 4 + [1] * 5)[
                0
            ]
        )
        reported_unit = rng.choices([unit, None, "", "F", "hPa"], [96, 1, 1, 1, 1])[0]
        if mode != "quiet":
            run_id = rng.choice([1, 2, 3, 4, 99, None])
            rows.append(
                delivery(
                    device,
                    time,
                    value,
                    arrival_time,
                    site,
                    sensor_type,
                    reported_unit,
                    status,
                    run_id,
                )
            )
    return rows


def _generate_raw_readings(rng):
    rows = []
    for site in _SITES:
        for profile in _SENSOR_PROFILES:
            times = range(-3660, 3700, rng.choice([30, 30, 60, 100]))
            rows += _generate_series(rng, f"{site}-{profile[0]}", site, profile, times)
    rows += _generate_series(rng, "", "north", PROFILES[0], range(-600, 900, 10))
    rows += _generate_series(
        rng, "lonely", "outpost", PROFILES[1], range(-3000, 3000, 60)
    )
    hot_key_times = sorted(rng.uniform(-700, 700) for _ in range(len(rows) // 2))
    rows += _generate_series(rng, "busy", "north", PROFILES[2], hot_key_times)

    # Redeliveries: exact duplicates, later arrivals, or the same arrival with one field changed.
    overrides = [
        (7, at(3605)),
        (1, "🏭"),
        (2, "flow"),
        (3, NAN),
        (4, None),
        (5, "ALERT"),
    ]
    for row in rng.sample(rows, 400):
        field_index, new_value = rng.choice([(0, row[0]), *overrides])
        rows.append((*row[:field_index], new_value, *row[field_index + 1 :]))
    rows += [delivery("copied", 5, 95.0)] * 300
    rows += [
        delivery(" BUSY", time, 150.0 + time / 10, unit="F")
        for time in range(0, 900, 40)
    ]

    for time in (
        None,
        NAN,
        INF,
        -INF,
        _EPOCH_OFFSET_SECONDS - 1,
        _EPOCH_OFFSET_SECONDS + 4e9,
        1.7e12,
    ):
        rows += [delivery(device, time, arrived=40) for device in ("busy", None)]
    rows += [delivery(None, time, 99.0) for time in range(-100, 100, 10)]
    rows.append(delivery(None, 75.0005, arrived=-1))
    for time in (_EPOCH_OFFSET_SECONDS, _EPOCH_OFFSET_SECONDS + 30):
        rows.append(delivery("reset-t", time, 99.0, arrived=-50))
        rows.append(delivery("reset-v", time, 9.0, arrived=-50, kind="vibration"))
    rng.shuffle(rows)
    return rows


def _generate_ingest_lines(rng, raw_rows):
    def to_json(row, **overrides):
        record = dict(zip(RAW_FIELDS, row)) | overrides
        for name, value in record.items():
            if isinstance(value, float) and not math.isfinite(value):
                record[name] = json.dumps(value)
        items = [
            item for item in record.items() if item[1] is not None or rng.random() < 0.5
        ]
        rng.shuffle(items)
        ensure_ascii = rng.random() < 0.5
        indent = rng.choice([None, 1])
        return json.dumps(dict(items), ensure_ascii=ensure_ascii, indent=indent)

    # Synthetic payloads, deliberately malformed for the tests.
    valid_row = delivery("pushed", 10)
    payloads = [to_json(row) for row in raw_rows[:1500]]
    payloads += [
        None,
        "",
        " ",
        "null",
        "42",
        "[]",
        "{}",
        f"[{to_json(valid_row)}]",
        to_json(valid_row)[:-3],
    ]
    payloads += [
        to_json(valid_row) + suffix for suffix in (" x", "]", ",{}", "{}", " \t")
    ]
    payloads += [
        to_json(valid_row, reading_value=value)
        for value in ("7.5", "", True, [1], {"a": 1}, 7)
    ]
    payloads += [
        to_json(valid_row, status=value)
        for value in (0, 1.5, False, [1, 2], {"a": "b"})
    ]
    payloads += [
        to_json(valid_row, **{name: 1}) for name in ("Status", "", "état", "end")
    ]
    return [
        (
            line_number,
            rng.choice(["a", "b", None]),
            at(rng.randrange(-300, 300, 100)),
            payload,
        )
        for line_number, payload in enumerate(payloads)
    ]


def _generate_backfill_readings(rng, raw_rows):
    rows = []
    for device, site, sensor_type, _, unit, _, epoch_seconds, _, _ in raw_rows[:400]:
        if device is None or epoch_seconds is None or not 0 <= epoch_seconds < 4e9:
            continue
        event_time = at(
            math.floor(epoch_seconds + _EPOCH_OFFSET_SECONDS) + rng.choice([0, 0, 0, 5])
        )
        for _ in range(rng.randint(1, 3)):
            values = (
                rng.choice([site, site, "moved"]),
                sensor_type,
                rng.choice([1.0, 2.0, NAN]),
                unit,
            )
            uploaded_at = at(rng.choice([4000, 5000]))
            rows.append(
                (device, *values, rng.choice(["ALERT", None]), event_time, uploaded_at)
            )
    rows.append(
        (
            "antique",
            "north",
            "humidity",
            5.0,
            None,
            None,
            at(_EPOCH_OFFSET_SECONDS - 90.5),
            at(4000),
        )
    )
    return rows


def tables(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    raw_rows = _generate_raw_readings(rng)
    registered_devices = sorted(
        {row[0] for row in raw_rows} - {None, "lonely", " BUSY"}
    ) + ["absent"]
    return {
        "raw_readings": raw_rows,
        "ingest_lines": _generate_ingest_lines(rng, raw_rows),
        "backfill_readings": _generate_backfill_readings(rng, raw_rows),
        "fleet_devices": [
            (
                device,
                "north",
                "humidity",
                rng.choice([None, 0, -5, 7, 10, 20, 60, 2**31 - 1]),
            )
            for device in registered_devices
        ],
        "producer_runs": [
            (1, "north", at(-3600), at(3600.5), 2.0, 900),
            (2, "north", at(0), None, 2.0, None),
            (3, "🏭", at(0), at(0), 0.0, 5),
            (4, "🏭", at(10), at(0), 1.0, 0),
            (5, "north", at(0), at(10), 5.0, 12),
        ],
        "limit_changes": [
            (
                change_id,
                rng.choice(_SITES[:2]),
                rng.choice(_SENSOR_PROFILES)[0],
                rng.choice([None, 3.0, 50.0, 70.0, 500.0, NAN]),
                at(rng.randrange(-4500, 4500, 450)),
            )
            for change_id in range(60)
        ],
        "sensor_profiles": [*PROFILES, ("flow", "m³/h", 20.0, 0.0, 1.0, 20.0)],
    }
