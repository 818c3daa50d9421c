"""DuckDB SQL equivalents of the jobs in :mod:`gaugeline.plans.ingest`."""

from gaugeline.plans.inputs_sql import RAW_FIELDS, layers

_FIELD_NAMES = str(RAW_FIELDS.split(", "))


def _json_number_sql(name: str) -> str:
    return f"""CASE WHEN json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR (doc ->> '{name}') = 'NaN' THEN (doc ->> '{name}')::DOUBLE END"""


VALIDATED_LINES_CTE = f"""
documents_sent AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
           CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS doc
    FROM ingest_lines
),
decoded AS (
    SELECT *, doc ->> 'device_id' AS device_id, doc ->> 'site' AS site,
           doc ->> 'sensor_type' AS sensor_type, {_json_number_sql("reading_value")} AS reading_value,
           doc ->> 'unit' AS unit, doc ->> 'status' AS status, {_json_number_sql("event_time")} AS event_time
    FROM documents_sent
),
judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN (doc ->> 'reading_value') IS NOT NULL AND reading_value IS NULL
          OR (doc ->> 'event_time') IS NOT NULL AND event_time IS NULL THEN 'wrong_type'
        WHEN NOT list_has_all({_FIELD_NAMES}, json_keys(doc)) THEN 'unknown_field'
        WHEN device_id IS NULL OR site IS NULL OR sensor_type IS NULL
          OR reading_value IS NULL OR event_time IS NULL THEN 'missing_field'
        WHEN NOT (event_time >= 0 AND event_time < 4e9) THEN 'bad_time' END AS reason
    FROM decoded
)"""

PROVISION_RAW_TABLE = """
SELECT site, sensor_type,
       count(*) FILTER (device_id IS NOT NULL AND event_time IS NOT NULL) AS n_stored,
       count(*) FILTER (device_id IS NULL OR event_time IS NULL) AS n_refused
FROM raw_readings GROUP BY ALL
"""

INGEST_JSON_STREAM = f"""
WITH {VALIDATED_LINES_CTE} SELECT line_id, {RAW_FIELDS}, arrived_at FROM judged WHERE reason IS NULL
"""

INGEST_REJECTS = f"""
WITH {VALIDATED_LINES_CTE} SELECT line_id, sender, reason, payload FROM judged WHERE reason IS NOT NULL
"""

SCHEMA_DRIFT_REPORT = f"""
WITH {VALIDATED_LINES_CTE}
SELECT field, list_contains({_FIELD_NAMES}, field) AS expected, count(*) AS n_lines,
       count(DISTINCT sender) AS n_senders, min(arrived_at) AS first_seen,
       max(arrived_at) AS last_seen
FROM (SELECT unnest(list_distinct(json_keys(doc))) AS field, * FROM documents_sent) GROUP BY ALL
"""

JSON_TO_GOLD = f"""
WITH {VALIDATED_LINES_CTE},
landed AS (
    SELECT * REPLACE (make_timestamp(trunc(event_time * 1e6)::BIGINT) AS event_time)
    FROM judged WHERE reason IS NULL
), {layers("landed", ties="line_id")}
SELECT window_start, window_end, site, sensor_type, avg_value, n_readings, n_alerts,
       coalesce(n, 0) AS n_anomalies
FROM closed_minutes
LEFT JOIN (SELECT window_start, site, sensor_type, count(*) AS n FROM anomalies GROUP BY ALL)
    USING (window_start, site, sensor_type)
"""

CLOCK_GUARD_STREAM = """
SELECT site,
       CASE WHEN event_time IS NULL OR isnan(event_time) THEN 'no_time'
            WHEN event_time - epoch_us(arrived_at) / 1e6 > 60 THEN 'ahead'
            WHEN epoch_us(arrived_at) / 1e6 - event_time > 86400 THEN 'behind'
            ELSE 'passed' END AS verdict,
       count(*) AS n_deliveries, count(DISTINCT device_id) AS n_devices,
       make_timestamp(epoch_us(max(arrived_at))) AS last_arrived_at
FROM raw_readings GROUP BY ALL
"""
