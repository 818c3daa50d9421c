"""DuckDB reference queries for :mod:`gaugeline.plans.cleaning`."""

from gaugeline.plans.inputs_sql import (
    AS_OF,
    CLEAN_COLUMNS,
    DELIVERIES_CTE,
    KNOWN_TYPES,
    TIEBREAK_ORDER,
    READINGS_CTE,
)

CLEAN_READINGS_BATCH = f"WITH {READINGS_CTE} SELECT {CLEAN_COLUMNS} FROM readings"

CLEAN_TYPED_READINGS = f"""
SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time, {AS_OF} AS ingestion_time),
       (epoch_us({AS_OF}) - epoch_us(event_time)) / 1000 AS ingest_lag_ms
FROM (
    SELECT * FROM backfill_readings
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_time ORDER BY ingestion_time, {TIEBREAK_ORDER}) = 1)
"""

AUDIT_RULES = f"""
WITH {DELIVERIES_CTE},
kept AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_time ORDER BY arrived_at, {TIEBREAK_ORDER}) = 1
),
passes(rule, action, n_passed, n) AS (
    SELECT 'device_id_not_null', 'drop', count(device_id), count(*) FROM kept
    UNION ALL SELECT 'event_time_not_null', 'drop', count(event_time), count(*) FROM kept
    UNION ALL SELECT 'known_sensor_type', 'warn', count(*) FILTER (sensor_type IN {KNOWN_TYPES}),
                     count(*) FROM kept
)
SELECT rule, action, n_passed, n - n_passed AS n_failed FROM passes
"""

QUARANTINE_FAILED_RULES = f"""
WITH {DELIVERIES_CTE}
SELECT device_id, site, sensor_type, event_time, arrived_at,
       concat_ws(',',
           CASE WHEN device_id IS NULL THEN 'device_id_not_null' END,
           CASE WHEN event_time IS NULL THEN 'event_time_not_null' END,
           CASE WHEN p.unit IS NULL THEN 'known_sensor_type' END,
           CASE WHEN (status IN ('OK', 'WARN', 'ALERT')) IS NOT TRUE THEN 'known_status' END,
           CASE WHEN (d.unit = p.unit) IS NOT TRUE THEN 'unit_matches' END) AS failed_rules,
       device_id IS NULL OR event_time IS NULL AS dropped
FROM deliveries d LEFT JOIN sensor_profiles p USING (sensor_type)
WHERE failed_rules <> ''
"""
