"""DuckDB SQL equivalents of the jobs in :mod:`gaugeline.plans.maintenance`."""

from gaugeline.plans.inputs_sql import (
    AS_OF,
    CLEAN_COLUMNS,
    CUTOFF,
    TIEBREAK_ORDER,
    READINGS_CTE,
    VALUE_AGGREGATES,
    is_anomaly_sql,
)

_MERGED_CTE = f"""{READINGS_CTE},
uploads AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                      make_timestamp(epoch_us(ingestion_time)) AS ingestion_time),
           (epoch_us(ingestion_time) - epoch_us(event_time)) / 1000 AS ingest_lag_ms
    FROM backfill_readings
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_time ORDER BY ingestion_time DESC, {TIEBREAK_ORDER}) = 1
),
merged AS (
    SELECT {CLEAN_COLUMNS}, 'kept' AS origin
    FROM readings ANTI JOIN uploads USING (device_id, event_time)
    UNION ALL SELECT *, 'replaced' FROM uploads SEMI JOIN readings USING (device_id, event_time)
    UNION ALL SELECT *, 'inserted' FROM uploads ANTI JOIN readings USING (device_id, event_time)
)"""

BACKFILL_MERGE = f"WITH {_MERGED_CTE} SELECT * FROM merged"

ROLLUP_REPAIR = f"""
WITH {_MERGED_CTE}
SELECT start AS window_start, start + INTERVAL 1 MINUTE AS window_end, site, sensor_type,
       {VALUE_AGGREGATES}
FROM (SELECT *, date_trunc('minute', event_time) AS start FROM merged) GROUP BY ALL
"""

BACKFILL_TO_DASHBOARD = f"""
WITH {_MERGED_CTE}
SELECT phase, site, sensor_type, count(*) AS n_clean,
       count(DISTINCT date_trunc('minute', event_time)) AS n_windows,
       count(*) FILTER (status = 'ALERT') AS n_alerts,
       count(*) FILTER ({is_anomaly_sql()}) AS n_anomalies,
       count(*) FILTER (date_trunc('minute', event_time) >= {AS_OF} - INTERVAL 30 MINUTE)
           AS n_trend_readings
FROM (SELECT 'before' AS phase, {CLEAN_COLUMNS} FROM readings
      UNION ALL SELECT 'after', {CLEAN_COLUMNS} FROM merged)
GROUP BY ALL
"""

COMPACT_CLEAN_TABLE = f"""
WITH {READINGS_CTE}
SELECT event_time::DATE AS event_date, site, count(*) AS n_readings,
       count(DISTINCT device_id) AS n_devices, min(event_time) AS first_event,
       max(event_time) AS last_event
FROM readings GROUP BY ALL
"""

EVOLVE_CLEAN_SCHEMA = f"""
WITH {READINGS_CTE}
SELECT device_id, event_time, sensor_type, reading_value, unit,
       CASE WHEN arrived_at < {CUTOFF} THEN NULL
            WHEN sensor_type = 'temperature' AND unit = 'F' THEN (reading_value - 32) / 1.8
            WHEN sensor_type = 'pressure' AND unit = 'hPa' THEN reading_value / 10
            ELSE reading_value END AS standard_value
FROM readings
"""
