"""DuckDB SQL equivalents of the jobs in :mod:`gaugeline.plans.layers`."""

from gaugeline.plans.inputs_sql import (
    ANOMALY_COLUMNS,
    AS_OF,
    CLEAN_COLUMNS,
    CUTOFF,
    DELIVERIES_CTE,
    KNOWN_TYPES,
    TIEBREAK_ORDER,
    READINGS_CTE,
    build_loads_cte,
    is_anomaly_sql,
    layers,
)

# Rows retained across two runs: the whole first load, plus later rows newer than its watermark.
_RESUMED = f"""{DELIVERIES_CTE},
survivors AS (
    SELECT * FROM deliveries
    WHERE arrived_at < {CUTOFF} OR event_time > (
        SELECT coalesce(date_trunc('millisecond', max(event_time)) - INTERVAL 2 MINUTE, '-infinity')
        FROM deliveries WHERE arrived_at < {CUTOFF})
), {layers("survivors")}"""

CLEAN_READINGS_STREAM = f"WITH {READINGS_CTE} SELECT {CLEAN_COLUMNS} FROM readings"

MINUTE_ROLLUP_STREAM = f"WITH {READINGS_CTE} SELECT * FROM closed_minutes"

ANOMALIES_STREAM = f"WITH {READINGS_CTE} SELECT {ANOMALY_COLUMNS} FROM anomalies"

RUN_ALL_LAYERS = f"""
WITH {READINGS_CTE}
SELECT site, sensor_type, n_raw, coalesce(n_clean, 0) AS n_clean,
       coalesce(n_windows, 0) AS n_windows, coalesce(n_rolled_up, 0)::BIGINT AS n_rolled_up,
       coalesce(n_anomalies, 0) AS n_anomalies
FROM (SELECT site, sensor_type, count(*) AS n_raw FROM deliveries GROUP BY ALL)
LEFT JOIN (SELECT site, sensor_type, count(*) AS n_clean FROM readings GROUP BY ALL)
    USING (site, sensor_type)
LEFT JOIN (SELECT site, sensor_type, count(*) AS n_windows, sum(n_readings) AS n_rolled_up
           FROM closed_minutes GROUP BY ALL) USING (site, sensor_type)
LEFT JOIN (SELECT site, sensor_type, count(*) AS n_anomalies FROM anomalies GROUP BY ALL)
    USING (site, sensor_type)
"""

RESUME_CLEAN_AFTER_STOP = f"WITH {_RESUMED} SELECT {CLEAN_COLUMNS} FROM readings"

RESUME_ROLLUP_AFTER_STOP = f"WITH {_RESUMED} SELECT * FROM closed_minutes"

_CUTOFF = f"{CUTOFF} - INTERVAL 30 MINUTE"

EXPIRE_OLD_READINGS = f"""
WITH {_RESUMED}
SELECT site, sensor_type, n_raw_expired, coalesce(n_clean_expired, 0) AS n_clean_expired,
       n_delivered - n_raw_expired AS n_raw, coalesce(n_cleaned - n_clean_expired, 0) AS n_clean,
       coalesce(n_windows, 0) AS n_windows, coalesce(n_rolled_up, 0)::BIGINT AS n_rolled_up,
       coalesce(n_anomalies, 0) AS n_anomalies
FROM (SELECT site, sensor_type, count(*) AS n_delivered,
             count(*) FILTER (arrived_at < {_CUTOFF}) AS n_raw_expired
      FROM deliveries GROUP BY ALL)
LEFT JOIN (SELECT site, sensor_type, count(*) AS n_cleaned,
                  count(*) FILTER (arrived_at < {CUTOFF} AND event_time < {_CUTOFF}) AS n_clean_expired
           FROM readings GROUP BY ALL) USING (site, sensor_type)
LEFT JOIN (SELECT site, sensor_type, count(*) AS n_windows, sum(n_readings) AS n_rolled_up
           FROM closed_minutes GROUP BY ALL) USING (site, sensor_type)
LEFT JOIN (SELECT site, sensor_type, count(*) AS n_anomalies FROM anomalies GROUP BY ALL)
    USING (site, sensor_type)
"""

_LAYER_TABLES = {
    "raw": "load",
    "clean": "readings",
    "rollup": "closed_minutes",
    "anomalies": "anomalies",
}
_LAYER_SIZES = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, (SELECT count(*) FROM first_{table}) AS rows_before,
           0::BIGINT AS rows_after_reset, (SELECT count(*) FROM second_{table}) AS rows_after_reload
    """ for layer, table in _LAYER_TABLES.items()
)

RESET_AND_RELOAD = f"""
WITH {DELIVERIES_CTE},
first_load AS (SELECT * FROM deliveries WHERE arrived_at < {CUTOFF}),
second_load AS (SELECT * FROM deliveries WHERE arrived_at >= {CUTOFF}),
{layers("first_load", "first_")}, {layers("second_load", "second_")}
{_LAYER_SIZES}
"""

REBUILD_FROM_RAW = f"""
WITH {READINGS_CTE}
SELECT {ANOMALY_COLUMNS} FROM (
    SELECT * REPLACE ({AS_OF} AS ingestion_time,
                      (epoch_us({AS_OF}) - epoch_us(event_time)) / 1000 AS ingest_lag_ms)
    FROM readings WHERE {is_anomaly_sql(80, 70, 6, 115)})
"""

RUN_WITH_STORED_SETTINGS = f"""
WITH {DELIVERIES_CTE},
passed AS (
    FROM deliveries
    WHERE event_time BETWEEN arrived_at - INTERVAL 1 DAY AND arrived_at + INTERVAL 1 MINUTE
),
survivors AS (
    FROM passed WHERE arrived_at < {CUTOFF} OR event_time > (
        SELECT coalesce(date_trunc('millisecond', max(event_time)) - INTERVAL 2 MINUTE, '-infinity')
        FROM passed WHERE arrived_at < {CUTOFF})
), {layers("survivors")}
SELECT site, sensor_type,
       CASE sensor_type WHEN 'temperature' THEN 80 WHEN 'humidity' THEN 85
            WHEN 'vibration' THEN 8 WHEN 'pressure' THEN 110 END::DOUBLE AS upper_limit,
       n_raw, coalesce(n_clean, 0) AS n_clean, coalesce(n_anomalies, 0) AS n_anomalies
FROM (SELECT site, sensor_type, count(*) AS n_raw FROM deliveries GROUP BY ALL)
LEFT JOIN (SELECT site, sensor_type, count(*) AS n_clean,
                  count(*) FILTER ({is_anomaly_sql(temperature=80)}) AS n_anomalies
           FROM readings GROUP BY ALL) USING (site, sensor_type)
"""

LIVE_RULE_COUNTS = f"""
WITH {build_loads_cte(4)},
tested AS (
    FROM loaded WHERE NOT late
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_time ORDER BY arrived_at, {TIEBREAK_ORDER}) = 1
),
rules(number, rule, action) AS (
    VALUES (1, 'device_id_not_null', 'drop'), (2, 'event_time_not_null', 'drop'),
           (3, 'known_sensor_type', 'warn'), (4, 'known_status', 'warn')
),
outcomes AS (
    SELECT load_no AS tested_in, [device_id IS NOT NULL, event_time IS NOT NULL,
        sensor_type IN {KNOWN_TYPES}, coalesce(status IN ('OK', 'WARN', 'ALERT'), false)] AS passes
    FROM tested
)
SELECT load_no, rule, action, count(*) FILTER (passes[number]) AS n_passed,
       count(*) FILTER (NOT passes[number]) AS n_failed
FROM loads LEFT JOIN outcomes ON tested_in <= load_no, rules GROUP BY ALL
"""

SNAPSHOTS_DURING_LOAD = f"""
WITH {DELIVERIES_CTE},
loads(load_no, until) AS (
    VALUES (0, '-infinity'::TIMESTAMP), (1, {CUTOFF} - INTERVAL 30 MINUTE), (2, {CUTOFF}),
           (3, {CUTOFF} + INTERVAL 30 MINUTE), (4, 'infinity'::TIMESTAMP)
)
SELECT load_no, count(arrived_at) AS rows_total, max(arrived_at) AS last_arrived_at
FROM loads LEFT JOIN deliveries ON arrived_at < until GROUP BY ALL
"""
