"""The results of :mod:`gaugeline.plans.reports` in DuckDB SQL.

The latency percentiles are exact here. The sketch may be a rank or so away, which on whole
seconds nearly always gives the same value.
"""

from gaugeline.plans.inputs_sql import AS_OF, READINGS_CTE

_LATENCY_EXPR = "date_diff('second', event_time, ingestion_time)"
_FEED_COLUMNS = "event_time, device_id, site, sensor_type, reading_value, unit, status"

FRESHNESS = f"""
WITH {READINGS_CTE}
SELECT count(*) AS rows_total, max(ingestion_time) AS last_ingested_at, {AS_OF} AS clock_now,
       date_diff('second', max(ingestion_time), {AS_OF}) AS seconds_since_last_row,
       quantile_disc({_LATENCY_EXPR}, 0.5) AS e2e_latency_p50_s,
       quantile_disc({_LATENCY_EXPR}, 0.95) AS e2e_latency_p95_s
FROM readings WHERE ingestion_time >= {AS_OF} - INTERVAL 5 MINUTE
"""

FRESHNESS_OVERVIEW = f"""
WITH {READINGS_CTE}
SELECT count(*) FILTER (ingestion_time >= {AS_OF} - INTERVAL 5 MINUTE) AS rows_total,
       max(ingestion_time) AS last_ingested_at,
       date_diff('second', max(ingestion_time), {AS_OF}) AS seconds_since_last_row,
       quantile_disc({_LATENCY_EXPR}, 0.5) AS e2e_latency_p50_s,
       quantile_disc({_LATENCY_EXPR}, 0.95) AS e2e_latency_p95_s
FROM readings
"""

THROUGHPUT = f"""
WITH {READINGS_CTE}
SELECT count(*) FILTER (ingestion_time >= {AS_OF} - INTERVAL 1 MINUTE) AS rows_1m,
       count(*) FILTER (ingestion_time >= {AS_OF} - INTERVAL 5 MINUTE) AS rows_5m,
       count(*) FILTER (ingestion_time >= {AS_OF} - INTERVAL 60 MINUTE) AS rows_60m,
       (rows_1m + 3) // 6 / 10 AS events_per_second_1m
FROM readings
"""

RECENT_TRENDS = f"""
WITH {READINGS_CTE}
SELECT window_start, site, sensor_type,
       coalesce(round(try_cast(avg_value::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, avg_value)
           AS avg_value,
       n_readings, n_alerts,
       round(avg_ingest_lag_ms::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS avg_ingest_lag_ms
FROM minutes WHERE window_start >= {AS_OF} - INTERVAL 15 MINUTE
ORDER BY window_start DESC, site, sensor_type LIMIT 50
"""

TREND_SERIES = f"""
WITH {READINGS_CTE}
SELECT window_start, site, sensor_type, avg_value, n_readings, n_alerts
FROM minutes WHERE window_start >= {AS_OF} - INTERVAL 30 MINUTE
"""

RECENT_ANOMALIES = f"""
WITH {READINGS_CTE}
SELECT {_FEED_COLUMNS}, round(ingest_lag_ms::DECIMAL(38, 3), 1)::DOUBLE AS ingest_lag_ms
FROM anomalies WHERE event_time >= {AS_OF} - INTERVAL 10 MINUTE
ORDER BY event_time DESC, device_id LIMIT 50
"""

ANOMALY_FEED = f"""
WITH {READINGS_CTE}
SELECT {_FEED_COLUMNS} FROM anomalies WHERE event_time >= {AS_OF} - INTERVAL 30 MINUTE
ORDER BY event_time DESC, device_id LIMIT 100
"""

ANOMALIES_BY_SENSOR = f"""
WITH {READINGS_CTE}
SELECT sensor_type, count(*) AS n_anomalies
FROM anomalies WHERE event_time >= {AS_OF} - INTERVAL 30 MINUTE
GROUP BY ALL ORDER BY n_anomalies DESC, sensor_type
"""

DASHBOARD_REFRESH = f"""
SELECT rows_total, (SELECT events_per_second_1m FROM ({THROUGHPUT})) AS events_per_second_1m,
       e2e_latency_p95_s, seconds_since_last_row
FROM ({FRESHNESS_OVERVIEW})
"""
