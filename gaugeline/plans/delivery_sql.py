"""DuckDB reference queries for :mod:`gaugeline.plans.delivery`."""

from gaugeline.plans.inputs_sql import DELIVERIES_CTE, PERIOD_START, READINGS_CTE

_MAX_EVENT_TIME_CTE = f"""{DELIVERIES_CTE},
fronted AS (
    SELECT *, max(event_time) OVER (
        ORDER BY epoch_us(date_trunc('second', arrived_at))
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM deliveries WHERE event_time IS NOT NULL QUALIFY device_id IS NOT NULL
)"""

LATE_DELIVERIES = f"""
WITH {_MAX_EVENT_TIME_CTE},
judged AS (
    SELECT *, front - INTERVAL 2 MINUTE AS mark, coalesce(event_time <= mark, false) AS late
    FROM fronted
)
SELECT device_id, site, event_time, arrived_at, mark,
       bool_and(late) OVER (PARTITION BY device_id, event_time) AS lost
FROM judged QUALIFY late
"""

LATENESS_ALLOWANCE_SWEEP = f"""
WITH {_MAX_EVENT_TIME_CTE},
allowances AS (SELECT unnest([10, 30, 60, 120, 300, 600, 1800]) AS allowance_s),
per_reading AS (
    SELECT allowance_s, count(*) AS n,
           count(*) FILTER (event_time <= front - to_seconds(allowance_s)) AS late
    FROM (SELECT *, unnest((SELECT list(allowance_s) FROM allowances)) AS allowance_s FROM fronted)
    GROUP BY allowance_s, device_id, event_time
)
SELECT allowance_s, coalesce(sum(late), 0)::BIGINT AS n_late, count(*) FILTER (late = n) AS n_lost,
       n_lost / nullif(count(n), 0) AS lost_share
FROM allowances LEFT JOIN per_reading USING (allowance_s) GROUP BY allowance_s
"""

REDELIVERY_REPORT = f"""
WITH {DELIVERIES_CTE}
SELECT device_id, event_time, count(*) AS n_deliveries,
       count(DISTINCT (site, sensor_type, reading_value, unit, status)) AS n_versions,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       min(reading_value) AS min_value, max(reading_value) AS max_value
FROM deliveries WHERE device_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

SENT_VS_LANDED = f"""
WITH {DELIVERIES_CTE}
SELECT run_id, r.site, sent, count(arrived_at) AS n_deliveries,
       count(DISTINCT (device_id, event_time))
           FILTER (device_id IS NOT NULL AND event_time IS NOT NULL) AS n_readings,
       sent - n_readings AS n_missing,
       CASE WHEN ended_at > started_at
            THEN n_readings * 1e6 / (epoch_us(ended_at) - epoch_us(started_at)) END
           AS readings_per_second
FROM producer_runs r LEFT JOIN deliveries USING (run_id)
GROUP BY run_id, r.site, sent, started_at, ended_at
"""

THROUGHPUT_HISTORY = f"""
WITH {READINGS_CTE},
ticks AS (
    SELECT site, {PERIOD_START} + to_minutes(unnest(range(1, 121))) AS as_of
    FROM (SELECT DISTINCT site FROM readings)
)
SELECT t.site, as_of, count(*) FILTER (arrived_at >= as_of - INTERVAL 1 MINUTE) AS rows_1m,
       count(*) FILTER (arrived_at >= as_of - INTERVAL 5 MINUTE) AS rows_5m,
       count(*) FILTER (arrived_at >= as_of - INTERVAL 60 MINUTE) AS rows_60m,
       (rows_1m + 3) // 6 / 10 AS events_per_second_1m
FROM ticks t LEFT JOIN readings r ON r.site = t.site AND arrived_at < as_of GROUP BY t.site, as_of
"""

LATENCY_TARGET_BY_SITE = f"""
WITH {READINGS_CTE}
SELECT site, start AS window_start, len(lags) AS n_readings,
       lags[(n_readings * 50 + 99) // 100] AS p50_lag_ms,
       lags[(n_readings * 95 + 99) // 100] AS p95_lag_ms, lags[-1] AS max_lag_ms,
       p95_lag_ms < 5000 AS target_met
FROM (
    SELECT site, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS start,
           list_sort(list(ingest_lag_ms)) AS lags
    FROM readings GROUP BY ALL)
"""

LATENCY_BY_FLUSH_INTERVAL = f"""
WITH {READINGS_CTE}
SELECT flush_interval_s, count(DISTINCT run_id) AS n_runs, count(*) AS n_readings,
       list_sort(list(ingest_lag_ms))[(count(*) + 1) // 2] AS median_lag_ms,
       avg((ingest_lag_ms <= (flush_interval_s + 1) * 1000)::INT) AS on_time_share
FROM readings JOIN producer_runs USING (run_id) GROUP BY flush_interval_s
"""
