"""DuckDB SQL equivalents of the jobs in :mod:`gaugeline.plans.fleet`."""

from gaugeline.plans.inputs_sql import AS_OF, DELIVERIES_CTE, PERIOD_START, READINGS_CTE

DEVICE_STALENESS = f"""
WITH {READINGS_CTE},
last_heard AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY arrived_at DESC, event_time DESC) = 1
)
SELECT device_id, f.site AS listed_site, r.site AS reported_site, arrived_at AS last_ingested_at,
       date_diff('second', arrived_at, {AS_OF}) AS seconds_since_last_row,
       CASE WHEN arrived_at IS NULL THEN 'never_seen' WHEN f.site IS NULL THEN 'unlisted'
            WHEN arrived_at < {AS_OF} - INTERVAL 5 MINUTE THEN 'silent'
            WHEN f.site <> r.site THEN 'moved' ELSE 'live' END AS state
FROM fleet_devices f FULL JOIN last_heard r USING (device_id)
"""

DEVICE_COMPLETENESS = f"""
WITH {READINGS_CTE},
period AS (
    SELECT device_id, epoch_us(event_time) - epoch_us({PERIOD_START}) AS elapsed FROM readings
    WHERE event_time >= {PERIOD_START} AND event_time < {PERIOD_START} + INTERVAL 2 HOUR
)
SELECT device_id, site, ceil(7200 / interval_s)::BIGINT AS n_expected,
       count(DISTINCT elapsed // (interval_s::BIGINT * 1000000)) AS n_filled,
       n_filled / n_expected AS completeness
FROM fleet_devices LEFT JOIN period USING (device_id)
WHERE interval_s > 0 GROUP BY device_id, site, interval_s
"""

READING_GAPS = f"""
WITH {READINGS_CTE}
SELECT device_id, event_time AS gap_start,
       lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_end, r.site,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM readings r LEFT JOIN fleet_devices USING (device_id)
QUALIFY gap_seconds > 3 * if(interval_s > 0, interval_s::BIGINT, 60)
"""

GAPS_LEFT_BY_BACKFILL = f"""
WITH {READINGS_CTE},
times AS (
    SELECT unnest([false, true]) AS completed, device_id, epoch_us(event_time) AS us FROM readings
    UNION SELECT true, device_id, epoch_us(event_time) FROM backfill_readings
),
gaps AS (
    SELECT completed, device_id,
           (lead(us) OVER (PARTITION BY completed, device_id ORDER BY us) - us) / 1e6 AS length
    FROM times LEFT JOIN fleet_devices USING (device_id)
    QUALIFY length > 3 * if(interval_s > 0, interval_s::BIGINT, 60)
)
SELECT device_id, count(*) FILTER (NOT completed) AS n_gaps_before,
       sum(if(completed, 0, length)) AS gap_seconds_before,
       count(*) FILTER (completed) AS n_gaps_after,
       sum(if(completed, length, 0)) AS gap_seconds_after
FROM gaps GROUP BY ALL
"""

MISSPELT_DEVICES = f"""
WITH {DELIVERIES_CTE},
unlisted AS (
    SELECT device_id, count(*) AS n_deliveries, max(arrived_at) AS last_arrived_at
    FROM deliveries ANTI JOIN fleet_devices USING (device_id) GROUP BY ALL
)
SELECT u.device_id, min(f.device_id) AS listed_id, n_deliveries, last_arrived_at
FROM unlisted u
JOIN fleet_devices f ON lower(trim(u.device_id, ' ')) = lower(trim(f.device_id, ' '))
GROUP BY ALL
"""

CLOCK_SKEW_BY_DEVICE = f"""
WITH {READINGS_CTE},
devices AS (
    SELECT device_id, count(*) AS n_readings,
           list_sort(list(ingest_lag_ms))[(count(*) + 1) // 2] AS median_lag_ms
    FROM readings GROUP BY device_id
),
offsets AS (
    SELECT *, (SELECT list_sort(list(median_lag_ms))[(count(*) + 1) // 2] FROM devices)
              - median_lag_ms AS offset_ms
    FROM devices
)
SELECT *, CASE WHEN offset_ms > 5000 THEN 'ahead' WHEN offset_ms < -5000 THEN 'behind'
               ELSE 'ok' END AS verdict
FROM offsets
"""

# Uses exact counts, since the sketch is also exact for up to 16,384 devices per sensor type.
ACTIVE_DEVICES_APPROX = f"""
WITH {DELIVERIES_CTE},
heard AS (
    SELECT date_trunc('minute', arrived_at) AS minute, sensor_type, device_id, count(*) AS n
    FROM deliveries WHERE device_id IS NOT NULL GROUP BY ALL
)
SELECT arrival_minute, sensor_type, sum(n)::BIGINT AS n_deliveries,
       count(DISTINCT device_id) AS active_devices
FROM (SELECT DISTINCT minute AS arrival_minute, sensor_type FROM heard)
JOIN heard USING (sensor_type)
WHERE minute BETWEEN arrival_minute - INTERVAL 14 MINUTE AND arrival_minute GROUP BY ALL
"""

CHATTY_DEVICES = """
SELECT device_id, count(*) AS estimated_deliveries,
       (sum(count(*)) OVER ())::BIGINT AS total_deliveries
FROM raw_readings WHERE device_id IS NOT NULL GROUP BY device_id
QUALIFY estimated_deliveries * 100 >= total_deliveries
"""
