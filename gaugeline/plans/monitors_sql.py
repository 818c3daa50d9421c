"""DuckDB SQL equivalents of jobs in :mod:`gaugeline.plans.monitors`."""

from gaugeline.plans.inputs_sql import (
    AS_OF,
    CLEAN_COLUMNS,
    DELIVERIES_CTE,
    KNOWN_TYPES,
    READINGS_CTE,
)

_DEVICE_WINDOW = "(PARTITION BY device_id ORDER BY event_time)"

QUALITY_METRICS_STREAM = f"""
WITH {DELIVERIES_CTE}
SELECT site, date_trunc('minute', arrived_at) AS arrival_minute, count(*) AS n_deliveries,
       count(*) FILTER (device_id IS NULL) AS n_no_device,
       count(*) FILTER (event_time IS NULL) AS n_no_time,
       count(*) FILTER (sensor_type NOT IN {KNOWN_TYPES}) AS n_unknown_type,
       count(*) FILTER (device_id IS NULL OR event_time IS NULL) AS n_dropped
FROM deliveries GROUP BY ALL
"""

DEVICE_STATE_STREAM = f"""
WITH {READINGS_CTE}
SELECT {CLEAN_COLUMNS} FROM readings
QUALIFY event_time = max(event_time) OVER (PARTITION BY device_id)
"""

SITE_SILENCE_STREAM = f"""
WITH {DELIVERIES_CTE}
SELECT site, arrived_at AS silent_from,
       lead(arrived_at) OVER (PARTITION BY site ORDER BY arrived_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, {AS_OF})) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT site, arrived_at FROM deliveries WHERE arrived_at <= {AS_OF})
QUALIFY silent_seconds > 60
"""

SLIDING_ANOMALY_RATE_STREAM = f"""
WITH {READINGS_CTE}
SELECT start AS window_start, start + INTERVAL 5 MINUTE AS window_end, site, count(*) AS n_readings,
       count(*) FILTER (anomalous) AS n_anomalies, n_anomalies / n_readings AS anomaly_share
FROM (SELECT site, anomalous, window_start - to_minutes(unnest(range(5))) AS start FROM readings)
WHERE start + INTERVAL 7 MINUTE <= (SELECT max(event_time) FROM readings) GROUP BY start, site
"""

ALARM_TRANSITIONS_STREAM = f"""
WITH {READINGS_CTE},
triples AS (
    SELECT * FROM readings
    WHERE event_time + INTERVAL 2 MINUTE
          <= (SELECT date_trunc('millisecond', max(event_time)) FROM readings)
    QUALIFY anomalous = lag(anomalous, 1) OVER {_DEVICE_WINDOW}
        AND anomalous = lag(anomalous, 2) OVER {_DEVICE_WINDOW}
)
SELECT device_id, event_time, if(anomalous, 'raised', 'cleared') AS transition, reading_value
FROM triples QUALIFY anomalous <> lag(anomalous, 1, false) OVER {_DEVICE_WINDOW}
"""

ANOMALY_EPISODES_STREAM = f"""
WITH {READINGS_CTE},
opened AS (
    SELECT *, event_time > lag(event_time) OVER {_DEVICE_WINDOW} + INTERVAL 2 MINUTE AS after_pause
    FROM anomalies
)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS n_anomalies, max(reading_value) AS peak_value
FROM (SELECT *, count(*) FILTER (after_pause) OVER {_DEVICE_WINDOW} AS episode FROM opened)
GROUP BY device_id, episode
HAVING ended_at + INTERVAL 4 MINUTE
       <= (SELECT date_trunc('millisecond', max(event_time)) FROM anomalies)
"""

COINCIDENT_ANOMALIES_STREAM = f"""
WITH {READINGS_CTE}
SELECT site, t.device_id AS temperature_device, t.event_time AS temperature_time,
       t.reading_value AS temperature_value, v.device_id AS vibration_device,
       v.event_time AS vibration_time, v.reading_value AS vibration_value
FROM anomalies t JOIN anomalies v USING (site)
WHERE t.sensor_type = 'temperature' AND v.sensor_type = 'vibration'
  AND abs(epoch_us(t.event_time) - epoch_us(v.event_time)) <= 30000000
"""
