"""DuckDB SQL equivalents of jobs in :mod:`gaugeline.plans.series`."""

from gaugeline.plans.inputs_sql import READINGS_CTE

_DEVICE_WINDOW = "(PARTITION BY device_id ORDER BY event_time)"

STUCK_SENSORS = f"""
WITH {READINGS_CTE},
numbered AS (
    SELECT *, row_number() OVER {_DEVICE_WINDOW}
              - row_number() OVER (PARTITION BY device_id, reading_value ORDER BY event_time) AS run
    FROM finite
)
SELECT device_id, min(event_time) AS stuck_from, max(event_time) AS stuck_until, reading_value,
       count(*) AS n_readings
FROM numbered GROUP BY device_id, reading_value, run HAVING count(*) >= 10
"""

UNIT_SWITCHES = f"""
WITH {READINGS_CTE},
flagged AS (
    SELECT device_id, event_time,
           CASE WHEN (sensor_type, unit) IN (('temperature', 'F'), ('pressure', 'hPa'))
                THEN unit END AS foreign_unit,
           CASE foreign_unit WHEN 'F' THEN reading_value > 90 AND reading_value <= 194
                             WHEN 'hPa' THEN reading_value > 110 AND reading_value <= 1100
           END AS false_breach
    FROM readings WHERE unit <> ''
),
numbered AS (
    SELECT *, row_number() OVER {_DEVICE_WINDOW}
              - row_number() OVER (PARTITION BY device_id, foreign_unit ORDER BY event_time) AS run
    FROM flagged
)
SELECT device_id, min(event_time) AS switched_from, max(event_time) AS switched_until,
       foreign_unit AS unit, count(*) AS n_readings,
       count(*) FILTER (false_breach) AS n_false_breaches
FROM numbered WHERE foreign_unit IS NOT NULL GROUP BY device_id, foreign_unit, run
"""

ROLLING_OUTLIERS = f"""
WITH {READINGS_CTE},
histories AS (
    SELECT device_id, event_time, reading_value,
           list(reading_value) OVER (PARTITION BY device_id ORDER BY event_time
                                     ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS history
    FROM finite
)
SELECT device_id, event_time, reading_value, list_avg(history) AS history_mean,
       list_stddev_samp(history) AS history_sigma,
       (reading_value - history_mean) / history_sigma AS score
FROM histories
WHERE len(history) = 30 AND list_min(history) < list_max(history) AND abs(score) > 2.5
"""

RESAMPLE_TO_MINUTES = f"""
WITH {READINGS_CTE},
spans AS (
    SELECT device_id, window_start, event_time AS t0, reading_value AS v0,
           lead(event_time) OVER {_DEVICE_WINDOW} AS t1, lead(reading_value) OVER {_DEVICE_WINDOW} AS v1
    FROM finite
),
points AS (
    SELECT *, unnest(range(window_start + INTERVAL 1 MINUTE, t1, INTERVAL 1 MINUTE)) AS grid_time
    FROM spans WHERE t1 <= t0 + INTERVAL 5 MINUTE
)
SELECT device_id, event_time AS grid_time, reading_value AS value, false AS interpolated
FROM finite WHERE event_time = window_start
UNION ALL
SELECT device_id, grid_time, v0 + (v1 - v0) * epoch(grid_time - t0) / epoch(t1 - t0), true
FROM points
"""

TIME_ABOVE_LIMIT = f"""
WITH {READINGS_CTE},
holds AS (
    SELECT device_id, event_time::DATE AS event_date, reading_value > upper_limit AS above,
           least(coalesce(epoch(lead(event_time) OVER {_DEVICE_WINDOW} - event_time), 0), 120) AS hold
    FROM readings LEFT JOIN sensor_profiles USING (sensor_type)
)
SELECT device_id, event_date, sum(hold) AS seconds_observed,
       coalesce(sum(hold) FILTER (above), 0) AS seconds_above,
       seconds_above / nullif(seconds_observed, 0) AS above_share
FROM holds GROUP BY device_id, event_date
"""

LEVEL_SHIFT_ALARMS = f"""
WITH RECURSIVE {READINGS_CTE},
windows AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, sensor_type ORDER BY start) AS position
    FROM (
        SELECT device_id, sensor_type, time_bucket(INTERVAL 5 MINUTE, event_time) AS start,
               (avg(reading_value) - max(baseline)) / max(amplitude) AS z
        FROM finite JOIN sensor_profiles USING (sensor_type)
        WHERE amplitude > 0 AND reading_value <= upper_limit GROUP BY ALL)
),
sums(device_id, sensor_type, position, start, up, down) AS (
    SELECT device_id, sensor_type, 0::BIGINT, start, 0::DOUBLE, 0::DOUBLE
    FROM windows WHERE position = 1
    UNION ALL
    SELECT w.device_id, w.sensor_type, w.position, w.start,
           greatest(0, if(greatest(up, down) > 2, 0, up) + z - 0.5),
           greatest(0, if(greatest(up, down) > 2, 0, down) - z - 0.5)
    FROM sums s JOIN windows w
      ON w.device_id = s.device_id AND w.sensor_type = s.sensor_type AND w.position = s.position + 1
)
SELECT device_id, sensor_type, start AS window_start, if(up > 2, 'up', 'down') AS direction,
       greatest(up, down) AS evidence
FROM sums WHERE evidence > 2
"""
