"""DuckDB SQL equivalents of the jobs in :mod:`gaugeline.plans.trends`."""

from gaugeline.plans.inputs_sql import READINGS_CTE, VALUE_AGGREGATES

WINDOW_ROLLUP = f"WITH {READINGS_CTE} SELECT * FROM minutes"

DEVICE_WINDOW_ROLLUP = f"""
WITH {READINGS_CTE}
SELECT start AS window_start, start + INTERVAL 5 MINUTE AS window_end, device_id, {VALUE_AGGREGATES}
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS start FROM readings) GROUP BY ALL
"""

HOURLY_ROLLUP = f"""
WITH {READINGS_CTE}
SELECT start AS window_start, start + INTERVAL 1 HOUR AS window_end, site, sensor_type,
       {VALUE_AGGREGATES}, count(DISTINCT minute) AS n_minutes,
       first(minute ORDER BY reading_value DESC, minute) AS peak_minute
FROM (SELECT *, date_trunc('hour', event_time) AS start, window_start AS minute FROM readings)
GROUP BY ALL
"""

FLEET_TREND_BY_SENSOR = f"""
WITH {READINGS_CTE},
points AS (
    SELECT window_start, sensor_type, count(DISTINCT site) AS n_sites, count(*) AS n_readings,
           avg(reading_value) AS avg_value
    FROM finite GROUP BY ALL
)
SELECT *,
       (SELECT sum(q.avg_value * q.n_readings) / sum(q.n_readings) FROM points q
        WHERE q.sensor_type = p.sensor_type
          AND q.window_start BETWEEN p.window_start - INTERVAL 4 MINUTE AND p.window_start)
           AS moving_avg,
       (SELECT q.avg_value FROM points q
        WHERE q.sensor_type = p.sensor_type AND q.window_start = p.window_start - INTERVAL 1 MINUTE)
           AS previous_avg
FROM points p
"""

SENSOR_CORRELATION = f"""
WITH {READINGS_CTE},
means AS (
    SELECT site, sensor_type, window_start, avg(reading_value) AS mean FROM finite GROUP BY ALL
)
SELECT site, a.sensor_type AS type_a, b.sensor_type AS type_b, count(*) AS n_minutes,
       CASE WHEN least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 1e-9
            THEN corr(a.mean, b.mean) END AS correlation
FROM means a JOIN means b USING (site, window_start)
WHERE a.sensor_type < b.sensor_type GROUP BY ALL HAVING count(*) >= 10
"""
