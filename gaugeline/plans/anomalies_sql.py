"""DuckDB reference queries for :mod:`gaugeline.plans.anomalies`."""

from gaugeline.plans.inputs_sql import ANOMALY_COLUMNS, READINGS_CTE

_CLASSIFIED_CTE = f"""{READINGS_CTE},
classified AS (
    SELECT readings.*,
           CASE WHEN reading_value > upper_limit THEN 'ALERT'
                WHEN abs(reading_value - baseline) > 2.5 * noise_sigma THEN 'WARN'
                WHEN baseline IS NOT NULL THEN 'OK' END AS derived_status
    FROM readings LEFT JOIN sensor_profiles USING (sensor_type)
)"""

DETECT_ANOMALIES = f"WITH {READINGS_CTE} SELECT {ANOMALY_COLUMNS} FROM anomalies"

CLASSIFY_STATUS = f"""
WITH {_CLASSIFIED_CTE}
SELECT device_id, event_time, sensor_type, reading_value, status, derived_status FROM classified
"""

STATUS_AGREEMENT = f"""
WITH {_CLASSIFIED_CTE}
SELECT *, n_readings / sum(n_readings) OVER (PARTITION BY site) AS site_share
FROM (
    SELECT site,
           CASE WHEN status IN ('OK', 'WARN', 'ALERT') THEN status
                WHEN status IS NULL THEN 'missing' ELSE 'other' END AS reported_status,
           derived_status, count(*) AS n_readings
    FROM classified WHERE derived_status IS NOT NULL GROUP BY ALL)
"""

_SITE_LIMITS_CTE = f"""{READINGS_CTE},
limited AS (
    SELECT device_id, event_time, r.site, r.sensor_type, reading_value, status,
           coalesce(c.upper_limit, p.upper_limit) AS applied_limit, change_id,
           coalesce(reading_value > applied_limit, false) AS above,
           coalesce(reading_value > p.upper_limit, false) AS above_default
    FROM readings r
    LEFT JOIN sensor_profiles p ON p.sensor_type = r.sensor_type
    LEFT JOIN limit_changes c ON c.site = r.site AND c.sensor_type = r.sensor_type
                             AND epoch_us(valid_from) <= epoch_us(event_time)
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_time ORDER BY valid_from DESC, change_id DESC) = 1
)"""

ANOMALIES_WITH_SITE_LIMITS = f"""
WITH {_SITE_LIMITS_CTE} SELECT * EXCLUDE (above, above_default) FROM limited WHERE status = 'ALERT' OR above
"""

LIMIT_CHANGE_IMPACT = f"""
WITH {_SITE_LIMITS_CTE}
SELECT change_id, c.site, c.sensor_type, upper_limit,
       make_timestamp(epoch_us(valid_from)) AS valid_from,
       count(*) FILTER (above AND NOT above_default) AS n_added,
       count(*) FILTER (above_default AND NOT above) AS n_hidden
FROM limit_changes c LEFT JOIN limited USING (change_id) GROUP BY ALL
"""

ANOMALY_BURSTS = f"""
WITH {READINGS_CTE},
raised AS (
    SELECT site, window_start FROM readings GROUP BY ALL
    HAVING count(*) FILTER (anomalous) >= 3 AND count(*) FILTER (anomalous) * 10 >= count(*)
),
bursts AS (
    SELECT *, epoch(window_start) - 60 * row_number() OVER (PARTITION BY site ORDER BY window_start)
        AS burst
    FROM raised
)
SELECT site, min(window_start) AS burst_start, max(window_start) + INTERVAL 1 MINUTE AS burst_end,
       count(*) AS n_readings, count(*) FILTER (anomalous) AS n_anomalies,
       count(DISTINCT device_id) FILTER (anomalous) AS n_devices
FROM bursts JOIN readings USING (site, window_start) GROUP BY site, burst
"""

TOP_ANOMALOUS_DEVICES = f"""
WITH {READINGS_CTE},
devices AS (
    SELECT site, device_id, count(*) AS n_readings, count(*) FILTER (anomalous) AS n_anomalies,
           max(event_time) FILTER (anomalous) AS last_anomaly_at
    FROM readings GROUP BY ALL
)
SELECT site,
       row_number() OVER (PARTITION BY site ORDER BY n_anomalies DESC, device_id)::INT AS place,
       device_id, n_readings, n_anomalies, n_anomalies / n_readings AS anomaly_share,
       last_anomaly_at
FROM devices WHERE n_anomalies > 0 QUALIFY place <= 3
"""

ANOMALY_CONTEXT = f"""
WITH {READINGS_CTE},
marked AS (
    SELECT *, CASE WHEN NOT anomalous THEN reading_value END AS normal_value,
           CASE WHEN NOT anomalous THEN event_time END AS normal_time
    FROM finite
)
SELECT device_id, event_time, reading_value, count(normal_value) OVER lately AS n_before,
       avg(normal_value) OVER lately AS avg_before,
       lag(normal_value IGNORE NULLS) OVER series AS last_normal_value,
       lead(normal_time IGNORE NULLS) OVER series AS recovered_at
FROM marked
WINDOW series AS (PARTITION BY device_id ORDER BY event_time),
       lately AS (PARTITION BY device_id ORDER BY event_time
                  RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW)
QUALIFY anomalous
"""

INCIDENT_GROUPS = f"""
WITH RECURSIVE {READINGS_CTE},
visits AS (SELECT DISTINCT device_id, site, window_start FROM anomalies),
links AS (
    SELECT a.device_id AS here, b.device_id AS there
    FROM visits a JOIN visits b USING (site, window_start) GROUP BY ALL HAVING count(*) >= 2
),
reach(device_id, other) AS (
    SELECT device_id, device_id FROM visits
    UNION SELECT device_id, there FROM reach JOIN links ON other = here
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT device_id, min(other) AS group_id FROM reach GROUP BY ALL)
"""
