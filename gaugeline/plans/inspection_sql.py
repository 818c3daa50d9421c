"""DuckDB SQL equivalents of the jobs in :mod:`gaugeline.plans.inspection`."""

from gaugeline.plans.inputs_sql import (
    AS_OF,
    CLEAN_COLUMNS,
    DELIVERIES_CTE,
    READINGS_CTE,
)
from gaugeline.plans.reports_sql import FRESHNESS_OVERVIEW

NORMALIZE_TYPES = f"WITH {DELIVERIES_CTE} SELECT * FROM deliveries"

DROP_INVALID = (
    f"{NORMALIZE_TYPES} WHERE device_id IS NOT NULL AND event_time IS NOT NULL"
)

INGEST_LAG = f"""
SELECT device_id, event_time, arrived_at AS ingestion_time,
       (epoch_us(arrived_at) - epoch_us(event_time)) / 1000 AS ingest_lag_ms
FROM ({DROP_INVALID})
"""

EXCEEDS_LIMIT = f"""
WITH {READINGS_CTE}
SELECT {CLEAN_COLUMNS} FROM readings
JOIN (VALUES ('temperature', 90), ('humidity', 85), ('vibration', 8), ('pressure', 110))
    AS limits(sensor_type, upper_limit) USING (sensor_type)
WHERE reading_value > upper_limit
"""

TRAILING = f"""
WITH {READINGS_CTE}
SELECT {CLEAN_COLUMNS} FROM readings WHERE event_time >= {AS_OF} - INTERVAL 10 MINUTE
"""

LATEST = f"""
WITH {READINGS_CTE} SELECT {CLEAN_COLUMNS} FROM readings ORDER BY event_time DESC, device_id LIMIT 100
"""

ROW_COUNT = "SELECT count(*) AS rows_total FROM raw_readings"

COUNT_BY = """
SELECT site, count(*) AS n_deliveries FROM raw_readings
GROUP BY ALL ORDER BY n_deliveries DESC, site
"""

STALENESS = (
    f"SELECT last_ingested_at, seconds_since_last_row FROM ({FRESHNESS_OVERVIEW})"
)

LATENCY_PERCENTILES = (
    f"SELECT e2e_latency_p50_s, e2e_latency_p95_s FROM ({FRESHNESS_OVERVIEW})"
)

HORIZON_COUNTS = f"""
WITH {READINGS_CTE}
SELECT count(*) FILTER (ingestion_time >= {AS_OF} - INTERVAL 10 MINUTE) AS rows_10m,
       count(*) FILTER (ingestion_time >= {AS_OF} - INTERVAL 30 MINUTE) AS rows_30m,
       count(*) FILTER (ingestion_time >= {AS_OF} - INTERVAL 120 MINUTE) AS rows_120m,
       (rows_10m + 30) // 60 / 10 AS events_per_second_10m
FROM readings
"""
