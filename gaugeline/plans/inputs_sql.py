"""DuckDB SQL fragments for job inputs, shared by the other ``*_sql`` modules."""

AS_OF = "TIMESTAMP '2025-03-05 01:00:10'"
CUTOFF = "TIMESTAMP '2025-03-05 00:00:00'"
PERIOD_START = "TIMESTAMP '2025-03-04 23:00:00'"

RAW_FIELDS = "device_id, site, sensor_type, reading_value, unit, status, event_time"
CLEAN_COLUMNS = f"{RAW_FIELDS}, ingestion_time, ingest_lag_ms"
ANOMALY_COLUMNS = (
    "event_time, ingestion_time, ingest_lag_ms, device_id, site, sensor_type, "
    "reading_value, unit, status"
)
TIEBREAK_ORDER = (
    "site, sensor_type, reading_value, unit NULLS FIRST, status NULLS FIRST"
)
KNOWN_TYPES = "('temperature', 'humidity', 'vibration', 'pressure')"

VALUE_AGGREGATES = """
    avg(reading_value) AS avg_value, min(reading_value) AS min_value,
    max(reading_value) AS max_value, count(*) AS n_readings,
    count(*) FILTER (status = 'ALERT') AS n_alerts, avg(ingest_lag_ms) AS avg_ingest_lag_ms"""

DELIVERIES_CTE = """
deliveries AS (
    SELECT * REPLACE (
        CASE WHEN event_time >= 0 AND event_time < 4e9
             THEN make_timestamp(trunc(event_time * 1e6)::BIGINT) END AS event_time,
        make_timestamp(epoch_us(arrived_at)) AS arrived_at)
    FROM raw_readings
)"""


def is_anomaly_sql(
    temperature: int = 90, humidity: int = 85, vibration: int = 8, pressure: int = 110
):
    """Build the SQL anomaly predicate for the given upper limits."""
    return f"""coalesce(status = 'ALERT' OR reading_value > CASE sensor_type
        WHEN 'temperature' THEN {temperature} WHEN 'humidity' THEN {humidity}
        WHEN 'vibration' THEN {vibration} WHEN 'pressure' THEN {pressure} END, false)"""


def layers(
    source: str, prefix: str = "", ties: str = f"{TIEBREAK_ORDER}, run_id NULLS FIRST"
) -> str:
    """Build the CTEs for all layers derived from the deliveries in ``source``."""
    return f"""
{prefix}readings AS (
    SELECT *, arrived_at AS ingestion_time,
           (epoch_us(arrived_at) - epoch_us(event_time)) / 1000 AS ingest_lag_ms,
           date_trunc('minute', event_time) AS window_start, {is_anomaly_sql()} AS anomalous
    FROM {source}
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY arrived_at, {ties}) = 1
),
{prefix}finite AS (SELECT * FROM {prefix}readings WHERE isfinite(reading_value)),
{prefix}anomalies AS (SELECT * FROM {prefix}readings WHERE anomalous),
{prefix}minutes AS (
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, site, sensor_type,
           {VALUE_AGGREGATES}
    FROM {prefix}readings GROUP BY ALL
),
{prefix}closed_minutes AS (
    SELECT * FROM {prefix}minutes
    WHERE window_end <= (SELECT max(event_time) FROM {prefix}readings) - INTERVAL 2 MINUTE
)"""


READINGS_CTE = f"{DELIVERIES_CTE}, {layers('deliveries')}"


def build_loads_cte(num_loads: int) -> str:
    """Build the ``loaded`` CTE: deliveries in equal-duration loads, with ``late`` rows flagged."""
    return f"""{DELIVERIES_CTE},
numbered AS (
    SELECT *, (1 + least(greatest(
        (epoch_us(arrived_at) - epoch_us({PERIOD_START})) // {7_200_000_000 // num_loads}, 0
    ), {num_loads - 1}))::INT AS load_no FROM deliveries
),
loads AS (
    SELECT n::INT AS load_no, (
        SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 2 MINUTE
        FROM numbered WHERE load_no < n) AS mark
    FROM generate_series(1, {num_loads}) t(n)
),
loaded AS (
    SELECT numbered.*, coalesce(event_time <= mark, false) AS late
    FROM numbered JOIN loads USING (load_no)
)"""
