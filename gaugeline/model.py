"""The reading schema and the defaults shared by all layers."""

from datetime import timedelta
from types import MappingProxyType

from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType


def _field(
    name: str, data_type: DataType, comment: str, optional: bool = False
) -> StructField:
    return StructField(name, data_type, optional, {"comment": comment})


RAW_SCHEMA = StructType(
    [
        _field("device_id", StringType(), "One sensor at one site"),
        _field("site", StringType(), "Where the sensor is installed"),
        _field("sensor_type", StringType(), "The quantity measured"),
        _field("reading_value", DoubleType(), "The measurement"),
        _field("unit", StringType(), "Unit of the measurement", optional=True),
        _field("status", StringType(), "Label given by the producer", optional=True),
        _field("event_time", DoubleType(), "Device clock in fractional epoch seconds"),
    ]
)
RAW_FIELDS = tuple(RAW_SCHEMA.names)
REQUIRED_FIELDS = tuple(field.name for field in RAW_SCHEMA if not field.nullable)

ANOMALY_COLUMNS = (
    "event_time",
    "ingestion_time",
    "ingest_lag_ms",
    "device_id",
    "site",
    "sensor_type",
    "reading_value",
    "unit",
    "status",
)

# Unique key of a reading. Time comes first because it is nearly unique, so sorting by this key
# rarely has to compare device ids.
READING_KEY = ("event_time", "device_id")

# Partition column for large tables: the UTC date of the event time or window start.
EVENT_DATE = "event_date"

# Hard upper limit of each known sensor type, in C, %, mm/s and kPa.
UPPER_LIMITS = MappingProxyType(
    {"temperature": 90.0, "humidity": 85.0, "vibration": 8.0, "pressure": 110.0}
)

# Other units that some devices send, as (factor, offset): sent = standard * factor + offset.
UNIT_CONVERSIONS = MappingProxyType(
    {("temperature", "F"): (1.8, 32), ("pressure", "hPa"): (10, 0)}
)

# Status labels set by producers.
OK, WARN, ALERT = STATUSES = ("OK", "WARN", "ALERT")

# Outlier threshold, in standard deviations.
WARN_SIGMAS = 2.5

# Valid device timestamps are in [0, MAX_EPOCH_SECONDS). This rules out times sent in milliseconds.
MAX_EPOCH_SECONDS = 4e9

# Watermark delay: how far behind the latest event time a stream still accepts a reading.
LATENESS = timedelta(minutes=2)

# Period of the slow drift that the sensors show around their baseline.
DRIFT_CYCLE = timedelta(minutes=5)

# Target for the p95 ingestion lag.
LAG_TARGET = timedelta(seconds=5)
