"""Sensor telemetry on Spark: ingest, clean and aggregate readings, and monitor the device fleet."""

__version__ = "0.1.0"
