"""Build small test inputs. Times are in seconds after midnight on the dataset's second day."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeline.operators.cleaning import ON_ARRIVAL, clean_readings
from gaugeline.plans.inputs import CUTOFF
from gaugeline.sources.files import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")

PROFILES = [
    ("temperature", "C", 65.0, 8.0, 0.8, 90.0),
    ("humidity", "%", 45.0, 12.0, 1.5, 85.0),
    ("vibration", "mm/s", 2.5, 1.2, 0.3, 8.0),
    ("pressure", "kPa", 101.3, 0.8, 0.2, 110.0),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds):
    return CUTOFF + timedelta(seconds=seconds)


def delivery(
    device,
    time,
    value=60.0,
    arrived=None,
    site="north",
    kind="temperature",
    unit="C",
    status="OK",
    run=1,
):
    """Build a raw reading row. ``arrived`` defaults to one second after the event time."""
    epoch_seconds = None if time is None else CUTOFF.timestamp() + time
    arrived_at = at(time + 1 if arrived is None else arrived)
    return (
        device,
        site,
        kind,
        float(value),
        unit,
        status,
        epoch_seconds,
        arrived_at,
        run,
    )


def make_arrow_table(table_name, rows):
    fields = [field.split() for field in INPUT_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_input_df(spark, rows, table_name="raw_readings"):
    """Create a DataFrame from ``rows`` with the schema of the input table ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def create_clean_df(spark, deliveries):
    return clean_readings(create_input_df(spark, deliveries), ON_ARRIVAL)


def write_data_folder(data_dir, **tables):
    """Write each input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)
