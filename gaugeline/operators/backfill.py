"""Merge stored readings with backfill uploaded from device logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, nvl2, struct, when

from gaugeline.model import READING_KEY
from gaugeline.operators.cleaning import first_per_key, with_ingest_lag, normalize_types
from gaugeline.operators.quality import drop_invalid

# Values of a merged reading's ``origin`` column.
KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"


def latest_uploads(backfill: DataFrame) -> DataFrame:
    """Return the latest valid upload per device and event time. Later uploads are corrections."""
    valid = drop_invalid(normalize_types(backfill))
    return with_ingest_lag(first_per_key(valid, READING_KEY, [desc("ingestion_time")]))


def upsert_uploads(stored: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert ``uploads`` into ``stored`` on the reading key.

    ``stored`` has the columns of ``uploads`` plus ``origin``. A reading inserted by an earlier
    upload stays ``inserted``, which makes the upsert idempotent.
    """
    join_keys = list(READING_KEY)
    value_columns = [name for name in uploads.columns if name not in join_keys]
    upload = col("upload")
    joined = stored.join(
        uploads.select(*join_keys, struct(*value_columns).alias("upload")),
        join_keys,
        "full",
    )
    updates = {name: upload[name] for name in value_columns}
    updates["origin"] = when(col("origin") != INSERTED, REPLACED).otherwise(INSERTED)
    merged = {name: nvl2(upload, value, col(name)) for name, value in updates.items()}
    return joined.withColumns(merged).select(*stored.columns)
