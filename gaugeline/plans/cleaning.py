"""Batch jobs that clean the full history and report on data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.operators import quality
from gaugeline.operators.cleaning import CleaningPolicy, clean_readings, deduplicate
from gaugeline.plans.inputs import AS_OF, deliveries, readings
from gaugeline.sources.files import read_input
from gaugeline.sources.tables import Namespace
from gaugeline.streaming.landing import RuleValidator


def clean_readings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full raw history in one batch, including late data that a stream would drop."""
    return readings(spark, data_dir)


def clean_typed_readings(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Clean backfill readings with typed timestamps, replacing the client's ingestion time."""
    policy = CleaningPolicy(clock=clock, first_by=("ingestion_time",))
    return clean_readings(read_input(spark, data_dir, "backfill_readings"), policy)


def audit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures per default rule, after deduplication but before filtering."""
    audit_input = deliveries(spark, data_dir).select(
        "device_id", "site", "sensor_type", "event_time", "arrived_at"
    )
    return quality.audit_rules(deduplicate(audit_input, first_by=["arrived_at"]))


def quarantine_failed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate deliveries against the stricter rule set and return those that fail any rule."""
    profiles = read_input(spark, data_dir, "sensor_profiles")
    enriched = quality.with_profile_unit(deliveries(spark, data_dir), profiles)
    validator = RuleValidator(Namespace.scratch(spark), enriched, quality.PROFILE_RULES)
    validator.load(enriched)
    validated = validator.kept.read().unionByName(validator.quarantine.read())
    return validated.filter(col("failed_rules") != "").select(
        "device_id",
        "site",
        "sensor_type",
        "event_time",
        "arrived_at",
        "failed_rules",
        "dropped",
    )
