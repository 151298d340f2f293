"""Staging transformations: add local time to events and deduplicate the daily tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.clock import to_local


def stage_register(register: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return events with UTC and local timestamps and dates. Columns in `keep` are passed through."""
    local_time = to_local("event_timestamp")
    return register.select(
        "_id",
        "user_id",
        "venue_id",
        "event_name",
        "event_triggered_by",
        "event_type",
        F.col("created_at").alias("created_at_utc"),
        F.col("event_timestamp").alias("event_timestamp_utc"),
        local_time.alias("event_timestamp_local"),
        F.col("event_timestamp").cast("date").alias("event_date_utc"),
        local_time.cast("date").alias("event_date_local"),
        *keep,
    )


def stage_policies(policies: DataFrame) -> DataFrame:
    """Drop exact duplicate policies. Conflicting rows for the same venue and date are retained."""
    return policies.withColumnRenamed("date", "policy_date_utc").distinct()


def stage_capacity(capacity: DataFrame) -> DataFrame:
    """Drop exact duplicates from either capacity table. Conflicting capacities for the same date are retained."""
    return capacity.withColumnRenamed("date", "capacity_date_utc").distinct()


# Maps each staged table to its raw source table and staging function.
STAGING = {
    schemas.STAGED_REGISTER: (schemas.REGISTER, stage_register),
    schemas.STAGED_POLICIES: (schemas.POLICIES, stage_policies),
    schemas.STAGED_VENUE_CAPACITY: (schemas.VENUE_CAPACITY, stage_capacity),
    schemas.STAGED_PARTNER_CAPACITY: (schemas.PARTNER_CAPACITY, stage_capacity),
}
