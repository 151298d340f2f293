"""Reconciliation of source check-ins against the fact table, and restatements caused by late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import daily_run_time
from footfall.functions.measures import scope_access_distribution, usage
from footfall.models.fact import FACT_KEY, measure_usage
from footfall.models.scoping import (
    EVENT_ORDER,
    SCOPE_DAY_KEY,
    USAGE_GROUP_KEY,
    filter_checkins,
    filter_fact_matches,
    is_usable_policy,
)
from footfall.operators.lookup import join_lookup_null_safe
from footfall.runtime.scratch import materialize, materialize_if_large

_STATUS = """
    CASE
        WHEN event_date_utc IS NULL OR venue_id IS NULL THEN 'no_key'
        WHEN policy_rows = 0 THEN 'no_policy'
        WHEN usable_rows = 0 THEN 'unusable_policy'
        WHEN usable_rows = 1 THEN 'counted_once'
        ELSE 'counted_repeatedly'
    END
"""


def reconcile_checkins(register: DataFrame, policies: DataFrame) -> DataFrame:
    """Return source and fact check-in counts per UTC date and venue, with a status explaining any difference."""
    join_keys = ["event_date_utc", "venue_id"]
    checkin_counts = (
        filter_checkins(register).groupBy(*join_keys).agg(F.count("*").alias("enters"))
    )
    policy_counts = (
        policies.withColumnRenamed("policy_date_utc", "event_date_utc")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("policy_rows"),
            F.count_if(is_usable_policy()).alias("usable_rows"),
        )
    )
    return (
        checkin_counts.join(policy_counts, join_keys, "left")
        .fillna(0, ["policy_rows", "usable_rows"])
        .selectExpr(
            "*", "enters * usable_rows AS counted_checkins", f"{_STATUS} AS status"
        )
    )


def compute_restatements(matched_events: DataFrame) -> DataFrame:
    """Return original and restated measures for each fact group with events recorded after its midnight run.

    Only affected groups are aggregated, each in two versions: `first` excludes late events and `final` includes them.
    """
    is_late = (
        (F.col("created_at_utc") >= daily_run_time("local_date"))
        .eqNullSafe(True)
        .alias("is_late")
    )
    events = filter_fact_matches(matched_events).select(
        *USAGE_GROUP_KEY, *EVENT_ORDER, "user_id", "event_name", "delta", is_late
    )
    events = materialize_if_large(events)
    late_counts = materialize(
        events.filter("is_late")
        .groupBy(*USAGE_GROUP_KEY)
        .agg(F.count("*").alias("late_matches"))
    )
    versioned_events = join_lookup_null_safe(
        events, late_counts, USAGE_GROUP_KEY, "_id"
    ).withColumn(
        "version",
        F.explode(F.expr("IF(is_late, ARRAY('final'), ARRAY('first', 'final'))")),
    )
    pivot_exprs = [
        F.max(F.when(F.col("version") == version, measure)).alias(f"{version}_{name}")
        for name, measure in (("checkins", F.col("total_checkins")), ("usage", usage()))
        for version in ("first", "final")
    ]
    return (
        measure_usage(versioned_events, [*SCOPE_DAY_KEY, "late_matches", "version"])
        .withColumn("access_distribution", scope_access_distribution())
        .groupBy(*FACT_KEY, "late_matches")
        .agg(*pivot_exprs)
    )
