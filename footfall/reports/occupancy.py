"""Intraday occupancy reports. Every function takes events matched to policies; see `footfall.models.scoping`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import to_local
from footfall.functions.measures import excess_usage, indicator
from footfall.models.capacity import effective_capacities, with_capacity
from footfall.models.fact import distinct_visitors, peak_occupancy
from footfall.models.scoping import EVENT_ORDER, SCOPE_DAY_KEY
from footfall.operators.lookup import join_lookup_null_safe
from footfall.operators.ordered import OrderedGroups
from footfall.runtime.scratch import materialize_if_large


def compute_running_occupancy(matches: DataFrame) -> DataFrame:
    """Return each matched event with its scope's occupancy immediately after the event."""
    deltas = materialize_if_large(matches.select(*SCOPE_DAY_KEY, *EVENT_ORDER, "delta"))
    running_totals = OrderedGroups.of(
        deltas, SCOPE_DAY_KEY, EVENT_ORDER
    ).with_running_sum("running_occupancy", F.col("delta"))
    local_time = to_local("event_timestamp_utc").alias("event_timestamp_local")
    return running_totals.select(
        *SCOPE_DAY_KEY, "_id", local_time, "delta", "running_occupancy"
    )


def compute_hourly_occupancy(matches: DataFrame) -> DataFrame:
    """Compute occupancy for all 24 hours of each scope and day from a running sum of hourly aggregates."""
    hour = F.hour("event_timestamp_local").alias("hour")
    deltas = materialize_if_large(
        matches.select(*SCOPE_DAY_KEY, hour, *EVENT_ORDER, "delta")
    )
    hourly_groups = OrderedGroups.of(deltas, [*SCOPE_DAY_KEY, "hour"], EVENT_ORDER)
    hourly_stats = hourly_groups.summarize(
        F.col("delta"), enters=indicator("delta = 1"), leaves=indicator("delta = -1")
    )
    # Fill gaps: each active hour generates the empty hours after it; the day's first also generates those before it.
    day_window = Window.partitionBy(*SCOPE_DAY_KEY).orderBy("hour")
    hour_ranges = hourly_stats.withColumns(
        {
            "opening": F.sum("net").over(day_window) - F.col("net"),
            "first_hour": F.when(F.row_number().over(day_window) == 1, 0).otherwise(
                F.col("hour")
            ),
            "last_hour": F.lead("hour", default=24).over(day_window) - 1,
        }
    )
    return hour_ranges.withColumn(
        "local_hour", F.explode(F.sequence("first_hour", "last_hour"))
    ).selectExpr(
        *SCOPE_DAY_KEY,
        "local_hour",
        "IF(local_hour = hour, enters, 0) AS enters",
        "IF(local_hour = hour, leaves, 0) AS leaves",
        "opening + IF(local_hour < hour, 0, net) AS closing_occupancy",
        "opening + IF(local_hour < hour, 0, IF(local_hour = hour, GREATEST(highest, 0), net)) AS peak_occupancy",
    )


def shared_peak_by_venue(matches: DataFrame) -> DataFrame:
    """Compute each venue's contribution to its shared pool's daily peak, along with its own daily peak."""
    pool_key = ["local_date", "partner_id"]
    deltas = materialize_if_large(
        matches.select(*pool_key, "gate_venue_id", *EVENT_ORDER, "delta")
    )
    pool_peaks = OrderedGroups.of(deltas, pool_key, EVENT_ORDER).summarize(
        F.col("delta")
    )
    pool_peaks = pool_peaks.selectExpr(
        *pool_key,
        "highest AS partner_peak",
        "highest_at.event_timestamp_utc AS peak_at",
        "highest_at._id AS peak_id",
    )
    is_before_peak = "event_timestamp_utc < peak_at OR (event_timestamp_utc = peak_at AND _id < peak_id)"
    venue_stats = OrderedGroups.of(
        join_lookup_null_safe(deltas, pool_peaks, pool_key, "_id"),
        [*pool_key, "gate_venue_id", "partner_peak", "peak_at"],
        EVENT_ORDER,
    ).summarize(
        F.col("delta"),
        before_peak=F.expr(f"IF({is_before_peak}, delta, 0)"),
        at_peak=F.expr("IF(_id = peak_id, delta, 0)"),
    )
    return venue_stats.select(
        *pool_key,
        F.col("gate_venue_id").alias("venue_id"),
        "partner_peak",
        to_local("peak_at").alias("peak_at_local"),
        # If the peak event is matched twice, an enter peaks on its last row and a leave on its first.
        F.expr("before_peak + GREATEST(at_peak, -1)").alias("occupancy_at_peak"),
        F.col("highest").alias("venue_peak"),
    )


def compare_access_rules(matches: DataFrame, capacities: DataFrame) -> DataFrame:
    """Compute usage and excess per scope and day under both revolving and non-revolving access."""
    daily_usage = (
        peak_occupancy(matches)
        .unionByName(distinct_visitors(matches))
        .groupBy(*SCOPE_DAY_KEY)
        .agg(
            F.max("peak_usage").alias("peak_usage"),
            F.max("unique_checkins").alias("unique_checkins"),
        )
    )
    return with_capacity(daily_usage, effective_capacities(capacities)).select(
        *SCOPE_DAY_KEY,
        "peak_usage",
        "unique_checkins",
        "capacity",
        excess_usage(F.col("peak_usage"), F.col("capacity")).alias(
            "excess_if_revolving"
        ),
        excess_usage(F.col("unique_checkins"), F.col("capacity")).alias(
            "excess_if_nonrevolving"
        ),
    )
