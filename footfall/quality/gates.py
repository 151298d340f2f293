"""Gate event diagnostics: missing and duplicate scans, late-arriving events, outages and traffic spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrays import lower_median
from footfall.functions.clock import daily_run_time, exact_seconds, whole_seconds
from footfall.functions.measures import occupancy_delta, indicator
from footfall.models.scoping import EVENT_ORDER
from footfall.models.traffic import VENUE_DAY_KEY, daily_checkins
from footfall.models.visits import with_next_gate_event
from footfall.operators.ordered import OrderedGroups
from footfall.operators.ranking import exact_percentiles
from footfall.operators.series import date_ordered_window
from footfall.runtime.scratch import materialize, materialize_if_large


def find_unbalanced_days(register: DataFrame) -> DataFrame:
    """Return venue days where enter and leave counts differ or the running occupancy goes negative."""
    events = register.filter(
        "venue_id IS NOT NULL AND event_timestamp_utc IS NOT NULL"
    ).withColumns({"local_date": F.col("event_date_local"), "delta": occupancy_delta()})
    indicators = {
        "enters": indicator("delta = 1"),
        "leaves": indicator("delta = -1"),
        "auto_leaves": indicator("delta = -1 AND event_type = 'auto'"),
        "other_events": indicator("delta = 0"),
    }
    daily_summary = OrderedGroups.of(events, VENUE_DAY_KEY, EVENT_ORDER).summarize(
        F.col("delta"), **indicators
    )
    return daily_summary.filter("net != 0 OR lowest < 0").selectExpr(
        *VENUE_DAY_KEY,
        *indicators,
        "net AS closing_balance",
        "lowest AS lowest_balance",
    )


def find_double_scans(register: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Return enters and leaves that duplicate the member's previous event at the venue within `max_gap_seconds`."""
    gap_seconds = exact_seconds("event_timestamp_utc", "next.event_timestamp_utc")
    return (
        with_next_gate_event(register)
        .filter(
            (F.col("next.event_name") == F.col("event_name"))
            & (gap_seconds <= max_gap_seconds)
        )
        .select(
            F.col("next._id").alias("_id"),
            F.col("_id").alias("previous_id"),
            "user_id",
            "venue_id",
            "event_name",
            (gap_seconds * 1_000_000).cast("long").alias("gap_micros"),
        )
    )


def summarize_arrival_lag(register: DataFrame) -> DataFrame:
    """Summarize arrival lag in seconds and count events that missed their daily run, per local date and event type."""
    group_keys = ["local_date", "event_type"]
    created_at = F.col("created_at_utc")
    histogram = materialize(
        register.filter(
            "created_at_utc IS NOT NULL AND event_timestamp_utc IS NOT NULL"
        )
        .withColumnRenamed("event_date_local", "local_date")
        .groupBy(
            *group_keys, whole_seconds("event_timestamp_utc", created_at).alias("lag")
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(created_at < F.col("event_timestamp_utc")).alias(
                "recorded_early"
            ),
            F.count_if(created_at >= daily_run_time("local_date")).alias("missed_run"),
        )
    )
    percentiles = {"median_lag": 50, "p95_lag": 95, "max_lag": 100}
    lag_stats = exact_percentiles(histogram, group_keys, "lag", "events", percentiles)
    return lag_stats.select(
        *group_keys, "events", *percentiles, "recorded_early", "missed_run"
    )


def find_anomalous_days(
    register: DataFrame,
    policies: DataFrame,
    lookback_weeks: int = 8,
    min_weeks: int = 4,
    threshold: float = 4.0,
) -> DataFrame:
    """Return venue days whose check-in count is an outlier against the same-weekday median of previous weeks.

    A venue is expected to be open on every day with a policy, so a gate outage appears as 0 check-ins.
    Deviations are scaled by the median absolute deviation (MAD), floored at the Poisson standard
    deviation of the baseline and at 1. The latest day with check-ins is incomplete and is excluded.
    """
    daily_counts = materialize_if_large(daily_checkins(register))
    open_days = (
        policies.selectExpr("policy_date_utc AS local_date", "venue_id")
        .dropna()
        .distinct()
    )
    complete_days = open_days.filter(
        F.col("local_date") < daily_counts.agg(F.max("local_date")).scalar()
    )
    weekday_window = date_ordered_window(
        ["venue_id", F.weekday("local_date")], "local_date"
    ).rangeBetween(-7 * lookback_weeks, -7)
    return (
        complete_days.join(daily_counts, list(VENUE_DAY_KEY), "left")
        .fillna(0, ["checkins"])
        .withColumn("history", F.collect_list("checkins").over(weekday_window))
        .filter(F.size("history") >= min_weeks)
        .withColumn("baseline", lower_median("history"))
        .withColumn(
            "spread",
            lower_median(F.expr("TRANSFORM(history, count -> ABS(count - baseline))")),
        )
        .filter(
            f"ABS(checkins - baseline) > {threshold} * GREATEST(spread, SQRT(baseline), 1)"
        )
        .selectExpr(
            *VENUE_DAY_KEY,
            "checkins",
            "baseline",
            "spread",
            "IF(checkins > baseline, 'high', 'low') AS direction",
        )
    )
