"""Reports on when capacity was exceeded and which members caused it.

Every function expects matched events with a `capacity` column for their scope and day, as produced
by matching events to the output of `footfall.models.capacity.with_effective_capacity`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import to_local
from footfall.functions.measures import scope_access_distribution, indicator
from footfall.models.fact import FACT_KEY
from footfall.models.scoping import EVENT_ORDER, SCOPE_DAY_KEY, filter_checkins
from footfall.operators.keyed import first_per_key
from footfall.operators.ordered import OrderedGroups
from footfall.runtime.scratch import materialize_if_large

# Occupancy changes by one per event, so these conditions match every capacity crossing.
_BREACH_START = "delta = 1 AND occupancy = capacity + 1"
_BREACH_END = "delta = -1 AND occupancy = capacity"


def find_breach_episodes(matches: DataFrame) -> DataFrame:
    """Return the intervals when occupancy exceeded capacity, numbered within each scope and day."""
    breach_condition = f"(delta = 1 AND occupancy > capacity) OR ({_BREACH_END})"
    breach_events = materialize_if_large(
        _with_occupancy(matches).filter(breach_condition)
    )
    episode_events = OrderedGroups.of(
        breach_events, SCOPE_DAY_KEY, EVENT_ORDER
    ).with_running_sum("episode_no", indicator(_BREACH_START), ties_together=True)
    return episode_events.groupBy(
        *SCOPE_DAY_KEY, F.col("episode_no").cast("int").alias("episode_no"), "capacity"
    ).agg(
        to_local(F.min("event_timestamp_utc")).alias("started_at"),
        to_local(F.max(F.expr(f"IF({_BREACH_END}, event_timestamp_utc, NULL)"))).alias(
            "ended_at"
        ),
        F.max("occupancy").alias("peak_occupancy"),
    )


def visitors_beyond_capacity(matches: DataFrame) -> DataFrame:
    """Return members whose first check-in of the day occurred after capacity was reached."""
    return (
        _rank_arrivals(matches)
        .filter("arrival_no > capacity")
        .select(
            *SCOPE_DAY_KEY,
            "user_id",
            "arrival_no",
            "capacity",
            F.col("_id").alias("enter_id"),
            to_local("event_timestamp_utc").alias("entered_at_local"),
        )
    )


def first_breaches(matches: DataFrame) -> DataFrame:
    """Return the first event that exceeded capacity for each fact key with a breach."""
    event_columns = (*SCOPE_DAY_KEY, *EVENT_ORDER, "capacity")
    breach_starts = _with_occupancy(matches.filter("is_revolving")).filter(
        _BREACH_START
    )
    revolving_breaches = first_per_key(
        breach_starts, SCOPE_DAY_KEY, EVENT_ORDER
    ).selectExpr(*event_columns, "true AS is_revolving")
    nonrevolving_breaches = _rank_arrivals(matches.filter("NOT is_revolving")).filter(
        "arrival_no = capacity + 1"
    )
    return (
        revolving_breaches.union(
            nonrevolving_breaches.selectExpr(*event_columns, "false AS is_revolving")
        )
        .withColumn("access_distribution", scope_access_distribution())
        .select(
            *FACT_KEY,
            "capacity",
            F.col("_id").alias("event_id"),
            to_local("event_timestamp_utc").alias("alert_at_local"),
        )
    )


def _with_occupancy(matches: DataFrame) -> DataFrame:
    deltas = materialize_if_large(
        matches.filter("delta != 0").select(
            *SCOPE_DAY_KEY, *EVENT_ORDER, "delta", "capacity"
        )
    )
    return OrderedGroups.of(deltas, SCOPE_DAY_KEY, EVENT_ORDER).with_running_sum(
        "occupancy", F.col("delta")
    )


def _rank_arrivals(matches: DataFrame) -> DataFrame:
    checkins = (
        filter_checkins(matches)
        .filter("user_id IS NOT NULL")
        .select(*SCOPE_DAY_KEY, "user_id", *EVENT_ORDER, "capacity")
    )
    first_checkins = materialize_if_large(
        first_per_key(checkins, [*SCOPE_DAY_KEY, "user_id"], EVENT_ORDER)
    )
    return OrderedGroups.of(
        first_checkins, SCOPE_DAY_KEY, EVENT_ORDER
    ).with_running_sum("arrival_no", F.lit(1))
