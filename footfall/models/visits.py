"""Build visits by pairing each enter event with the leave event that immediately follows it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import exact_seconds, whole_seconds
from footfall.models.scoping import EVENT_ORDER, filter_checkins
from footfall.operators.ordered import OrderedGroups
from footfall.schemas import EVENT_NAMES, LEAVE

MEMBER_VENUE_KEY = ("user_id", "venue_id")
MAX_STAY_SECONDS = 24 * 60 * 60


def filter_gate_events(register: DataFrame) -> DataFrame:
    """Keep enter and leave events with a non-null member, venue and timestamp."""
    gate_events = register.filter(F.col("event_name").isin(*EVENT_NAMES)).select(
        *MEMBER_VENUE_KEY, *EVENT_ORDER, "event_name"
    )
    return gate_events.filter(
        "user_id IS NOT NULL AND venue_id IS NOT NULL AND event_timestamp_utc IS NOT NULL"
    )


def with_next_gate_event(register: DataFrame) -> DataFrame:
    """Add a `next` struct to each gate event: the timestamp, ID and name of the member's next one at that venue."""
    return OrderedGroups.of(
        filter_gate_events(register), MEMBER_VENUE_KEY, [*EVENT_ORDER, "event_name"]
    ).with_next("next")


def pair_visits(register: DataFrame, with_next_seen: bool = False) -> DataFrame:
    """Return one visit per enter event.

    A visit remains open (null leave columns and duration) unless the next event is a leave within 24 hours.
    `with_next_seen` adds `next_seen_at`, the timestamp of the member's next enter or leave at the venue.
    """
    within_max_stay = (
        exact_seconds("event_timestamp_utc", "next.event_timestamp_utc")
        <= MAX_STAY_SECONDS
    )
    leave_event = F.when(
        (F.col("next.event_name") == LEAVE) & within_max_stay, F.col("next")
    )
    visits = (
        filter_checkins(with_next_gate_event(register))
        .withColumn("leave", leave_event)
        .select(
            F.col("_id").alias("enter_id"),
            *MEMBER_VENUE_KEY,
            F.col("event_timestamp_utc").alias("entered_at"),
            F.col("leave._id").alias("leave_id"),
            F.col("leave.event_timestamp_utc").alias("left_at"),
            whole_seconds("event_timestamp_utc", "leave.event_timestamp_utc").alias(
                "stay_seconds"
            ),
            F.col("next.event_timestamp_utc").alias("next_seen_at"),
        )
    )
    return visits if with_next_seen else visits.drop("next_seen_at")


def filter_closed_visits(visits: DataFrame) -> DataFrame:
    return visits.filter("left_at IS NOT NULL")
