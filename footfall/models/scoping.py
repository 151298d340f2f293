"""Match events to the policies that apply to them.

A *match* is an event joined to a policy row on venue and UTC date. It belongs to a *scope*: either
the partner's allocation at that venue, or the partner's shared pool (null venue). Usage is aggregated
by scope and local date, so the last four UTC hours of a policy date count towards the next local day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import UTC_OFFSET_HOURS, is_in_dates, to_local
from footfall.functions.measures import occupancy_delta, scope_venue_id
from footfall.operators.lookup import join_daily_lookup
from footfall.schemas import DISTRIBUTIONS, ENTER

SCOPE_DAY_KEY = ("local_date", "partner_id", "venue_id")
USAGE_GROUP_KEY = (*SCOPE_DAY_KEY, "is_revolving")
EVENT_ORDER = ("event_timestamp_utc", "_id")
_POLICY_KEY = ("venue_id", "event_date_utc")

# Range of real-world UTC offsets.
MIN_OFFSET_HOURS = -12
MAX_OFFSET_HOURS = 14


def filter_checkins(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_name") == ENTER)


def filter_fact_matches(matches: DataFrame) -> DataFrame:
    """Keep the matches that contribute to the fact table: all for revolving access, otherwise only check-ins."""
    return matches.filter("is_revolving OR delta = 1")


def is_usable_policy(
    revolving: bool | None = None, distribution: str | None = None
) -> Column:
    """Return a predicate for policies with a recognized access rule, optionally restricted to the given rule."""
    revolving_condition = (
        F.col("is_revolving").isNotNull()
        if revolving is None
        else F.col("is_revolving") == revolving
    )
    return revolving_condition & F.col("access_distribution").isin(
        [distribution] if distribution else list(DISTRIBUTIONS)
    )


def filter_usable_policies(
    policies: DataFrame, revolving: bool | None = None, distribution: str | None = None
) -> DataFrame:
    return policies.filter(is_usable_policy(revolving, distribution))


def filter_policies_for_days(policies: DataFrame, local_dates: set[str]) -> DataFrame:
    """Keep the policies that can apply to events on `local_dates`: those for the same or the previous UTC date."""
    same_date, previous_date = (
        is_in_dates("policy_date_utc", local_dates, day_offset)
        for day_offset in (0, -1)
    )
    return policies.filter(same_date | previous_date)


def policy_scopes(policies: DataFrame) -> DataFrame:
    """Return the distinct scopes for each venue and date, regardless of whether access is revolving."""
    valid_policies = policies.filter(F.col("access_distribution").isin(*DISTRIBUTIONS))
    return valid_policies.select(
        "policy_date_utc", "partner_id", "venue_id", "access_distribution"
    ).distinct()


def venue_partners(policies: DataFrame) -> DataFrame:
    """Return the distinct partners with any policy for each venue and date."""
    return (
        policies.select("policy_date_utc", "venue_id", "partner_id").dropna().distinct()
    )


def join_policies(events: DataFrame, policies: DataFrame) -> DataFrame:
    """Join events to policies on venue and UTC date, renaming `event_date_local` to `local_date`.

    If `policies` has a `local_date` column, the local dates must also match.
    """
    *join_keys, date_col = _POLICY_KEY
    events_df = events.withColumnRenamed("event_date_local", "local_date")
    policies_df = policies.withColumnRenamed("policy_date_utc", date_col)
    if "local_date" in policies.columns:
        day_offset = F.datediff("local_date", date_col)
        events_df = events_df.withColumn("_shift", day_offset)
        policies_df = policies_df.withColumn("_shift", day_offset).drop("local_date")
        join_keys.append("_shift")
    return join_daily_lookup(
        events_df, policies_df, join_keys, date_col, row_id="_id"
    ).drop("_shift")


def aggregate_by_policy(
    events: DataFrame, policies: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` over the matching events for each policy row and `local_date`.

    For mergeable metrics, pre-aggregating lets the join process one row per venue and day instead of every event.
    """
    totals = events.groupBy(
        *_POLICY_KEY, F.col("event_date_local").alias("local_date")
    ).agg(*aggregates)
    return totals.join(
        policies.withColumnRenamed("policy_date_utc", "event_date_utc"),
        list(_POLICY_KEY),
    )


def match_events(events: DataFrame, policies: DataFrame) -> DataFrame:
    """Return matches with their occupancy `delta`, scope venue (`venue_id`) and event venue (`gate_venue_id`)."""
    return join_policies(events, policies).withColumns(
        {
            "gate_venue_id": F.col("venue_id"),
            "venue_id": scope_venue_id(),
            "delta": occupancy_delta(),
        }
    )


def match_events_in_venue_time(
    events: DataFrame, policies: DataFrame, timezones: DataFrame
) -> DataFrame:
    """Return matches localized with each venue's UTC offset, or the default if it is missing or invalid.

    Offsets are joined to the policies to avoid an extra join on the events.
    """
    valid_timezones = timezones.filter(
        F.col("timezone_offset_hours").between(MIN_OFFSET_HOURS, MAX_OFFSET_HOURS)
    )
    offset = F.coalesce("timezone_offset_hours", F.lit(UTC_OFFSET_HOURS))
    local_time = to_local("event_timestamp_utc", offset)
    return match_events(
        events, policies.join(valid_timezones, "venue_id", "left")
    ).withColumns(
        {"event_timestamp_local": local_time, "local_date": local_time.cast("date")}
    )
