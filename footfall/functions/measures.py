"""Definitions of scope, usage, utilization and excess usage shared by all tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schemas import ACROSS_LOCATIONS, ENTER, LEAVE, PER_VENUE


def occupancy_delta() -> Column:
    """Return 1 for an entry, -1 for an exit and 0 for any other event. Event names must match exactly."""
    return F.expr(
        f"CASE event_name WHEN '{ENTER}' THEN 1 WHEN '{LEAVE}' THEN -1 ELSE 0 END"
    )


def indicator(condition: str) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null. Sum it for a conditional count."""
    return F.expr(f"IF({condition}, 1, 0)")


def scope_venue_id() -> Column:
    """Return venue_id for a per-venue policy, or null if the policy uses the partner's shared capacity pool."""
    return F.expr(f"IF(access_distribution = '{PER_VENUE}', venue_id, NULL)")


def scope_access_distribution() -> Column:
    """Derive the access distribution from the scope. A null venue_id denotes a shared pool."""
    return F.expr(f"IF(venue_id IS NULL, '{ACROSS_LOCATIONS}', '{PER_VENUE}')")


def usage() -> Column:
    """Return a fact row's peak usage if capacity is revolving (released on exit), otherwise its unique check-ins."""
    return F.expr("IF(is_revolving, peak_usage, unique_checkins)")


def utilization(used: Column, capacity: Column) -> Column:
    """Return `used / capacity`, or null if the capacity is null or zero."""
    return F.try_divide(used.cast("double"), capacity)


def excess_usage(used: Column, capacity: Column) -> Column:
    """Return the usage above capacity, or zero if usage is within capacity or the capacity is null."""
    return F.greatest(used - capacity, F.lit(0)).cast("long")
