"""Incremental rebuilds of the published fact table's day partitions from the staged tables.

A local day's rows depend only on that day's events and capacities and on the policies of two UTC
dates, so other partitions are neither read nor written. If only capacities changed, the day's events
are not read either: its capacity measures are recomputed from the published usage.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from footfall import schemas
from footfall.models.capacity import union_capacities
from footfall.models.fact import USAGE_COLUMNS, with_capacity_measures, measure_usage
from footfall.models.scoping import match_events, filter_usable_policies
from footfall.models.staging import stage_register
from footfall.operators.keyed import changed_rows
from footfall.plans import changes
from footfall.plans.build import with_published_names
from footfall.runtime.session import run_concurrently
from footfall.sources.run_lock import exclusive_run
from footfall.sources.warehouse import (
    NULL_PARTITION,
    Snapshot,
    Transaction,
    Warehouse,
    shift_day_partitions,
)


def refresh_fact(
    warehouse: Warehouse, feed: DataFrame, capacity_updates: DataFrame
) -> set[str]:
    """Merge new events and capacity corrections into staging, and rebuild the affected day partitions.

    The refresh is a single atomic commit: if interrupted, it changes nothing and is safe to retry.
    Returns the rebuilt days.
    """
    events = stage_register(changes.deduplicate_events(feed))
    with exclusive_run(warehouse), warehouse.transaction() as transaction:
        event_days, capacity_days, _ = run_concurrently(
            warehouse.spark,
            lambda: changes.insert_new_events(
                transaction, schemas.STAGED_REGISTER, events, feed
            ),
            lambda: changes.upsert_daily_rows(
                transaction, schemas.STAGED_VENUE_CAPACITY, capacity_updates
            ),
            lambda: changes.quarantine_events(transaction, feed),
        )
        if transaction.has(schemas.DIM_VENUES):
            changes.add_new_venues(
                transaction,
                feed.select("venue_id").union(capacity_updates.select("venue_id")),
            )
        days = (event_days | capacity_days) - {NULL_PARTITION}
        _rebuild_days(transaction, days, measure_anew=days & event_days)
    return days


def apply_rule_corrections(
    warehouse: Warehouse, policy_updates: DataFrame, partner_capacity_updates: DataFrame
) -> set[str]:
    """Upsert policy and partner capacity corrections into staging, and rebuild the affected day partitions.

    A policy affects its own date and the next. Like `refresh_fact`, this is a single commit and is safe to retry.
    """
    with exclusive_run(warehouse), warehouse.transaction() as transaction:
        policy_days, capacity_days = run_concurrently(
            warehouse.spark,
            lambda: changes.upsert_daily_rows(
                transaction, schemas.STAGED_POLICIES, policy_updates
            ),
            lambda: changes.upsert_daily_rows(
                transaction, schemas.STAGED_PARTNER_CAPACITY, partner_capacity_updates
            ),
        )
        if policy_days and transaction.has(schemas.DIM_VENUES):
            changes.sync_dimensions_with_policies(transaction, policy_days)
        policy_affected_days = shift_day_partitions(
            warehouse.spark, policy_days, (0, 1)
        )
        _rebuild_days(
            transaction,
            policy_affected_days | capacity_days,
            measure_anew=policy_affected_days,
        )
    return policy_affected_days | capacity_days


def backfill_fact(
    warehouse: Warehouse,
    first_date: date,
    last_date: date,
    capacity_updates: DataFrame | None = None,
) -> None:
    """Rebuild an inclusive range of local dates, after applying any capacity corrections to staging.

    Fact partitions outside the range are left unchanged, even if a correction applies to them.
    """
    if last_date < first_date:
        raise ValueError(
            f"the range ends on {last_date}, before it starts on {first_date}"
        )
    days = {
        str(first_date + timedelta(offset))
        for offset in range((last_date - first_date).days + 1)
    }
    with exclusive_run(warehouse), warehouse.transaction() as transaction:
        if capacity_updates is not None:
            changes.upsert_daily_rows(
                transaction, schemas.STAGED_VENUE_CAPACITY, capacity_updates
            )
        _rebuild_days(transaction, days, measure_anew=days)


def diff_fact_snapshots(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the fact rows removed or added between two snapshots. Only rewritten day partitions are read."""
    days = after.days_written_since(before, schemas.FACT)
    return changed_rows(before.read(schemas.FACT, days), after.read(schemas.FACT, days))


def _rebuild_days(
    transaction: Transaction, days: set[str], measure_anew: set[str]
) -> None:
    if not days:
        return
    register = transaction.read(schemas.STAGED_REGISTER, measure_anew)
    policy_days = shift_day_partitions(transaction.spark, measure_anew, (-1, 0))
    policies = filter_usable_policies(
        transaction.read(schemas.STAGED_POLICIES, policy_days)
    )
    unchanged_usage = (
        transaction.read(schemas.FACT, days - measure_anew)
        .select(*USAGE_COLUMNS)
        .distinct()
    )
    usage = measure_usage(match_events(register, policies)).unionByName(unchanged_usage)
    capacities = union_capacities(
        transaction.read(schemas.STAGED_VENUE_CAPACITY, days),
        transaction.read(schemas.STAGED_PARTNER_CAPACITY, days),
    )
    fact = with_capacity_measures(usage, capacities)
    if "venue_dummy_name" in transaction.table(schemas.FACT).columns:
        fact = with_published_names(transaction, fact)
    transaction.replace_days(schemas.FACT, fact, days)
