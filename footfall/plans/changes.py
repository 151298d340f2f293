"""Incremental updates to stored tables for data that arrived after the load. Every operation is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import schemas
from footfall.models.dimensions import (
    build_new_partner_rows,
    build_new_venue_rows,
    with_last_policy_dates,
)
from footfall.operators.keyed import first_per_key, join_on, last_per_key
from footfall.plans.event_ids import EventIdIndex
from footfall.runtime.scratch import materialize, materialize_if_large
from footfall.runtime.sizing import is_small
from footfall.sources.warehouse import Transaction, collect_day_partitions

REJECTED_EVENTS = "rejected_events"

# Upsert key columns of each daily table, in addition to its day column.
_UPDATE_KEYS = {
    schemas.STAGED_POLICIES: ["partner_id", "venue_id"],
    schemas.STAGED_VENUE_CAPACITY: ["venue_id"],
    schemas.STAGED_PARTNER_CAPACITY: ["partner_id"],
}


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Return the first row for each non-null event id in an at-least-once feed."""
    return first_per_key(feed.filter("_id IS NOT NULL"), ["_id"], ["seq"])


def quarantine_events(transaction: Transaction, feed: DataFrame) -> None:
    """Quarantine feed rows with a null id, skipping those already quarantined.

    Rows are matched on all columns because a later feed may reuse a `seq` for a different row.
    """
    rejected_df = feed.filter("_id IS NULL")
    if transaction.has(REJECTED_EVENTS):
        rejected_df = join_on(
            rejected_df,
            transaction.read(REJECTED_EVENTS),
            rejected_df.columns,
            "left_anti",
        )
    transaction.append(REJECTED_EVENTS, rejected_df)


def insert_new_events(
    transaction: Transaction,
    table: str,
    events: DataFrame,
    feed: DataFrame | None = None,
) -> set[str]:
    """Append events whose id is not in the table, and return their day partitions. Only the id index is read.

    If the table has an `inserted` column, it flags these rows. Events derived from a small `feed` are not
    materialized first; if that feed is passed, the lookup uses its ids to avoid recomputing `events`.
    """
    id_index = EventIdIndex(transaction, table)
    events = materialize_if_large(events)
    lookup_df = (
        feed.filter("_id IS NOT NULL")
        if feed is not None and is_small(feed)
        else events
    )
    new_events = materialize(events.join(id_index.near(lookup_df), "_id", "left_anti"))
    return id_index.append(new_events.withColumn("inserted", F.lit(True)))


def upsert_daily_rows(
    transaction: Transaction, table: str, updates: DataFrame
) -> set[str]:
    """Upsert into a staged daily table, and return the rewritten day partitions.

    The latest update for a key replaces all its rows, or deletes them if `is_withdrawn` is set. Updates
    with a null key column are ignored. If the table has an `action` column, it records whether each
    upserted row was updated or inserted.
    """
    keys = [schemas.DAY_COLUMNS[table], *_UPDATE_KEYS[table]]
    valid_updates = updates.withColumnRenamed("date", keys[0]).dropna(subset=keys)
    days = collect_day_partitions(valid_updates, keys[0])
    if not days:
        return days
    existing_df = transaction.read(table, days)
    latest_updates = last_per_key(valid_updates, keys, ["seq"])
    if "is_withdrawn" in latest_updates.columns:
        latest_updates = latest_updates.filter("is_withdrawn IS NOT TRUE")
    if "action" in existing_df.columns:
        existing_keys = existing_df.select(
            *keys, F.lit("updated").alias("action")
        ).distinct()
        latest_updates = latest_updates.join(existing_keys, keys, "left").fillna(
            "inserted", ["action"]
        )
    unchanged_df = existing_df.join(valid_updates, keys, "left_anti")
    transaction.replace_days(
        table,
        unchanged_df.unionByName(latest_updates.select(*existing_df.columns)),
        days,
    )
    return days


def add_new_venues(transaction: Transaction, referenced_venues: DataFrame) -> None:
    """Append the referenced venues that are missing from the dimension. Existing names are preserved.

    If the dimension has an `is_new` column, it flags these rows.
    """
    new_venues = build_new_venue_rows(
        transaction.read(schemas.DIM_VENUES), referenced_venues
    )
    transaction.append(schemas.DIM_VENUES, new_venues.withColumn("is_new", F.lit(True)))


def sync_dimensions_with_policies(transaction: Transaction, days: set[str]) -> None:
    """Update both dimensions from the corrected policies for `days`. Existing names are preserved."""
    corrected_policies = transaction.read(schemas.STAGED_POLICIES, days)
    transaction.append(
        schemas.DIM_PARTNERS,
        build_new_partner_rows(
            transaction.read(schemas.DIM_PARTNERS), corrected_policies
        ),
    )
    add_new_venues(transaction, corrected_policies)
    venues = transaction.read(schemas.DIM_VENUES)
    policies = transaction.read(schemas.STAGED_POLICIES)
    transaction.replace(schemas.DIM_VENUES, with_last_policy_dates(venues, policies))
