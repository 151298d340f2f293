"""Load the at-least-once event feed into the staged register, deduplicating by event ID."""

from pyspark.sql import DataFrame

from footfall.models.staging import stage_register
from footfall.operators.keyed import first_per_key
from footfall.plans.changes import deduplicate_events, quarantine_events
from footfall.plans.event_ids import EventIdIndex
from footfall.runtime.scratch import materialize, materialize_if_large
from footfall.schemas import DAY_COLUMNS, STAGED_REGISTER
from footfall.sources.warehouse import Transaction, collect_day_partitions
from footfall.streaming.job import StreamJob


def staged_register_job(feed: DataFrame) -> StreamJob:
    """Build a job that stages each event's first delivery with its `seq`. Rows without an ID are quarantined."""
    return StreamJob(STAGED_REGISTER, feed, _load_batch)


def _load_batch(transaction: Transaction, batch: DataFrame) -> None:
    day_column = DAY_COLUMNS[STAGED_REGISTER]
    events = materialize_if_large(
        stage_register(deduplicate_events(batch), keep=["seq"])
    )
    transaction.create_if_absent(STAGED_REGISTER, events.schema, day_column)
    id_index = EventIdIndex(transaction, STAGED_REGISTER, also=("seq", day_column))
    existing_events = first_per_key(id_index.near(events), ["_id"], ["seq"]).toDF(
        "_id", "stored_seq", "stored_day"
    )
    upserts = materialize(
        events.join(existing_events, "_id", "left").filter(
            "stored_seq IS NULL OR seq < stored_seq"
        )
    )
    # A stored event needs replacing with an earlier delivery only if feed files were processed out of order.
    updates = upserts.filter("stored_seq IS NOT NULL")
    if affected_days := collect_day_partitions(updates, "stored_day"):
        unchanged_events = transaction.read(STAGED_REGISTER, affected_days).join(
            updates, "_id", "left_anti"
        )
        transaction.replace_days(STAGED_REGISTER, unchanged_events, affected_days)
    id_index.append(upserts)
    quarantine_events(transaction, batch)
