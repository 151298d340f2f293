"""Finalize each local day once, for consumers such as billing that cannot accept restatements.

A day's events are buffered until the stream's event time passes the end of the day plus a grace
period. Its fact rows are then appended and never updated. An event is quarantined as late if its
day is already closed or it was recorded after that cutoff. A stream that processes a backlog in
large batches therefore publishes the same results as one that ran continuously.

Closing is irreversible, so the watermark is based on a quorum rather than on any single clock.
Future-dated events stay buffered until their day closes. Pending files are not ordered by event
time, so each micro-batch must read all of them.
"""

from collections import Counter
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import to_local
from footfall.models.fact import build_fact
from footfall.runtime.scratch import materialize
from footfall.runtime.session import run_concurrently
from footfall.sources.warehouse import Transaction, collect_day_partitions
from footfall.streaming.batches import OpenTables, RulesLookup, with_rules
from footfall.streaming.job import StreamJob
from footfall.streaming.upserts import upsert_counts

CLOSED_USAGE = "closed_daily_usage"
OPEN_EVENTS = "open_day_events"
SET_ASIDE_EVENTS = "set_aside_events"
VENUE_CLOCKS = "venue_clocks"

# Closing a day requires multiple venues that together exceed this share of buffered events, or one with a majority.
MIN_VENUE_SHARE = 0.05

# After more than MAX_GAP_DAYS without events, advancing the watermark requires at least MIN_EVENTS_AFTER_GAP events.
MAX_GAP_DAYS = 2
MIN_EVENTS_AFTER_GAP = 3

_CLOSED_THROUGH_KEY = "closed_through"
_DAY_COLUMN = "event_date_local"
_CLOCK_COLUMNS = ("venue_id", "day_passed")


def closed_usage_job(
    events: DataFrame, open_tables: OpenTables, grace_minutes: int = 60
) -> StreamJob:
    """Build a job that publishes the usage fact for closed days, without report names."""
    return StreamJob(
        CLOSED_USAGE,
        events,
        with_rules(open_tables, partial(_close_days, grace_minutes=grace_minutes)),
    )


def _close_days(
    transaction: Transaction,
    batch: DataFrame,
    rules_for: RulesLookup,
    grace_minutes: int,
) -> None:
    day = F.col(_DAY_COLUMN)
    last_closed_day = F.lit(transaction.notes.get(_CLOSED_THROUGH_KEY)).cast("date")
    late_cutoff_day = F.greatest(
        last_closed_day, _last_day_closed_at(F.col("created_at_utc"), grace_minutes)
    )
    batch = materialize(
        batch.withColumn(
            "reason",
            F.when(day.isNull(), "no_time").when(day <= late_cutoff_day, "late"),
        )
    )
    on_time_events = batch.filter("reason IS NULL").drop("reason")
    transaction.create_if_absent(OPEN_EVENTS, on_time_events.schema, _DAY_COLUMN)
    open_days = F.lit(list(transaction.table(OPEN_EVENTS).folders)).cast("array<date>")
    watermarked_events = on_time_events.withColumn(
        "day_passed", _event_watermark_day(grace_minutes)
    )
    watermark_counts = (
        watermarked_events.dropna(subset="day_passed")
        .groupBy(*_CLOCK_COLUMNS)
        .agg(F.count("*").alias("events"))
    )
    (may_close,), *_ = run_concurrently(
        transaction.spark,
        lambda: watermarked_events.agg(
            F.max("day_passed") >= F.least(F.min(day), F.array_min(open_days))
        ).first(),
        lambda: transaction.append(
            SET_ASIDE_EVENTS, batch.filter("reason IS NOT NULL")
        ),
        lambda: upsert_counts(
            transaction, VENUE_CLOCKS, watermark_counts, _CLOCK_COLUMNS, "day_passed"
        ),
    )

    watermark_day = F.date_from_unix_date(
        F.lit(_get_global_watermark_day(transaction) if may_close else None).cast("int")
    )
    should_close = F.coalesce(day <= watermark_day, F.lit(False))
    events_to_close = (
        transaction.read(OPEN_EVENTS).unionByName(on_time_events).filter(should_close)
    )
    rules = rules_for(events_to_close)
    fact = build_fact(events_to_close, rules.policies(), rules.capacities())
    transaction.drop_days(OPEN_EVENTS, rules.days)
    run_concurrently(
        transaction.spark,
        lambda: transaction.append(CLOSED_USAGE, fact, "local_date"),
        lambda: transaction.append(OPEN_EVENTS, on_time_events.filter(~should_close)),
    )
    if rules.days:
        (transaction.notes[_CLOSED_THROUGH_KEY],) = events_to_close.agg(
            F.max(day).cast("string")
        ).first()
        stale_watermarks = transaction.read(VENUE_CLOCKS).filter(
            F.col("day_passed") < watermark_day
        )
        transaction.drop_days(
            VENUE_CLOCKS, collect_day_partitions(stale_watermarks, "day_passed")
        )


def _event_watermark_day(grace_minutes: int) -> Column:
    """Return the latest day whose grace period had ended when the event occurred.

    The event time is capped at its recording time. The result is null if that is still in the future.
    """
    now = F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")
    event_time = F.least("event_timestamp_utc", "created_at_utc")
    return F.when(event_time <= now, _last_day_closed_at(event_time, grace_minutes))


def _get_global_watermark_day(transaction: Transaction) -> int | None:
    """Return the latest epoch day that a quorum of venues has passed, if any. Collects one row per day."""
    watermark_counts = transaction.read(VENUE_CLOCKS).withColumn(
        "day", F.unix_date("day_passed")
    )
    valid_days: list[int] = []
    for day, event_count in sorted(
        watermark_counts.groupBy("day").sum("events").collect()
    ):
        if (
            not valid_days
            or day - valid_days[-1] <= MAX_GAP_DAYS + 1
            or event_count >= MIN_EVENTS_AFTER_GAP
        ):
            valid_days.append(day)

    by_venue = watermark_counts.filter(F.col("day").isin(valid_days)).groupBy(
        "venue_id"
    )
    venue_watermarks = by_venue.agg(
        F.max("day").alias("day"), F.sum("events").alias("events")
    )
    daily_counts = (
        venue_watermarks.groupBy("day")
        .agg(F.count("*").alias("venues"), F.sum("events").alias("events"))
        .collect()
    )
    total_events = sum(row.events for row in daily_counts)
    running_totals = Counter()
    for row in sorted(daily_counts, reverse=True):
        running_totals.update(venues=row.venues, events=row.events)
        if running_totals["events"] > total_events * (
            MIN_VENUE_SHARE if running_totals["venues"] > 1 else 0.5
        ):
            return row.day
    return None


def _last_day_closed_at(utc_time: Column, grace_minutes: int) -> Column:
    return F.date_sub(
        (to_local(utc_time) - F.make_dt_interval(mins=F.lit(grace_minutes))).cast(
            "date"
        ),
        1,
    )
