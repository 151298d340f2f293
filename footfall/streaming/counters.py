"""Streaming jobs for additive metrics, where each micro-batch is aggregated independently and appended."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import occupancy_delta, scope_venue_id
from footfall.models.capacity import effective_capacities, with_capacity
from footfall.models.scoping import (
    SCOPE_DAY_KEY,
    filter_checkins,
    match_events,
    aggregate_by_policy,
)
from footfall.operators.keyed import join_on
from footfall.operators.probing import KEY_HASH, probe, with_key_hash
from footfall.quality.source_checks import count_violations
from footfall.runtime.scratch import materialize
from footfall.runtime.session import run_concurrently
from footfall.schemas import EVENT_NAMES, REGISTER
from footfall.sources.warehouse import Transaction
from footfall.streaming.batches import (
    OpenTables,
    RulesLookup,
    select_match_columns,
    with_rules,
)
from footfall.streaming.job import StreamJob
from footfall.streaming.upserts import upsert_counts

LIVE_OCCUPANCY = "live_occupancy"
DAILY_VISITORS = "daily_visitors"
SEEN_VISITORS = "seen_visitors"
GATE_TRAFFIC = "gate_traffic"
VIOLATIONS_BY_ARRIVAL = "violations_by_arrival"


def live_occupancy(events: DataFrame, open_tables: OpenTables) -> StreamJob:
    """Build a job that maintains current occupancy and free places per revolving scope and day."""

    def apply_batch(
        transaction: Transaction, batch: DataFrame, rules_for: RulesLookup
    ) -> None:
        rules = rules_for(batch)
        last_event_time = F.max("event_timestamp_local").alias("last_event_local")
        counts = (
            aggregate_by_policy(
                batch,
                rules.policies(revolving=True),
                *_traffic_counts(),
                last_event_time,
            )
            .withColumn("venue_id", scope_venue_id())
            .groupBy(*SCOPE_DAY_KEY)
            .agg(
                *_sums("enters", "leaves"),
                F.sum(F.col("enters") - F.col("leaves")).alias("occupancy"),
                F.max("last_event_local").alias("last_event_local"),
            )
        )
        upsert_counts(
            transaction,
            LIVE_OCCUPANCY,
            with_capacity(counts, effective_capacities(rules.capacities())),
            SCOPE_DAY_KEY,
            "local_date",
            greatest=["last_event_local"],
            latest=["capacity"],
            derived=["capacity - LEAST(occupancy, capacity) AS free_places"],
        )

    return StreamJob(
        LIVE_OCCUPANCY,
        select_match_columns(events, "event_timestamp_local"),
        with_rules(open_tables, apply_batch),
    )


def daily_visitors(events: DataFrame, open_tables: OpenTables) -> StreamJob:
    """Build a job that maintains exact visitor counts per non-revolving scope and day.

    A separate state table deduplicates visitors across micro-batches.
    """
    visitor_key = [*SCOPE_DAY_KEY, "user_id"]

    def apply_batch(
        transaction: Transaction, batch: DataFrame, rules_for: RulesLookup
    ) -> None:
        rules = rules_for(batch)
        matches = match_events(batch, rules.policies(revolving=False))
        visits = matches.groupBy(*visitor_key).agg(F.count("*").alias("total_checkins"))
        visits = materialize(with_key_hash(visits, visitor_key))
        transaction.create_if_absent(
            SEEN_VISITORS, visits.drop("total_checkins").schema, "local_date"
        )
        seen_visitors = probe(
            transaction.read(SEEN_VISITORS, rules.days), visits.select(*visitor_key)
        ).drop(KEY_HASH)
        flagged_visits = join_on(
            visits, seen_visitors.withColumn("seen", F.lit(True)), visitor_key, "left"
        )
        is_new = F.expr("IF(user_id IS NOT NULL AND seen IS NULL, 1, 0)")
        counts = materialize(flagged_visits.withColumn("unique_checkins", is_new))
        totals = counts.groupBy(*SCOPE_DAY_KEY).agg(
            *_sums("unique_checkins", "total_checkins")
        )
        run_concurrently(
            transaction.spark,
            lambda: transaction.append(
                SEEN_VISITORS, counts.filter("unique_checkins = 1")
            ),
            lambda: upsert_counts(
                transaction, DAILY_VISITORS, totals, SCOPE_DAY_KEY, "local_date"
            ),
        )

    checkins = select_match_columns(filter_checkins(events), "_id", "user_id")
    return StreamJob(DAILY_VISITORS, checkins, with_rules(open_tables, apply_batch))


def gate_traffic_job(
    events: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> StreamJob:
    """Build a job that counts enter and leave events per venue in sliding windows of local time.

    `window_duration` must be a multiple of `slide_duration`.
    """
    window_key = ["venue_id", "window_start", "window_end", "window_date"]

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        # Pre-aggregate per slide interval so that only the counts are replicated across overlapping windows.
        bucket = F.window("event_timestamp_local", slide_duration)
        bucket_counts = batch.groupBy(
            "venue_id", bucket["start"].alias("slot_start")
        ).agg(*_traffic_counts())
        counts = bucket_counts.withColumn(
            "window", F.window("slot_start", window_duration, slide_duration)
        ).selectExpr(
            "venue_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "CAST(window.start AS DATE) AS window_date",
            "enters",
            "leaves",
        )
        totals = counts.groupBy(*window_key).agg(*_sums("enters", "leaves"))
        net_change = "enters - leaves AS net_change"
        upsert_counts(
            transaction,
            GATE_TRAFFIC,
            totals,
            window_key,
            "window_date",
            derived=[net_change],
        )

    gate_events = events.filter(
        F.col("event_name").isin(*EVENT_NAMES) & F.col("venue_id").isNotNull()
    )
    return StreamJob(
        GATE_TRAFFIC,
        gate_events.select("venue_id", "event_timestamp_local", "event_name"),
        apply_batch,
    )


def violations_by_arrival_job(raw_events: DataFrame) -> StreamJob:
    """Build a job that counts the register's source check violations per UTC arrival date.

    The table has only ten rows per day, so each micro-batch overwrites it in full.
    """
    group_key = ["arrival_date", "column_name", "check_name"]

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        counts = count_violations(
            batch, REGISTER, by=["arrival_date"]
        ).withColumnRenamed("rows_checked", "events")
        if transaction.has(VIOLATIONS_BY_ARRIVAL):
            counts = counts.unionByName(transaction.read(VIOLATIONS_BY_ARRIVAL))
        transaction.replace(
            VIOLATIONS_BY_ARRIVAL,
            counts.groupBy(*group_key).agg(*_sums("events", "violations")),
        )

    dated_events = raw_events.withColumn(
        "arrival_date", F.col("created_at").cast("date")
    )
    return StreamJob(VIOLATIONS_BY_ARRIVAL, dated_events, apply_batch)


def _traffic_counts() -> tuple[Column, Column]:
    return F.count_if(occupancy_delta() == 1).alias("enters"), F.count_if(
        occupancy_delta() == -1
    ).alias("leaves")


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
