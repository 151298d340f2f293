"""Streaming jobs for order-dependent metrics, where a late event can invalidate published results.

Each job keeps an event log partitioned by day. Every micro-batch is appended to the log, and the
affected groups are recomputed from their history using the same code as the batch jobs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import is_in_dates
from footfall.models.capacity import with_effective_capacity
from footfall.models.fact import with_capacity_measures, measure_usage
from footfall.models.scoping import (
    EVENT_ORDER,
    USAGE_GROUP_KEY,
    filter_fact_matches,
    match_events,
)
from footfall.models.visits import MEMBER_VENUE_KEY, pair_visits, filter_gate_events
from footfall.operators.keyed import join_on
from footfall.operators.probing import probe, with_key_hash
from footfall.reports.breaches import first_breaches
from footfall.runtime.scratch import materialize
from footfall.runtime.session import run_concurrently
from footfall.schemas import FACT
from footfall.sources.warehouse import Transaction, collect_day_partitions
from footfall.streaming.batches import (
    OpenTables,
    RulesLookup,
    select_match_columns,
    with_rules,
)
from footfall.streaming.job import StreamJob
from footfall.streaming.upserts import replace_groups

CAPACITY_ALERTS = "capacity_alerts"
VISITS = "visits"
MATCH_LOG = "match_log"
PASSAGE_LOG = "passage_log"

_MATCH_COLUMNS = (*USAGE_GROUP_KEY, *EVENT_ORDER, "user_id", "event_name", "delta")

# Partition pruning covers the date, so each scope needs only one lookup key however many days a batch spans.
_LOG_KEY = ("partner_id", "venue_id", "is_revolving")


def usage_fact_job(events: DataFrame, open_tables: OpenTables) -> StreamJob:
    """Build a job that maintains the usage fact over all events received, without report names."""

    def apply_batch(
        transaction: Transaction, batch: DataFrame, rules_for: RulesLookup
    ) -> None:
        rules = rules_for(batch)
        matches = match_events(batch, rules.policies()).select(*_MATCH_COLUMNS)

        def compute_usage(history: DataFrame) -> DataFrame:
            return with_capacity_measures(measure_usage(history), rules.capacities())

        _restate_groups(transaction, FACT, matches, rules.days, compute_usage)

    return StreamJob(
        FACT,
        select_match_columns(events, *EVENT_ORDER, "user_id"),
        with_rules(open_tables, apply_batch),
    )


def capacity_alerts(events: DataFrame, open_tables: OpenTables) -> StreamJob:
    """Build a job that maintains one alert per fact group that has exceeded capacity.

    A late leave event can update or retract an alert.
    """

    def apply_batch(
        transaction: Transaction, batch: DataFrame, rules_for: RulesLookup
    ) -> None:
        rules = rules_for(batch)
        policies_with_capacity = with_effective_capacity(
            rules.policies(), rules.capacities()
        )
        matches = match_events(batch, policies_with_capacity).select(
            *_MATCH_COLUMNS, "capacity"
        )
        _restate_groups(
            transaction,
            CAPACITY_ALERTS,
            matches,
            rules.days,
            first_breaches,
            may_vanish=True,
        )

    return StreamJob(
        CAPACITY_ALERTS,
        select_match_columns(events, *EVENT_ORDER, "user_id"),
        with_rules(open_tables, apply_batch),
    )


def visits_job(events: DataFrame) -> StreamJob:
    """Build a job that maintains all open and closed visits, partitioned by UTC entry date."""
    gate_events = filter_gate_events(events).withColumn(
        "passage_date", F.col("event_timestamp_utc").cast("date")
    )
    return StreamJob(VISITS, gate_events, _restate_visits)


def _restate_groups(
    transaction: Transaction,
    table_name: str,
    matches: DataFrame,
    days: set[str],
    compute: Callable[[DataFrame], DataFrame],
    may_vanish: bool = False,
) -> None:
    matches = materialize(with_key_hash(filter_fact_matches(matches), _LOG_KEY))
    affected_groups = matches.select(*USAGE_GROUP_KEY).distinct()
    transaction.create_if_absent(MATCH_LOG, matches.schema, "local_date")
    history = probe(
        transaction.read(MATCH_LOG, days), matches.select(*_LOG_KEY)
    ).unionByName(matches)
    restated = join_on(compute(history), affected_groups, USAGE_GROUP_KEY, "left_semi")
    deletion_candidates = affected_groups if may_vanish else None
    run_concurrently(
        transaction.spark,
        lambda: transaction.append(MATCH_LOG, matches),
        lambda: replace_groups(
            transaction,
            table_name,
            restated,
            USAGE_GROUP_KEY,
            "local_date",
            deletion_candidates,
        ),
    )


def _restate_visits(transaction: Transaction, batch: DataFrame) -> None:
    # A visit lasts at most one day, so a gate event can only affect visits that started on the same
    # or previous date. Those visits can only be closed by events up to the following date.
    batch = materialize(with_key_hash(batch, MEMBER_VENUE_KEY))
    entry_days = collect_day_partitions(batch, "passage_date", shifts=(-1, 0))
    lookup_days = collect_day_partitions(batch, "passage_date", shifts=(-1, 0, 1))
    transaction.create_if_absent(PASSAGE_LOG, batch.schema, "passage_date")
    history = probe(
        transaction.read(PASSAGE_LOG, lookup_days), batch.select(*MEMBER_VENUE_KEY)
    )
    visits = (
        pair_visits(history.unionByName(batch))
        .withColumn("entry_date", F.col("entered_at").cast("date"))
        .filter(is_in_dates("entry_date", entry_days))
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.append(PASSAGE_LOG, batch),
        lambda: replace_groups(
            transaction, VISITS, visits, ["enter_id", *MEMBER_VENUE_KEY], "entry_date"
        ),
    )
