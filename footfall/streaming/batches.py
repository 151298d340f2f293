"""Policy and capacity lookups restricted to the days and venues of a micro-batch.

The layout of the daily source tables is controlled upstream. Each stream therefore keeps its own
copies, partitioned by week and optimized for key lookups, and refreshes them when the source files change.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.models.capacity import filter_capacities_by_date
from footfall.models.inputs import InputTables
from footfall.models.scoping import filter_policies_for_days, filter_usable_policies
from footfall.operators.probing import KEY_HASH, probe, with_key_hash
from footfall.runtime.scratch import materialize_if_large
from footfall.runtime.session import run_concurrently
from footfall.runtime.sizing import input_size_bytes
from footfall.sources.warehouse import Transaction, collect_day_partitions

POLICY_COPY = "policies_by_week"
CAPACITY_COPY = "capacities_by_week"

_COPIED_FILES_KEY = "copied_daily_tables"

# Called for every micro-batch so that a long-running stream picks up each new day's policies.
OpenTables = Callable[[], InputTables]


@dataclass(frozen=True)
class DailyRules:
    """The local `days` of a set of events, with a superset of the policies and capacities that apply to them."""

    days: set[str]
    _policies: DataFrame
    _capacities: Callable[[], DataFrame]

    def policies(self, revolving: bool | None = None) -> DataFrame:
        return filter_usable_policies(
            filter_policies_for_days(self._policies, self.days), revolving
        )

    def capacities(self) -> DataFrame:
        return filter_capacities_by_date(self._capacities(), self.days)


RulesLookup = Callable[[DataFrame], DailyRules]


def with_rules(
    open_tables: OpenTables,
    apply_batch: Callable[[Transaction, DataFrame, RulesLookup], None],
) -> Callable[[Transaction, DataFrame], None]:
    """Wrap `apply_batch` to pass it a rules lookup, which reads the source tables while the copies are refreshed."""

    def apply_batch_with_rules(transaction: Transaction, batch: DataFrame) -> None:
        tables = open_tables()
        policies = tables.policies
        capacities = tables.capacities
        file_listing = [
            (sorted(df.inputFiles()), input_size_bytes(df))
            for df in (policies, capacities)
        ]
        fingerprint = sha256(repr(file_listing).encode()).hexdigest()
        if transaction.notes.get(_COPIED_FILES_KEY) == fingerprint:
            apply_batch(
                transaction, batch, partial(_lookup_rules_in_copies, transaction)
            )
            return

        def lookup_rules_in_sources(events: DataFrame) -> DailyRules:
            return DailyRules(
                collect_day_partitions(events, "event_date_local"),
                policies,
                lambda: capacities,
            )

        run_concurrently(
            transaction.spark,
            lambda: apply_batch(transaction, batch, lookup_rules_in_sources),
            lambda: transaction.replace(
                POLICY_COPY,
                _with_week_and_key_hash(policies, "policy_date_utc", "venue_id"),
                "week",
            ),
            lambda: transaction.replace(
                CAPACITY_COPY,
                _with_week_and_key_hash(capacities, "local_date", "owner_id"),
                "week",
            ),
        )
        transaction.notes[_COPIED_FILES_KEY] = fingerprint

    return apply_batch_with_rules


def select_match_columns(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the policy matching columns and `extra_columns` from staged events that have a venue and timestamp.

    Apply this to the stream, because column pruning within a micro-batch is not pushed down to the source.
    """
    valid_events = events.filter(
        "venue_id IS NOT NULL AND event_timestamp_utc IS NOT NULL"
    )
    return valid_events.select(
        "venue_id", "event_date_utc", "event_date_local", "event_name", *extra_columns
    )


def _lookup_rules_in_copies(transaction: Transaction, events: DataFrame) -> DailyRules:
    venue_days = materialize_if_large(
        events.selectExpr("venue_id", "event_date_local AS day").distinct()
    )
    date_columns = [
        date.cast("string")
        for date in (
            F.col("day"),
            _week_start(F.col("day")),
            _week_start(F.date_sub("day", 1)),
        )
    ]
    date_rows = venue_days.select(*date_columns).dropna().distinct().collect()
    weeks = {week for _, *week_starts in date_rows for week in week_starts}
    venues = venue_days.select("venue_id")

    def lookup_by_keys(table_name: str, keys: DataFrame) -> DataFrame:
        return probe(transaction.read(table_name, weeks), keys).drop(KEY_HASH, "week")

    policies = lookup_by_keys(POLICY_COPY, venues)
    owners = policies.join(venues, "venue_id", "left_semi").selectExpr(
        "EXPLODE(ARRAY(venue_id, partner_id)) AS owner"
    )
    return DailyRules(
        {day for day, *_ in date_rows},
        policies,
        partial(lookup_by_keys, CAPACITY_COPY, owners),
    )


def _with_week_and_key_hash(
    df: DataFrame, day_column: str, key_column: str
) -> DataFrame:
    return with_key_hash(df, [key_column]).withColumn(
        "week", _week_start(F.col(day_column))
    )


def _week_start(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))
