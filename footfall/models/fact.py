"""Daily usage fact table: usage and capacity for each venue or shared pool.

With revolving access, a leave event frees up capacity, so usage is the daily peak occupancy.
Otherwise each visitor consumes capacity for the whole day, so usage is the distinct visitor count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import (
    scope_access_distribution,
    excess_usage,
    indicator,
    usage,
    utilization,
)
from footfall.models.capacity import with_capacity
from footfall.models.scoping import (
    EVENT_ORDER,
    SCOPE_DAY_KEY,
    USAGE_GROUP_KEY,
    filter_checkins,
    filter_fact_matches,
    match_events,
    filter_usable_policies,
)
from footfall.operators.lookup import join_lookup
from footfall.operators.ordered import OrderedGroups, with_sample_flag
from footfall.runtime.scratch import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    materialize_if_large,
)
from footfall.runtime.sizing import is_small

FACT_KEY = (
    "local_date",
    "partner_id",
    "venue_id",
    "is_revolving",
    "access_distribution",
)
CAPACITY_MEASURES = ("capacity", "capacity_utilization", "excess_usage")
USAGE_MEASURES = ("unique_checkins", "total_checkins", "peak_usage")
MEASURES = (*USAGE_MEASURES, *CAPACITY_MEASURES)
FACT_COLUMNS = (*FACT_KEY, *MEASURES)

# Fact columns that do not depend on capacity.
USAGE_COLUMNS = (*USAGE_GROUP_KEY, *USAGE_MEASURES)


def build_fact(
    register: DataFrame, policies: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Build the fact table from staged events and policies, without report names."""
    return with_capacity_measures(
        measure_usage(match_events(register, filter_usable_policies(policies))),
        capacities,
    )


def measure_usage(matches: DataFrame, keys: Sequence[str] = SCOPE_DAY_KEY) -> DataFrame:
    """Aggregate check-ins and usage by `keys` and access rule.

    Both access rules and hot-group detection read the matches, so large inputs are materialized with only the
    required columns to avoid recomputing the join. The data is partitioned by access rule, and the rows sampled
    for hot-group detection are flagged, so that each consumer can skip the rows it does not need.
    """
    rule_exprs = [
        f"IF(is_revolving, {column}, NULL) AS {column}" for column in EVENT_ORDER
    ]
    rule_exprs += [
        f"IF(is_revolving, NULL, {column}) AS {column}"
        for column in ("user_id", "event_name")
    ]
    if not is_small(matches):
        projected = filter_fact_matches(matches).selectExpr(
            *keys, "is_revolving", "delta", *rule_exprs
        )
        matches = materialize(
            with_sample_flag(projected, EVENT_ORDER),
            HIGH_COMPRESSION_CODEC,
            by="is_revolving",
        )
    revolving_usage = peak_occupancy(matches.filter("is_revolving"), keys)
    return revolving_usage.unionByName(
        distinct_visitors(matches.filter("NOT is_revolving"), keys)
    )


def peak_occupancy(
    matches: DataFrame, keys: Sequence[str] = SCOPE_DAY_KEY
) -> DataFrame:
    """Compute revolving usage. Occupancy starts each day at 0, so unmatched leaves can make the peak negative."""
    daily_usage = OrderedGroups.of(matches, keys, EVENT_ORDER).summarize(
        F.col("delta"), total_checkins=indicator("delta = 1")
    )
    return daily_usage.selectExpr(
        *keys,
        "true AS is_revolving",
        "0L AS unique_checkins",
        "total_checkins",
        "highest AS peak_usage",
    )


def distinct_visitors(
    matches: DataFrame, keys: Sequence[str] = SCOPE_DAY_KEY
) -> DataFrame:
    """Compute non-revolving usage. Check-ins with a null `user_id` count only towards the total."""
    counts = F.count_distinct("user_id").alias("unique_checkins"), F.count("*").alias(
        "total_checkins"
    )
    daily_usage = filter_checkins(matches).groupBy(*keys).agg(*counts)
    return daily_usage.selectExpr(
        *keys,
        "false AS is_revolving",
        "unique_checkins",
        "total_checkins",
        "CAST(NULL AS BIGINT) AS peak_usage",
    )


def with_capacity_measures(usage_df: DataFrame, capacities: DataFrame) -> DataFrame:
    """Add capacity measures to usage rows. Conflicting capacities produce one row each; a missing capacity is null."""
    derived_columns = {
        "access_distribution": scope_access_distribution(),
        "capacity_utilization": utilization(usage(), F.col("capacity")),
        "excess_usage": excess_usage(usage(), F.col("capacity")),
    }
    return (
        with_capacity(usage_df, capacities)
        .withColumns(derived_columns)
        .select(*FACT_COLUMNS)
    )


def with_report_names(
    fact: DataFrame, dim_partners: DataFrame, dim_venues: DataFrame
) -> DataFrame:
    """Add partner and venue report names to the fact table and select the published columns."""
    enriched = materialize_if_large(fact)
    row_id = F.struct(*SCOPE_DAY_KEY)
    for entity, dimension in (("partner", dim_partners), ("venue", dim_venues)):
        enriched = join_lookup(
            enriched,
            dimension.select(f"{entity}_id", f"{entity}_dummy_name"),
            [f"{entity}_id"],
            row_id,
            "left",
        )
    return enriched.select(
        "local_date",
        "partner_id",
        "partner_dummy_name",
        "venue_id",
        "venue_dummy_name",
        "is_revolving",
        "access_distribution",
        *MEASURES,
    )
