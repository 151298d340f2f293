"""Historical capacity, sizing and reallocation reports built on the usage fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.arrays import percentile_of_sorted
from footfall.functions.measures import excess_usage, scope_venue_id, usage, utilization
from footfall.models.capacity import (
    OWNER_KEY,
    effective_capacities,
    with_capacity,
    with_owner,
)
from footfall.models.fact import FACT_KEY
from footfall.models.scoping import filter_usable_policies
from footfall.operators.as_of import join_as_of
from footfall.operators.keyed import join_on, prepare_for_skew_join
from footfall.operators.ordered import OrderedGroups
from footfall.reports.utilization import SERIES_KEYS, build_daily_series
from footfall.runtime.scratch import materialize, materialize_if_large


def forward_fill_capacities(fact: DataFrame, capacities: DataFrame) -> DataFrame:
    """Compute utilization and excess for fact rows with no capacity, using the last known value as of their date."""
    missing_capacity = with_owner(
        fact.filter("capacity IS NULL").select(*FACT_KEY, usage().alias("usage"))
    )
    usage_col = F.col("usage")
    filled_capacity = F.col("last_known.capacity")
    return join_as_of(
        missing_capacity,
        effective_capacities(capacities),
        OWNER_KEY,
        "local_date",
        "last_known",
    ).select(
        *FACT_KEY,
        usage_col,
        F.col("last_known.local_date").alias("capacity_date"),
        filled_capacity.alias("carried_capacity"),
        utilization(usage_col, filled_capacity).alias("capacity_utilization"),
        excess_usage(usage_col, filled_capacity).alias("excess_usage"),
    )


def compute_capacity_sizing(fact: DataFrame) -> DataFrame:
    """Compare each series' p50, p95 and maximum daily usage with its current capacity."""
    usage_history = (
        build_daily_series(fact)
        .groupBy(*SERIES_KEYS)
        .agg(*_usages_and_current_capacity())
    )
    days_over_capacity = F.expr(
        "SIZE(FILTER(usages, used -> used > current_capacity))"
    ).cast("long")
    return usage_history.select(
        *SERIES_KEYS,
        F.size("usages").cast("long").alias("days"),
        percentile_of_sorted("usages", 50).alias("p50_usage"),
        percentile_of_sorted("usages", 95).alias("p95_usage"),
        percentile_of_sorted("usages", 100).alias("max_usage"),
        "current_capacity",
        F.when(F.col("current_capacity").isNotNull(), days_over_capacity).alias(
            "days_above"
        ),
    )


def compute_unused_capacity(
    fact: DataFrame, policies: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Compute offered and unused capacity per month and series.

    The fact table omits days without events, so its averages overstate usage at low-traffic venues.
    This report includes every day with a policy and a positive capacity, up to the last complete day.
    """
    daily_usage = materialize(build_daily_series(fact).drop("capacity"))
    open_days = (
        filter_usable_policies(policies.dropna(subset=["partner_id", "venue_id"]))
        .withColumns(
            {"local_date": F.col("policy_date_utc"), "venue_id": scope_venue_id()}
        )
        .select("local_date", *SERIES_KEYS)
        .filter(F.col("local_date") <= _last_complete_day(daily_usage))
        .distinct()
    )
    daily_capacity = with_capacity(
        open_days, effective_capacities(capacities), "inner"
    ).filter("capacity > 0")
    return (
        join_on(daily_capacity, daily_usage, ["local_date", *SERIES_KEYS], "left")
        .withColumn("taken", F.expr("LEAST(GREATEST(usage, 0), capacity)"))
        .groupBy(F.trunc("local_date", "month").alias("month"), *SERIES_KEYS)
        .agg(
            F.count("*").alias("open_days"),
            F.count_if(F.col("taken") == 0).alias("idle_days"),
            F.sum("capacity").alias("places_offered"),
            F.sum(F.col("capacity") - F.col("taken")).alias("places_unused"),
        )
    )


def _last_complete_day(
    daily_usage: DataFrame, max_gap_days: int = 3, min_usage_ratio: float = 0.1
) -> Column:
    """Return the last complete date as a scalar subquery, treating the latest event date as partial.

    To guard against future-dated events from clock skew, a date that follows more than `max_gap_days`
    days without events cannot count as the latest. The result is also capped at the last date with at
    least `min_usage_ratio` of the average daily usage. The unpartitioned windows only see one row per date.
    """
    daily_totals = daily_usage.groupBy("local_date").agg(
        F.sum(F.greatest("usage", F.lit(0))).alias("usage")
    )
    gap_days = (
        F.datediff("local_date", F.lag("local_date").over(Window.orderBy("local_date")))
        - 1
    )
    avg_usage = F.expr("AVG(usage) OVER ()")
    latest_date = F.max(
        F.when(F.zeroifnull("pause") <= max_gap_days, F.col("local_date"))
    )
    last_active_date = F.max(
        F.when(F.col("usage") >= min_usage_ratio * F.col("usual"), F.col("local_date"))
    )
    return (
        daily_totals.withColumns({"pause": gap_days, "usual": avg_usage})
        .agg(F.least(F.date_sub(latest_date, 1), last_active_date))
        .scalar()
    )


def reallocate_capacity(fact: DataFrame) -> DataFrame:
    """Reallocate each partner's capacity across its venues to minimize historical excess usage.

    A venue's k-th unit of capacity reduces excess by one on each day with usage of at least k.
    Marginal gain is therefore non-increasing, so greedy allocation is optimal. Ties favor a
    venue's existing capacity, so capacity only moves when doing so reduces excess.
    """
    allocation_key = ["partner_id", "venue_id"]
    venue_usage = materialize(
        fact.filter("venue_id IS NOT NULL AND partner_id IS NOT NULL AND capacity >= 0")
        .groupBy(*allocation_key, "local_date")
        .agg(F.max(usage()).alias("usage"), F.min("capacity").alias("capacity"))
        .groupBy(*allocation_key)
        .agg(*_usages_and_current_capacity())
    )
    budgets = venue_usage.groupBy("partner_id").agg(
        F.sum("current_capacity").alias("budget")
    )
    ranked_tiers = OrderedGroups.of(
        _build_capacity_tiers(venue_usage),
        ["partner_id"],
        ["cost", "is_extra", "venue_id"],
    )
    proposals = materialize_if_large(
        ranked_tiers.with_running_sum("offered", F.col("places"))
        .join(prepare_for_skew_join(budgets), "partner_id")
        .withColumn(
            "granted", F.expr("GREATEST(0, LEAST(places, budget - (offered - places)))")
        )
        .groupBy(*allocation_key, "current_capacity")
        .agg(
            F.sum("granted").alias("proposed_capacity"),
            F.sum(F.expr("IF(is_extra, places, 0) * gain")).alias("before"),
            F.sum(F.expr("(places - granted) * gain")).alias("after"),
        )
    )
    partner_totals = proposals.groupBy("partner_id").agg(
        F.sum("before").alias("excess_before"), F.sum("after").alias("excess_after")
    )
    return proposals.join(prepare_for_skew_join(partner_totals), "partner_id").drop(
        "before", "after"
    )


def _build_capacity_tiers(venue_usage: DataFrame) -> DataFrame:
    """Build tiers of constant marginal gain per venue, split at each observed usage and the current capacity."""
    levels_sql = "ARRAY_SORT(FILTER(ARRAY_UNION(usages, ARRAY(0L, current_capacity)), level -> level >= 0))"
    tiers_sql = """
        TRANSFORM(levels, (level, index) -> STRUCT(
            level - COALESCE(GET(levels, index - 1), 0) AS places,
            SIZE(FILTER(usages, used -> used >= level)) AS gain,
            level > current_capacity AS is_extra
        ))
    """
    return (
        venue_usage.withColumn("levels", F.expr(levels_sql))
        .select(
            "partner_id", "venue_id", "current_capacity", F.inline(F.expr(tiers_sql))
        )
        .withColumn("cost", -F.col("gain"))
    )


def _usages_and_current_capacity() -> tuple[Column, Column]:
    """Return aggregates for a series' sorted usage values and latest non-null capacity. Expects one row per day."""
    return (
        F.sort_array(F.collect_list("usage")).alias("usages"),
        F.expr(
            "MAX_BY(capacity, local_date) FILTER (WHERE capacity IS NOT NULL)"
        ).alias("current_capacity"),
    )
