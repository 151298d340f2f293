"""Approximate metrics from mergeable, bounded-size sketches, for when exact counts would shuffle every member ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import scope_venue_id
from footfall.models.scoping import (
    SCOPE_DAY_KEY,
    filter_checkins,
    policy_scopes,
    aggregate_by_policy,
    venue_partners,
)
from footfall.models.visits import filter_closed_visits

# 2^13 registers: at most 8 KB per sketch, with a standard error of 1.2%.
HLL_LG_REGISTERS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Pre-aggregate frequent-items sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def daily_visitors(register: DataFrame, policies: DataFrame) -> DataFrame:
    """Return exact check-in counts and approximate distinct visitors per scope and day."""
    checkin_count = F.count("*").alias("checkins")
    return (
        aggregate_by_policy(
            filter_checkins(register),
            policy_scopes(policies),
            checkin_count,
            _visitor_sketch(),
        )
        .withColumn("venue_id", scope_venue_id())
        .groupBy(*SCOPE_DAY_KEY)
        .agg(F.sum("checkins").alias("checkins"), _estimated_visitors())
    )


def build_partner_day_sketches(register: DataFrame, policies: DataFrame) -> DataFrame:
    """Return (partner_id, local_date, sketch) rows, each with a mergeable HLL sketch of that day's visitors."""
    member_checkins = filter_checkins(register).filter("user_id IS NOT NULL")
    venue_sketches = aggregate_by_policy(
        member_checkins, venue_partners(policies), _visitor_sketch()
    )
    return venue_sketches.groupBy("partner_id", "local_date").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each partner's weekly, monthly and all-time distinct visitors by merging daily sketches."""
    periods = F.expr(
        "MAP('week', TRUNC(local_date, 'week'), 'month', TRUNC(local_date, 'month'), 'all', NULL)"
    )
    return (
        sketches.select(
            "partner_id", F.explode(periods).alias("period", "period_start"), "sketch"
        )
        .groupBy("partner_id", "period", "period_start")
        .agg(F.count("*").alias("active_days"), _estimated_visitors())
    )


def estimate_stay_quantiles(
    visits: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the number of closed visits and their approximate duration percentiles per venue."""
    quantiles = F.percentile_approx(
        "stay_seconds",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    quantile_columns = [
        quantiles[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        filter_closed_visits(visits)
        .groupBy("venue_id")
        .agg(F.count("*").alias("visits"), *quantile_columns)
    )


def find_heavy_hitters(register: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find venues and members with more than `min_share` of all check-ins.

    A frequent-items sketch tracking 8 / min_share items overestimates by at most 0.33 * min_share of
    the total and never underestimates, so there are no false negatives. The result may include false
    positives with as little as half of `min_share`.
    """
    max_items_tracked = round(8 / min_share)
    items = filter_checkins(register).select(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        F.explode(F.expr("MAP('venue', venue_id, 'member', user_id)")).alias(
            "kind", "item"
        ),
    )
    partial_sketches = (
        items.filter("item IS NOT NULL")
        .groupBy("kind", "merge_group")
        .agg(
            F.expr(f"APPROX_TOP_K_ACCUMULATE(item, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("checkins"),
        )
    )
    top_k = F.expr(
        f"APPROX_TOP_K_ESTIMATE(APPROX_TOP_K_COMBINE(sketch, {max_items_tracked}), {round(2 / min_share)})"
    )
    return (
        partial_sketches.groupBy("kind")
        .agg(top_k.alias("top"), F.sum("checkins").alias("total_checkins"))
        .select(
            "kind",
            F.inline("top").alias("item_id", "checkins_estimate"),
            "total_checkins",
        )
        .filter(F.col("checkins_estimate") >= F.col("total_checkins") * min_share)
    )


def _visitor_sketch() -> Column:
    """Aggregate user IDs into an HLL sketch. IDs are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.expr("IF(user_id IS NULL, NULL, XXHASH64(user_id))"), HLL_LG_REGISTERS
    ).alias("sketch")


def _estimated_visitors() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors_estimate")
