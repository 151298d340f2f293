"""Reports on utilization and excess usage over time, built from the usage fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import usage
from footfall.operators.ranking import with_rank
from footfall.operators.series import date_ordered_window, aggregate_consecutive_days
from footfall.runtime.scratch import materialize

SERIES_KEYS = ("partner_id", "venue_id", "is_revolving")


def build_monthly_scorecard(fact_df: DataFrame) -> DataFrame:
    """Aggregate monthly metrics per partner and access rule, with month-over-month change and rank by check-ins."""
    has_capacity = F.col("capacity") > 0
    monthly_df = (
        fact_df.filter("partner_id IS NOT NULL")
        .withColumn("day_bit", F.expr("SHIFTLEFT(1L, DAY(local_date))"))
        .groupBy(
            F.trunc("local_date", "month").alias("month"), "partner_id", "is_revolving"
        )
        .agg(
            F.expr("BIT_COUNT(BIT_OR(day_bit))").cast("long").alias("active_days"),
            F.expr("BIT_COUNT(BIT_OR(IF(excess_usage > 0, day_bit, 0)))")
            .cast("long")
            .alias("over_capacity_days"),
            F.sum("total_checkins").alias("total_checkins"),
            F.sum("excess_usage").alias("excess_usage"),
            (
                F.sum(F.when(has_capacity, usage()))
                / F.sum(F.when(has_capacity, F.col("capacity")))
            ).alias("utilization"),
        )
    )
    month_window = Window.partitionBy("partner_id", "is_revolving").orderBy(
        F.expr("YEAR(month) * 12 + MONTH(month)")
    )
    prev_month_checkins = F.first("total_checkins").over(
        month_window.rangeBetween(-1, -1)
    )
    scorecard_df = materialize(
        monthly_df.withColumn(
            "checkins_change", F.col("total_checkins") - prev_month_checkins
        )
    )
    return with_rank(
        scorecard_df, ["month", "is_revolving"], "total_checkins", "month_rank"
    )


def rank_venues_by_utilization(fact_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` partner-venue allocations by utilization for each month and access rule.

    Spark applies the top-N limit within each task before shuffling for the ranking window.
    """
    monthly_df = (
        fact_df.filter(
            "venue_id IS NOT NULL AND partner_id IS NOT NULL AND capacity > 0"
        )
        .groupBy(F.trunc("local_date", "month").alias("month"), *SERIES_KEYS)
        .agg(
            F.count_distinct("local_date").alias("days"),
            (F.sum(usage()) / F.sum("capacity")).alias("utilization"),
            F.sum("excess_usage").alias("excess_usage"),
        )
    )
    rank_window = Window.partitionBy("month", "is_revolving").orderBy(
        F.desc("utilization"), "venue_id", "partner_id"
    )
    return monthly_df.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= top_n
    )


def find_excess_streaks(fact_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive over-capacity days for each (partner, venue) scope."""
    scope_keys = ["partner_id", "venue_id"]
    by_day = fact_df.filter("partner_id IS NOT NULL AND excess_usage > 0").groupBy(
        *scope_keys, "local_date"
    )
    aggs = F.sum("excess").alias("total_excess"), F.max("excess").alias("max_excess")
    return aggregate_consecutive_days(
        by_day.agg(F.max("excess_usage").alias("excess")),
        scope_keys,
        "local_date",
        *aggs
    )


def compute_weekly_trend(fact_df: DataFrame) -> DataFrame:
    """Compute rolling 7-day utilization and week-over-week usage change for each series and day."""
    series_window = date_ordered_window(SERIES_KEYS, "local_date")
    window_7d = series_window.rangeBetween(-6, 0)
    return build_daily_series(fact_df.filter("capacity > 0")).withColumns(
        {
            "days_7d": F.count("*").over(window_7d).cast("int"),
            "utilization_7d": F.sum("usage").over(window_7d)
            / F.sum("capacity").over(window_7d),
            "usage_change": F.col("usage")
            - F.first("usage").over(series_window.rangeBetween(-7, -7)),
        }
    )


def build_daily_series(fact_df: DataFrame) -> DataFrame:
    """Return the usage and minimum non-negative capacity per series and day, excluding null partner IDs."""
    return (
        fact_df.filter("partner_id IS NOT NULL")
        .groupBy("local_date", *SERIES_KEYS)
        .agg(
            F.max(usage()).alias("usage"),
            F.min(F.expr("IF(capacity >= 0, capacity, NULL)")).alias("capacity"),
        )
    )
