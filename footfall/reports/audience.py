"""Exact distinct visitor counts, which are not additive across days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.models.scoping import filter_checkins, join_policies, venue_partners
from footfall.operators.intersections import intersection_sizes
from footfall.operators.keyed import prepare_for_skew_join
from footfall.operators.series import date_ordered_window
from footfall.runtime.scratch import materialize


def build_usage_rollup(register: DataFrame, policies: DataFrame) -> DataFrame:
    """Roll up check-ins and distinct visitors by month, partner and venue.

    A venue with two partners counts toward both. To avoid double counting, the monthly and grand
    totals only include check-ins from the lowest `partner_id` for each venue and day.
    """
    venue_day_window = Window.partitionBy("venue_id", "policy_date_utc").orderBy(
        "partner_id"
    )
    partners = venue_partners(policies).withColumn(
        "is_first", F.row_number().over(venue_day_window) == 1
    )
    member_checkins = (
        join_policies(filter_checkins(register), partners)
        .groupBy(
            F.trunc("local_date", "month").alias("month"),
            "partner_id",
            "venue_id",
            "user_id",
        )
        .agg(F.count("*").alias("for_partner"), F.count_if("is_first").alias("once"))
    )
    rollup_totals = member_checkins.rollup("month", "partner_id", "venue_id").agg(
        F.expr("IF(GROUPING(partner_id) = 1, SUM(once), SUM(for_partner))").alias(
            "checkins"
        ),
        F.count_distinct("user_id").alias("visitors"),
    )
    # A rollup over empty input returns no rows, so add a zero row to guarantee a grand total.
    zero_total = register.sparkSession.sql("SELECT 0L AS checkins, 0L AS visitors")
    level_sql = """
        CASE WHEN month IS NULL THEN 'all' WHEN partner_id IS NULL THEN 'month'
             WHEN venue_id IS NULL THEN 'partner' ELSE 'venue' END
    """
    return (
        rollup_totals.unionByName(zero_total, allowMissingColumns=True)
        .groupBy(F.expr(level_sql).alias("level"), "month", "partner_id", "venue_id")
        .agg(F.sum("checkins").alias("checkins"), F.sum("visitors").alias("visitors"))
    )


def build_arrival_heatmap(register: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute check-ins, distinct visitors and check-in share by venue type, weekday and hour."""
    venue_types = policies.select(
        "policy_date_utc", "venue_id", "venue_type"
    ).distinct()
    hourly_counts = (
        join_policies(filter_checkins(register), venue_types)
        .groupBy(
            "venue_type",
            (F.weekday("local_date") + 1).alias("weekday"),
            F.hour("event_timestamp_local").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("checkins"),
            F.count_distinct("user_id").alias("visitors"),
        )
    )
    return hourly_counts.withColumn(
        "share",
        F.col("checkins") / F.sum("checkins").over(Window.partitionBy("venue_type")),
    )


def build_retention_cohorts(register: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute weekly retention per partner, with cohorts defined by the week of a member's first visit.

    Visits are first deduplicated by partner, member and week, so each window partition has at most one row per week.
    """
    visits = join_policies(
        filter_checkins(register).filter("user_id IS NOT NULL"),
        venue_partners(policies),
    )
    member_weeks = visits.select(
        "partner_id",
        "user_id",
        F.date_sub("local_date", F.weekday("local_date")).alias("week"),
    )
    return (
        member_weeks.distinct()
        .withColumn(
            "cohort_week",
            F.min("week").over(Window.partitionBy("partner_id", "user_id")),
        )
        .groupBy(
            "partner_id",
            "cohort_week",
            F.expr("INT(DATEDIFF(week, cohort_week) DIV 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("active_members"))
        .withColumn(
            "cohort_size",
            F.max("active_members").over(
                Window.partitionBy("partner_id", "cohort_week")
            ),
        )
        .select(
            "partner_id", "cohort_week", "weeks_since", "cohort_size", "active_members"
        )
        .withColumn("retention", F.col("active_members") / F.col("cohort_size"))
    )


def count_rolling_visitors(
    register: DataFrame, policies: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count first-time visitors and rolling distinct visitors for each partner and active day.

    `window_sizes` are in days. A visit counts until it leaves the trailing window or the member's next
    visit supersedes it. Each visit therefore emits one +1 and one -1 per window, regardless of window
    size, and a running sum of these deltas gives the distinct count.
    """
    member_key = ["partner_id", "user_id"]
    member_window = date_ordered_window(member_key, "local_date")
    member_days = (
        join_policies(
            filter_checkins(register).filter("user_id IS NOT NULL"),
            venue_partners(policies),
        )
        .select(*member_key, "local_date")
        .distinct()
        .withColumns(
            {
                "next_date": F.lead("local_date").over(member_window),
                "is_first": F.row_number().over(member_window) == 1,
            }
        )
    )
    # Span 0 marks the visit itself (+1); the other spans mark its expiry (-1).
    delta_exprs = [
        f"STRUCT({span} AS span, LEAST(DATE_ADD(local_date, {span}), next_date) AS day)"
        for span in (0, *window_sizes)
    ]
    net_deltas = {
        f"visitors_{span}d": F.expr(f"COUNT_IF(span = 0) - COUNT_IF(span = {span})")
        for span in window_sizes
    }
    daily_deltas = (
        member_days.select(
            "partner_id", "is_first", F.inline(F.array(*map(F.expr, delta_exprs)))
        )
        .groupBy(F.col("day").alias("local_date"), "partner_id")
        .agg(
            *[delta.alias(name) for name, delta in net_deltas.items()],
            F.expr("COUNT_IF(span = 0 AND is_first)").alias("first_time_visitors"),
            F.expr("BOOL_OR(span = 0)").alias("is_active"),
        )
    )
    running_totals = {
        name: F.sum(name).over(date_ordered_window(["partner_id"], "local_date"))
        for name in net_deltas
    }
    return (
        daily_deltas.withColumns(running_totals).filter("is_active").drop("is_active")
    )


def compute_audience_overlap(register: DataFrame) -> DataFrame:
    """Compute audience sizes, intersection size and Jaccard index for each venue pair that shares a visitor."""
    audiences = materialize(
        filter_checkins(register).select("venue_id", "user_id").dropna().distinct()
    )
    audience_sizes = prepare_for_skew_join(audiences.groupBy("venue_id").count())
    return (
        intersection_sizes(audiences, "venue_id", "user_id")
        .join(audience_sizes.toDF("a", "visitors_a"), "a")
        .join(audience_sizes.toDF("b", "visitors_b"), "b")
        .selectExpr(
            "a AS venue_a",
            "b AS venue_b",
            "visitors_a",
            "visitors_b",
            "shared AS shared_visitors",
            "shared / (visitors_a + visitors_b - shared) AS jaccard",
        )
    )
