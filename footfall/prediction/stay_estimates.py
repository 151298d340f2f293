"""Stay duration estimates for visits with no leave event.

Duration depends far more on the venue type than on the member or the hour, and the median
minimizes absolute error. The estimate is therefore the venue's median stay, shrunk towards the
global median for venues with few visits.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import to_local
from footfall.models.visits import filter_closed_visits
from footfall.operators.lookup import join_lookup
from footfall.runtime.scratch import materialize

# Weight of the global median, as a pseudo-count of visits.
PRIOR_VISITS = 2

# Fallback estimate when there is no training data.
DEFAULT_STAY_SECONDS = 2 * 60 * 60


def estimate_stays(visits: DataFrame, holdout_from: date) -> DataFrame:
    """Estimate durations for all open visits and for holdout visits entered on or after local date `holdout_from`."""
    is_holdout = to_local("entered_at").cast("date") >= holdout_from
    columns = ("enter_id", "user_id", "venue_id", "stay_seconds")
    visits = materialize(
        visits.select(
            *columns, (is_holdout | F.col("left_at").isNull()).alias("to_estimate")
        )
    )
    estimates = _with_estimate(
        visits.filter("to_estimate"), learning=visits.filter("NOT to_estimate")
    )
    return estimates.select(*columns, "estimated_seconds")


def impute_missing_leaves(visits: DataFrame) -> DataFrame:
    """Impute `left_at` for open visits as the earlier of the estimated leave time and `next_seen_at`.

    For a duplicate scan, the cap ends the first visit when the second begins, so the member is not double-counted.
    """
    visits = materialize(visits)
    estimates = _with_estimate(
        visits.filter("left_at IS NULL"), learning=filter_closed_visits(visits)
    )
    estimated_left_at = F.col("entered_at") + F.make_dt_interval(
        secs=F.floor("estimated_seconds")
    )
    imputed_visits = estimates.withColumn(
        "left_at", F.least(estimated_left_at, "next_seen_at")
    )
    return filter_closed_visits(visits).unionByName(
        imputed_visits.drop("estimated_seconds")
    )


def _with_estimate(visits: DataFrame, learning: DataFrame) -> DataFrame:
    median = F.percentile_approx("stay_seconds", 0.5, 1000)
    venue_stats = learning.groupBy("venue_id").agg(
        F.count("*").alias("visits"), median.alias("venue_median")
    )
    global_median = F.coalesce(
        learning.agg(median).scalar(), F.lit(DEFAULT_STAY_SECONDS)
    )
    smoothed_median = F.expr(
        f"(visits * venue_median + {PRIOR_VISITS} * overall) / (visits + {PRIOR_VISITS})"
    )
    return (
        join_lookup(visits, venue_stats, ["venue_id"], "enter_id", "left")
        .withColumn("overall", global_median)
        .select(
            *visits.columns,
            F.coalesce(smoothed_median, "overall").alias("estimated_seconds"),
        )
    )
