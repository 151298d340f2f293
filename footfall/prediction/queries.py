"""Prediction queries that run on a directory of input tables or a warehouse.

`holdout_from` is the first local date excluded from training.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.models.inputs import InputTables
from footfall.models.visits import pair_visits
from footfall.prediction.arrival_profiles import cluster_venues
from footfall.prediction.checkin_forecast import forecast_checkins
from footfall.prediction.excess_risk import predict_excess
from footfall.prediction.stay_estimates import estimate_stays, impute_missing_leaves
from footfall.reports.presence import compute_daily_peaks

HOLDOUT_FROM = date(2024, 2, 26)


def forecast_daily_checkins(
    spark: SparkSession,
    data_dir: str,
    holdout_from: date = HOLDOUT_FROM,
    learning_weeks: int = 12,
) -> DataFrame:
    """Forecast two weeks of daily check-ins per venue, alongside actuals and a seasonal naive baseline."""
    train_start = holdout_from - timedelta(weeks=learning_weeks)
    train_end = holdout_from - timedelta(days=1)
    return forecast_checkins(
        InputTables(spark, data_dir).register, train_start, train_end
    )


def over_capacity_risk(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return the day-ahead probability that a venue or shared pool exceeds capacity, with the actual outcome."""
    return predict_excess(InputTables(spark, data_dir).fact, holdout_from)


def missing_leave_estimates(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Estimate stay durations for visits with no leave event and for holdout visits with a known duration."""
    return estimate_stays(
        pair_visits(InputTables(spark, data_dir).register), holdout_from
    )


def estimated_peak_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's daily peak occupancy after imputing missing leave times.

    The fact table counts open visits as present until midnight, while using only closed visits omits them.
    """
    return compute_daily_peaks(
        impute_missing_leaves(
            pair_visits(InputTables(spark, data_dir).register, with_next_seen=True)
        )
    )


def venue_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group venues into six clusters with similar hourly arrival profiles, and therefore similar peak times."""
    return cluster_venues(InputTables(spark, data_dir).register)
