"""Daily check-in forecast: a venue's exponentially weighted weekly total times its day-of-week share.

Both components are computed from sums, so all venues are fitted in one aggregation, and days
without check-ins count as 0 without gap filling.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.models.traffic import VENUE_DAY_KEY, daily_checkins
from footfall.runtime.scratch import materialize

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.8

# Pseudo-count of check-ins used to shrink a venue's day-of-week shares towards the pooled shares of all venues.
PRIOR_CHECKINS = 50


def forecast_checkins(
    register: DataFrame, train_start: date, train_end: date, horizon_days: int = 14
) -> DataFrame:
    """Train on an inclusive range of local dates and forecast the next `horizon_days` for each venue in it.

    The result has `predicted_checkins`, `actual_checkins` (0 where the register has none) and
    `naive_checkins`, a seasonal naive baseline that repeats the last training week.
    """
    forecast_end = train_end + timedelta(horizon_days)
    events = register.filter(
        F.col("event_date_local").between(train_start, forecast_end)
        & F.col("venue_id").isNotNull()
    )
    daily_counts = materialize(daily_checkins(events))
    age_in_weeks = F.floor(F.datediff(F.lit(train_end), "local_date") / 7)
    train_df = daily_counts.filter(F.col("local_date") <= train_end).withColumn(
        "age", age_in_weeks
    )

    # Closed-form geometric sum of the weights of all weeks since the venue's first training week.
    total_weight = (1 - F.pow(WEEKLY_DECAY, F.max("age") + 1)) / (1 - WEEKLY_DECAY)
    venue_stats = train_df.groupBy("venue_id").agg(
        (F.sum(F.col("checkins") * F.pow(WEEKLY_DECAY, "age")) / total_weight).alias(
            "weekly_level"
        ),
        F.sum("checkins").alias("total"),
        _sum_by_weekday(F.col("checkins")).alias("own"),
        _sum_by_weekday(F.expr("IF(age = 0, checkins, 0)")).alias("last_week"),
    )
    pooled_shares = train_df.agg(
        F.transform(
            _sum_by_weekday(F.col("checkins")), lambda count: count / F.sum("checkins")
        )
    )

    weekday = F.weekday("local_date")
    share = (F.get("own", weekday) + PRIOR_CHECKINS * F.get("pooled", weekday)) / (
        F.col("total") + PRIOR_CHECKINS
    )
    return (
        venue_stats.withColumn("pooled", pooled_shares.scalar())
        .withColumn(
            "local_date",
            F.explode(F.sequence(F.lit(train_end + timedelta(1)), F.lit(forecast_end))),
        )
        .join(
            daily_counts.filter(F.col("local_date") > train_end),
            list(VENUE_DAY_KEY),
            "left",
        )
        .select(
            "venue_id",
            "local_date",
            F.coalesce("checkins", F.lit(0)).alias("actual_checkins"),
            F.get("last_week", weekday).alias("naive_checkins"),
            (F.col("weekly_level") * share).alias("predicted_checkins"),
        )
    )


def _sum_by_weekday(count: Column) -> Column:
    return F.array(
        *[
            F.sum(F.when(F.weekday("local_date") == weekday, count).otherwise(0))
            for weekday in range(7)
        ]
    )
