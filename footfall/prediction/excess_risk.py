"""Logistic regression on trailing usage features to predict the probability that a day exceeds capacity."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.measures import usage
from footfall.models.fact import FACT_KEY
from footfall.operators.series import date_ordered_window
from footfall.reports.utilization import SERIES_KEYS
from footfall.runtime.scratch import materialize

RECENT_DAYS = 28
RECENT_WEEKS = 8


def predict_excess(fact: DataFrame, holdout_from: date) -> DataFrame:
    """Train on fact rows before the local date `holdout_from` and return `risk` and `exceeded` for the holdout rows.

    Rows without a positive capacity are not scored, but their usage feeds the features of later days.
    """
    examples = materialize(_with_features(fact).filter("capacity > 0")).withColumn(
        "vector", array_to_vector("features")
    )
    train_df = examples.filter(F.col("local_date") < holdout_from)
    holdout_df = examples.filter(F.col("local_date") >= holdout_from)
    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("exceeded")
    ).first()
    if 0 < positive_count < train_count:
        estimator = LogisticRegression(
            featuresCol="vector", regParam=0.01, maxIter=20, tol=1e-4
        )
        model = estimator.fit(
            train_df.withColumn("label", F.col("exceeded").cast("double"))
        )
        scored_df = model.transform(holdout_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # Fall back to the Laplace-smoothed base rate when the training set is empty or has only one class.
        scored_df = holdout_df.withColumn(
            "risk", F.lit((positive_count + 1) / (train_count + 2))
        )
    return scored_df.select(*FACT_KEY, "capacity", "exceeded", "risk")


def _with_features(fact: DataFrame) -> DataFrame:
    """Build the features and label. All window frames end before the row's date to avoid target leakage."""
    recent_window = date_ordered_window(SERIES_KEYS, "local_date").rangeBetween(
        -RECENT_DAYS, -1
    )
    weekday_window = date_ordered_window(
        [*SERIES_KEYS, F.weekday("local_date")], "local_date"
    ).rangeBetween(-7 * RECENT_WEEKS, -1)
    features = [
        _capacity_pressure(recent_window),
        _capacity_pressure(weekday_window),
        F.avg(F.expr("IF(capacity > 0, IF(excess_usage > 0, 1, 0), NULL)")).over(
            recent_window
        ),
        F.count("*").over(recent_window) == 0,
        F.weekday("local_date") >= 5,
        F.log("capacity"),
        F.col("is_revolving"),
    ]
    imputed = F.array(
        *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    )
    return fact.select(
        *FACT_KEY,
        "capacity",
        F.expr("excess_usage > 0").alias("exceeded"),
        imputed.alias("features")
    )


def _capacity_pressure(lookback_window: WindowSpec) -> Column:
    """Return the scaled difference between historical usage and the current row's capacity.

    Square roots stabilize the variance across small and large counts, and tanh bounds the result
    so that outlier capacities do not dominate the fit.
    """
    mean_sqrt_usage = F.avg(F.sqrt(F.greatest(usage(), F.lit(0)))).over(lookback_window)
    return F.tanh((mean_sqrt_usage - F.sqrt(F.greatest("capacity", F.lit(0)))) / 2)
