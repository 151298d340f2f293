"""K-means clustering of venues by their distribution of check-ins across local hours."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models.scoping import filter_checkins
from footfall.runtime.scratch import materialize
from footfall.runtime.session import run_concurrently

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)

_HOURS = range(24)


def cluster_venues(
    register: DataFrame, num_clusters: int = 6, min_checkins: int = 30
) -> DataFrame:
    """Return the cluster and distance to its centroid for each venue with at least `min_checkins` check-ins."""
    profiles = materialize(
        _build_arrival_profiles(register).filter(F.col("checkins") >= min_checkins)
    )
    assignments = _assign_clusters(profiles, num_clusters)
    mean_profile = F.array(*[F.expr(f"AVG(profile[{hour}])") for hour in _HOURS])
    centroids = assignments.groupBy("cluster_id").agg(mean_profile.alias("mean"))
    distance_sql = "SQRT(AGGREGATE(ZIP_WITH(profile, mean, (a, b) -> POW(a - b, 2)), 0D, (sum, square) -> sum + square))"
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "venue_id",
        "checkins",
        "busiest_hour",
        "cluster_id",
        f"{distance_sql} AS distance",
    )


def _build_arrival_profiles(register: DataFrame) -> DataFrame:
    checkins = (
        filter_checkins(register)
        .select("venue_id", F.hour("event_timestamp_local").alias("hour"))
        .dropna()
    )
    hourly_counts = F.array(*[F.expr(f"COUNT_IF(hour = {hour})") for hour in _HOURS])
    return (
        checkins.groupBy("venue_id")
        .agg(F.count("*").alias("checkins"), hourly_counts.alias("by_hour"))
        .selectExpr(
            "venue_id",
            "checkins",
            "CAST(ARRAY_POSITION(by_hour, ARRAY_MAX(by_hour)) - 1 AS INT) AS busiest_hour",
            "TRANSFORM(by_hour, count -> count / checkins) AS profile",
        )
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    # Spark's block solver fails if there are fewer distinct profiles than clusters.
    estimators = [
        KMeans(k=num_clusters, seed=seed, solver="row", predictionCol="cluster_id")
        for seed in SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *[partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
