"""Clustering of zones by their hour-of-day pickup distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    lit,
    reduce,
    transform,
    zip_with,
)

from meterlake.columns import PICKUP, PICKUP_ZONE
from meterlake.functions.measures import TRIP_COUNT
from meterlake.scratch import materialize

_N_RESTARTS = 3
_MAX_RESTARTS = 20


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the 24 hourly pickup shares and peak_hour of each zone with at least `min_trips`."""
    hourly_counts = array(*(count_if(col("hour") == hour) for hour in range(24)))
    return (
        trips.select(PICKUP_ZONE, F.hour(PICKUP).alias("hour"))
        .dropna()
        .groupBy(PICKUP_ZONE)
        .agg(F.count("*").alias(TRIP_COUNT), hourly_counts.alias("counts"))
        .filter(col(TRIP_COUNT) >= min_trips)
        .select(
            PICKUP_ZONE,
            TRIP_COUNT,
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col(TRIP_COUNT)).alias("profile"),
        )
    )


def cluster_zones(trips: DataFrame, k: int = 4, min_trips: int = 30) -> DataFrame:
    """Return each zone's k-means cluster_id and its squared_distance from the centroid."""
    profiles_df = materialize(build_hourly_profiles(trips, min_trips))
    k = min(k, profiles_df.select("profile").distinct().count())
    if k < 2:
        single_cluster_cols = {"cluster_id": lit(0), "squared_distance": lit(0.0)}
        return profiles_df.drop("profile").withColumns(single_cluster_cols)
    features_df = profiles_df.withColumn("features", array_to_vector(col("profile")))
    model = _fit_kmeans_with_restarts(features_df, k)
    centroid = lit([center.tolist() for center in model.clusterCenters()])[
        col("cluster_id")
    ]
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    squared_distance = reduce(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    clustered_df = model.transform(features_df).withColumn(
        "squared_distance", squared_distance
    )
    return clustered_df.drop("profile", "features")


def _fit_kmeans_with_restarts(features_df: DataFrame, k: int) -> KMeansModel:
    """Return the best of several runs, as k-means can hit local optima or leave clusters empty."""

    def get_sort_key(model: KMeansModel) -> tuple[int, float]:
        return (
            k - sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        )

    estimator = KMeans(k=k, tol=1e-12, maxIter=1000, predictionCol="cluster_id")
    candidates = []
    for seed in range(_MAX_RESTARTS):
        model = estimator.setSeed(seed).fit(features_df)
        candidates.append((get_sort_key(model), seed, model))
        (num_empty_clusters, _), _, best_model = min(candidates)
        if len(candidates) >= _N_RESTARTS and not num_empty_clusters:
            break
    return best_model
