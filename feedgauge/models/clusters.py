"""Cluster users by their feed and messenger usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    count_distinct,
    log1p,
    sqrt,
    var_pop,
)

from feedgauge.functions.periods import to_utc_date
from feedgauge.operators.events import filter_valid_time_and_user
from feedgauge.operators.measures import APP_BUCKET_SPEC
from feedgauge.scratch import checkpoint

USAGE_FEATURES = ("active_days", "views", "likes", "messages_sent")

# K-means has converged when no centroid moves by more than this fraction of the points' overall standard deviation.
_TOLERANCE = 1e-3


def usage_clusters(
    events: DataFrame, n_clusters: int = 5, n_restarts: int = 3
) -> DataFrame:
    """Return each user's usage counts and k-means `cluster`, numbered from lowest to highest usage.

    The features are the `log1p` of each count. Centroids are fitted on the distinct feature vectors, weighted by user
    count, and each user is assigned to the nearest. With fewer distinct vectors than clusters, each is its own cluster.
    """
    usage_df = checkpoint(
        filter_valid_time_and_user(events)
        .groupBy("user_id")
        .agg(
            count_distinct(to_utc_date("time")).alias("active_days"),
            *APP_BUCKET_SPEC.row_counts()
        )
        .select("user_id", *USAGE_FEATURES)
    )
    feature_cols = [log1p(name) for name in USAGE_FEATURES]
    points_df = checkpoint(
        usage_df.groupBy(*USAGE_FEATURES)
        .agg(count("*").alias("users"))
        .sortWithinPartitions(*USAGE_FEATURES)
    )
    return usage_df.withColumn(
        "cluster",
        _nearest_centroid(
            feature_cols,
            sorted(
                _fit_centroids(points_df, feature_cols, n_clusters, n_restarts), key=sum
            ),
        ),
    )


def _fit_centroids(
    points_df: DataFrame, feature_cols: list[Column], n_clusters: int, n_restarts: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost fit. With at most `n_clusters` points, the points are the exact optimum."""
    n_points, total_std = points_df.agg(
        count("*"), sqrt(sum(map(var_pop, feature_cols)))
    ).first()
    if n_points <= n_clusters:
        return [
            list(centroid)
            for centroid in points_df.select(feature_cols).take(n_clusters)
        ]
    k_means = KMeans(
        k=n_clusters,
        weightCol="users",
        initSteps=n_clusters,
        maxIter=100,
        tol=_TOLERANCE * total_std,
    )
    features_df = points_df.withColumn(
        "features", array_to_vector(array(*feature_cols))
    )
    models = (k_means.setSeed(seed).fit(features_df) for seed in range(n_restarts))
    return [
        centroid.tolist()
        for centroid in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]


def _nearest_centroid(
    feature_cols: list[Column], centroids: list[list[float]]
) -> Column:
    squared_distances = (
        sum(F.pow(feature - coord, 2) for feature, coord in zip(feature_cols, centroid))
        for centroid in centroids
    )
    distance_array = array(*squared_distances).cast("array<double>")
    return array_position(distance_array, array_min(distance_array)) - 1
