"""Cluster zones by hourly pickup distribution using MLlib k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.concurrency import run_concurrently
from curbflow.functions.clock import hour_of_day
from curbflow.scratch import checkpoint

HOURS = range(24)

# K-means only finds a local optimum, so try several initializations and run each to full convergence.
STARTS = 4
MAX_ITERATIONS = 300


def daily_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's trip count, peak hour (earliest on ties) and ``profile`` of 24 hourly shares."""
    hourly_counts_sql = ", ".join(
        f"sum(IF(hour_of_day = {hour}, count, 0))" for hour in HOURS
    )
    return (
        trips.groupBy("pickup_zone_id", hour_of_day())
        .count()
        .groupBy("pickup_zone_id")
        .agg(
            F.sum("count").alias("trip_count"),
            F.expr(f"array({hourly_counts_sql}) AS by_hour"),
        )
        .selectExpr(
            "pickup_zone_id",
            "trip_count",
            "CAST(array_position(by_hour, array_max(by_hour)) - 1 AS INT) AS peak_hour",
            "transform(by_hour, trips -> trips / trip_count) AS profile",
        )
    )


def cluster_zones(trips: DataFrame, num_clusters: int = 4, seed: int = 42) -> DataFrame:
    """Return each pickup zone's peak hour, cluster and distance to the cluster centroid.

    Clusters are numbered in order of their minimum zone ID. The number of clusters is capped by the number of
    distinct profiles.
    """
    profiles = checkpoint(daily_profiles(trips))
    if profiles.select("profile").distinct().count() <= num_clusters:
        labelled = profiles.withColumn("label", F.col("profile"))
    else:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        labelled = _fit_best_model(features_df, num_clusters, seed).transform(
            features_df
        )

    cluster_window = Window.partitionBy("label")
    squared_distance = " + ".join(
        f"pow(profile[{h}] - avg(profile[{h}]) OVER (PARTITION BY label), 2)"
        for h in HOURS
    )
    assignments = checkpoint(
        labelled.select(
            "pickup_zone_id",
            "trip_count",
            "peak_hour",
            F.min("pickup_zone_id").over(cluster_window).alias("cluster_id"),
            F.expr(f"sqrt({squared_distance}) AS centre_distance"),
        )
    )
    min_zone_ids = sorted(
        row.cluster_id
        for row in assignments.filter("pickup_zone_id = cluster_id").collect()
    )
    return assignments.replace(
        {zone_id: i for i, zone_id in enumerate(min_zone_ids)}, subset="cluster_id"
    )


def _fit_best_model(
    features_df: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    """Fit several models and return the one with the fewest empty clusters, breaking ties by lowest training cost."""

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        kmeans = KMeans(
            predictionCol="label",
            k=num_clusters,
            seed=seed + seed_offset,
            tol=0.0,
            maxIter=MAX_ITERATIONS,
        )
        model = kmeans.fit(features_df)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"The clusters have not settled after {MAX_ITERATIONS} iterations."
            )
        return model

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    return max(
        run_concurrently(features_df.sparkSession, fit_kmeans, range(STARTS)),
        key=score_model,
    )
