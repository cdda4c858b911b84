"""Clustering of stations by seasonal flow profile, such as snow-fed or rain-fed."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import (
    with_columns_no_pushdown,
    materialize,
    repartition_for_compute,
)
from gaugeflow.functions.arrays import array_median, array_sum
from gaugeflow.models.anomalies import group_by_month_of_year, non_negative_series


def compute_flow_profiles(years: DataFrame, min_values: int = 5) -> DataFrame:
    """Compute twelve monthly medians, normalized to sum to 1, for each station with `min_values` in every month."""
    seasons_df = with_columns_no_pushdown(
        non_negative_series(years), seasons=group_by_month_of_year("series")
    )
    eligible_df = seasons_df.filter(
        F.forall("seasons", lambda values: F.size(values) >= min_values)
    )
    medians_df = with_columns_no_pushdown(
        eligible_df, medians=F.transform("seasons", array_median)
    )
    nonzero_df = medians_df.withColumn("total", array_sum("medians")).filter(
        "total > 0"
    )
    profile = F.transform("medians", lambda median: median / F.col("total"))
    return nonzero_df.select("station_id", profile.alias("profile"))


def cluster_flow_regimes(
    years: DataFrame, n_regimes: int = 4, seed: int = 1
) -> DataFrame:
    """Add a k-means `cluster_id` to the output of `compute_flow_profiles`. Clusters are numbered by peak month.

    K-means initialization samples within partitions, so partitioning and row order are fixed for reproducibility.
    """
    profiles_df = materialize(
        repartition_for_compute(
            compute_flow_profiles(years), F.hash("station_id")
        ).sortWithinPartitions("station_id")
    )
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster_id", F.lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector(F.col("profile")))
    model = KMeans(k=n_regimes, seed=seed, maxIter=200, tol=1e-7).fit(features_df)
    sort_keys = [
        (centroid.argmax(), centroid.tolist()) for centroid in model.clusterCenters()
    ]
    cluster_id = F.get(
        F.lit([sorted(sort_keys).index(key) for key in sort_keys]), "prediction"
    )
    return model.transform(features_df).select(
        "station_id", "profile", cluster_id.alias("cluster_id")
    )
