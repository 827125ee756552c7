"""Cluster brands by their seasonal sales profile using k-means.

Each iteration is one aggregation that collects only the cluster means to the driver. MLlib's
k-means is avoided because its initialization depends on partitioning and it can leave clusters empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import period_to_month
from forecourt.functions.numbers import array_literal, array_sum
from forecourt.runtime.scratch import materialize

# Floating-point tolerance: profiles closer than this are treated as equal.
_EPSILON = 1e-12

Centroids = list[list[float]]


def build_seasonal_profiles(sales_df: DataFrame) -> DataFrame:
    """Return ``profile`` and ``peak_month`` for brands with sales and all twelve calendar months.

    A profile is the brand's mean quantity for each calendar month, normalized to sum to 1.
    """
    month = period_to_month(F.col("period"))
    monthly_means = [
        F.avg(F.when(month == month_number, F.col("quantity")))
        for month_number in range(1, 13)
    ]
    return (
        sales_df.groupBy("make")
        .agg(F.array(*monthly_means).alias("means"))
        .withColumn("year_units", array_sum(F.col("means")))
        .filter(F.col("year_units") > 0)
        .select(
            "make",
            F.array_position("means", F.array_max("means")).alias("peak_month"),
            F.transform("means", lambda mean: mean / F.col("year_units")).alias(
                "profile"
            ),
        )
    )


def cluster_seasonal_profiles(
    sales_df: DataFrame, num_clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Return each brand's zero-based ``segment`` and ``distance`` to the segment's mean profile.

    Fitting converges when the fraction of brands that would be reassigned is at most ``tolerance``.
    """
    profiles_df = materialize(build_seasonal_profiles(sales_df))
    centroids = _seed_centroids(profiles_df, [], num_clusters)
    means, _ = _update_centroids(profiles_df, centroids, centroids)
    while True:
        next_centroids = _seed_centroids(profiles_df, means, len(centroids))
        next_means, reassigned_fraction = _update_centroids(
            profiles_df, next_centroids, centroids
        )
        if len(means) == len(centroids) and reassigned_fraction <= tolerance:
            break
        centroids, means = next_centroids, next_means

    cluster_mean = _centroids_literal(means)[F.col("segment")]
    return profiles_df.withColumn("segment", _find_nearest_centroid(centroids)).select(
        "make",
        "peak_month",
        "segment",
        _euclidean_distance(cluster_mean).alias("distance"),
    )


def _seed_centroids(
    profiles_df: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Add k-means++ seeds until there are ``num_clusters`` or no distinct profiles remain.

    Weighted sampling picks the row with the smallest exponential variate. Hashes replace random
    numbers to keep the sample deterministic.
    """
    while len(centroids) < num_clusters:
        min_distance = F.coalesce(
            F.array_min(
                F.transform(_centroids_literal(centroids), _euclidean_distance)
            ),
            F.lit(1.0),
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64("make", F.lit(len(centroids))), 12) + 1
        ) / 2**52
        sampling_key = -F.log(uniform) / F.pow("gap", 2)
        candidates_df = profiles_df.withColumn("gap", min_distance).filter(
            F.col("gap") > _EPSILON
        )
        sampled_profile = candidates_df.agg(F.min_by("profile", sampling_key)).first()[
            0
        ]
        if sampled_profile is None:
            break
        centroids = [*centroids, sampled_profile]
    return centroids


def _update_centroids(
    profiles_df: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> tuple[Centroids, float]:
    """Return the means of the non-empty clusters and the fraction of brands reassigned."""
    clusters = (
        profiles_df.withColumns(
            {
                "segment": _find_nearest_centroid(centroids),
                "former": _find_nearest_centroid(previous_centroids),
            }
        )
        .groupBy("segment")
        .agg(
            F.array(*[F.avg(F.col("profile")[index]) for index in range(12)]).alias(
                "mean"
            ),
            F.count("*").alias("brands"),
            F.count_if(F.col("segment") != F.col("former")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(cluster.moved for cluster in clusters) / max(
        1, sum(cluster.brands for cluster in clusters)
    )
    return [cluster.mean for cluster in sorted(clusters)], reassigned_fraction


def _find_nearest_centroid(centroids: Centroids) -> Column:
    distances = F.transform(
        _centroids_literal(centroids),
        lambda c: F.rint(_euclidean_distance(c) / _EPSILON),
    )
    return F.array_position(distances, F.array_min(distances)) - 1


def _euclidean_distance(centre: Column) -> Column:
    return F.sqrt(
        array_sum(F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b)))
    )


def _centroids_literal(centroids: Centroids) -> Column:
    return array_literal(centroids, "array<array<double>>")
