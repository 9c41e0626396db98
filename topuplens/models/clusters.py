"""K-means clustering of provinces by daily load profile (share of orders per hour of day).

Profiles stay distributed; only the centroids are collected. Unlike MLlib's k-means, this
implementation is deterministic, independent of partitioning, and never returns an empty cluster.
"""

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import hour_of_day
from topuplens.operators.orders import filter_valid_request_times
from topuplens.sources.inputs import read_orders
from topuplens.workspace import truncate_lineage

MIN_ORDERS_PER_PROFILE = 20
CONVERGENCE_TOLERANCE = 1e-12
MAX_ITERATIONS = 1000

Centroids = list[list[float]]


def cluster_by_load(orders: DataFrame, clusters: int) -> DataFrame:
    """Return each province's cluster and centroid distance, numbering clusters by lowest `p_code`."""
    provinces = truncate_lineage(_build_load_profiles(orders))
    profiles = provinces.filter("profile IS NOT NULL")
    centroids = _seed_centroids(profiles, [], clusters)
    if not centroids:
        return provinces.selectExpr(
            "p_code", "total", "int(NULL) AS cluster_no", "double(NULL) AS distance"
        )
    for _ in range(MAX_ITERATIONS):
        new_centroids = _compute_centroids(profiles, centroids)
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) < CONVERGENCE_TOLERANCE
        ):
            break
        centroids = _seed_centroids(profiles, new_centroids, len(centroids))
    else:
        raise RuntimeError(f"the clusters have not settled in {MAX_ITERATIONS} rounds")
    return _with_nearest_centroid(provinces, centroids).select(
        "p_code", "total", "cluster_no", "distance"
    )


def _build_load_profiles(orders: DataFrame) -> DataFrame:
    hourly_shares = "transform(sequence(0, 23), h -> ifnull(hours[h], 0) / total)"
    return (
        orders.filter("p_code IS NOT NULL")
        .groupBy("p_code", hour_of_day("request_ts").alias("hour_no"))
        .agg(*named_exprs(orders="count(*)"))
        .groupBy("p_code")
        .agg(
            *named_exprs(
                total="sum(orders)",
                hours="map_from_entries(collect_list((hour_no, orders)))",
            )
        )
        .selectExpr(
            "p_code",
            "total",
            f"if(total >= {MIN_ORDERS_PER_PROFILE}, {hourly_shares}, NULL) AS profile",
        )
    )


def _with_nearest_centroid(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square))"
    return (
        profiles.withColumn(
            "centres", F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
        )
        .selectExpr("*", f"transform(centres, centre -> {distance}) AS distances")
        .selectExpr(
            *profiles.columns,
            "int(array_position(distances, array_min(distances))) - 1 AS cluster_no",
            "array_min(distances) AS distance",
        )
    )


def _seed_centroids(
    profiles: DataFrame, centroids: Centroids, clusters: int
) -> Centroids:
    """Add centroids farthest-first until there are `clusters` of them or no distinct profiles remain.

    Squared distance is weighted by order count so that noisy, low-volume provinces do not dominate.
    """
    centroids = list(centroids)
    while len(centroids) < clusters:
        scored = (
            _with_nearest_centroid(profiles, centroids)
            if centroids
            else profiles.selectExpr("*", "1 AS distance")
        )
        candidates = scored.filter("distance > 0").orderBy(
            F.expr("-total * pow(distance, 2)"), "p_code"
        )
        if (seed := candidates.first()) is None:
            break
        centroids.append(seed.profile)
    return centroids


def _compute_centroids(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Return the mean profile of each non-empty cluster, ordered by its lowest `p_code`.

    Shares are summed as decimals so that the means do not depend on summation order.
    """
    hourly_means = (
        _with_nearest_centroid(profiles, centroids)
        .selectExpr("cluster_no", "p_code", "posexplode(profile) AS (hour_no, share)")
        .groupBy("cluster_no", "hour_no")
        .agg(
            *named_exprs(
                lowest="min(p_code)",
                mean="double(sum(cast(share AS decimal(18, 17)))) / count(*)",
            )
        )
        .select("lowest", "hour_no", "mean")
        .collect()
    )
    means = [row.mean for row in sorted(hourly_means)]
    return [means[start : start + 24] for start in range(0, len(means), 24)]


def province_load_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster provinces by daily load profile for capacity and maintenance planning."""
    return cluster_by_load(
        filter_valid_request_times(read_orders(spark, data_dir)), clusters
    )
