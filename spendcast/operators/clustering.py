"""Deterministic k-means clustering that never returns empty clusters."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from spendcast.functions.sql import literal, named_columns
from spendcast.sources.staging import materialize_with_metrics

_SEED = 1
_POINTS_PER_TASK = 200_000
_MOST_STEPS = 100
# Clustering has converged once at most this fraction of the rows would be reassigned.
_REASSIGNMENT_TOLERANCE = 0.01

Point = list[float]


def cluster_points(df: DataFrame, dimensions: int, clusters: int) -> DataFrame:
    """Cluster the ``point`` arrays, adding ``cluster_id`` and the squared ``distance`` to the cluster mean.

    Spark ML fits the initial centroids on the deduplicated, sorted points, so the seed determines the result. It
    may return too few centroids or stop early, so missing ones are then added and all are refined. The result has
    fewer clusters than requested only if there are too few distinct points.
    """
    df, metrics = materialize_with_metrics(df, points="count(*)")
    if not metrics["points"]:
        return df.selectExpr("*", "0 AS cluster_id", "0D AS distance")
    num_partitions = math.ceil(metrics["points"] / _POINTS_PER_TASK)
    sorted_df = (
        df.groupBy("point")
        .count()
        .repartition(num_partitions, "point")
        .sortWithinPartitions("point")
    )
    features_df = sorted_df.withColumn("features", array_to_vector("point"))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=clusters,
        weightCol="count",
        solver="row",
        seed=_SEED,
        maxIter=_MOST_STEPS,
        tol=1e-3,
    )
    centroids = sorted(
        centroid.tolist() for centroid in kmeans.fit(features_df).clusterCenters()
    )

    means, _ = _update_centroids(df, centroids, centroids, dimensions)
    for _ in range(_MOST_STEPS):
        next_centroids = means + (
            _find_farthest_point(df, means) if len(means) < clusters else []
        )
        next_means, num_reassigned = _update_centroids(
            df, next_centroids, centroids, dimensions
        )
        if (
            len(next_centroids) == len(means) == len(centroids)
            and num_reassigned <= _REASSIGNMENT_TOLERANCE * metrics["points"]
        ):
            break
        centroids, means = next_centroids, next_means
    else:
        raise ArithmeticError(
            f"the clusters have not settled after {_MOST_STEPS} steps"
        )
    return df.selectExpr(
        "*", f"{_nearest_centroid_sql(centroids)} AS cluster_id"
    ).selectExpr("*", f"{_squared_distances_sql(means)}[cluster_id] AS distance")


def _squared_distances_sql(centroids: list[Point]) -> str:
    centroid_literals = ", ".join(
        f"array({', '.join(map(literal, centroid))})" for centroid in centroids
    )
    squared_diffs = "zip_with(point, centre, (x, y) -> (x - y) * (x - y))"
    return f"transform(array({centroid_literals}), centre -> aggregate({squared_diffs}, 0D, (sum, square) -> sum + square))"


def _nearest_centroid_sql(centroids: list[Point]) -> str:
    return f"array_min(transform({_squared_distances_sql(centroids)}, (gap, place) -> struct(gap, place))).place"


def _update_centroids(
    df: DataFrame,
    centroids: list[Point],
    previous_centroids: list[Point],
    dimensions: int,
) -> tuple[list[Point], int]:
    """Assign rows to ``centroids`` and return the non-empty clusters' means and the number of reassigned rows.

    Reassignments are counted relative to ``previous_centroids``. Means are accumulated as decimals, which makes
    them independent of row order.
    """
    mean_exprs = ", ".join(
        f"double(avg(CAST(point[{axis}] AS DECIMAL(24, 18))))"
        for axis in range(dimensions)
    )
    assigned_df = df.selectExpr(
        "point",
        f"{_nearest_centroid_sql(centroids)} AS cluster_id",
        f"{_nearest_centroid_sql(previous_centroids)} AS earlier_id",
    )
    aggregations = named_columns(
        mean=f"array({mean_exprs})", moves="count_if(cluster_id <> earlier_id)"
    )
    summaries = sorted(assigned_df.groupBy("cluster_id").agg(*aggregations).collect())
    return [summary.mean for summary in summaries], sum(
        summary.moves for summary in summaries
    )


def _find_farthest_point(df: DataFrame, centroids: list[Point]) -> list[Point]:
    """Return a list with the point farthest from its nearest centroid, or ``[]`` if that distance is negligible."""
    squared_distance, point = df.selectExpr(
        f"max(struct(array_min({_squared_distances_sql(centroids)}), point))"
    ).first()[0]
    return [point] if squared_distance > 1e-30 else []
