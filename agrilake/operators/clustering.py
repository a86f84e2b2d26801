"""K-means over a few numeric columns with custom initial cluster assignments, which Spark ML does not support."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import build_struct
from agrilake.functions.vectors import squared_distance


def nearest_center(
    feature_cols: Sequence[str], centers: Mapping[int, Sequence[float]]
) -> Column:
    """Return the id of the cluster center nearest to each row, breaking ties by lowest id."""
    features = [F.col(name) for name in feature_cols]
    distances = [
        build_struct(distance=squared_distance(features, center), number=cluster_id)
        for cluster_id, center in centers.items()
    ]
    return F.array_min(F.array(*distances))["number"]


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_cluster: Column,
    tolerance: float,
) -> dict[int, list[float]]:
    """Run Lloyd's algorithm with one aggregation per iteration and return the cluster centers.

    Returns the first centers for which another iteration would reassign at most a `tolerance` fraction of the
    points. The sum of squared distances never increases, so the algorithm converges. Raises `ArithmeticError`
    if rounding errors cause the centers to cycle.
    """
    # Cast to float to discard the low-order bits of the sum, which depend on task completion order.
    mean = F.array(*[F.avg(name).cast("float") for name in feature_cols])

    def compute_means(cluster: Column, is_reassigned: Column) -> tuple[dict, bool]:
        aggregates = (
            F.count("*").alias("size"),
            F.count_if(is_reassigned).alias("moved"),
            mean.alias("mean"),
        )
        stats = points.groupBy(cluster.alias("number")).agg(*aggregates).collect()
        has_converged = sum(row.moved for row in stats) <= tolerance * sum(
            row.size for row in stats
        )
        return {row.number: row.mean for row in stats}, has_converged

    centers, _ = compute_means(initial_cluster, F.lit(True))
    cluster = nearest_center(feature_cols, centers)
    means, _ = compute_means(cluster, F.lit(True))
    seen_centers = []
    while centers not in seen_centers:
        seen_centers.append(centers)
        next_centers = centers | means
        next_cluster = nearest_center(feature_cols, next_centers)
        means, has_converged = compute_means(next_cluster, next_cluster != cluster)
        if has_converged:
            return centers
        centers, cluster = next_centers, next_cluster
    raise ArithmeticError(f"the centres returned to {centers} without settling")
