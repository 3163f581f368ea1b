"""Lloyd's k-means, initialized from a caller-supplied cluster assignment.

MLlib's k-means uses random initialization, which is sensitive to outliers. Starting from a
meaningful assignment is deterministic, and within-cluster variance never exceeds its initial value.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    desc,
    struct,
    transform,
)

from gaugebook.functions.vectors import elementwise, matrix_literal, squared_distance

logger = logging.getLogger(__name__)

Vector = Sequence[float]


def refine_clusters(
    points: DataFrame,
    start: Column,
    k: int,
    dimensions: int,
    convergence_fraction: float = 0.99,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign each ``vector`` a ``cluster`` from 0 to ``k - 1``, initialized from ``start``.

    Iterates until ``convergence_fraction`` of the points are nearest to their own cluster's mean,
    and logs a warning if that is not reached within ``max_iterations``. All ``k`` clusters are used
    if there are at least ``k`` distinct vectors. Each iteration aggregates ``points`` to ``k``
    rows, so ``points`` should be materialized.
    """
    mean = elementwise("avg(vector[{i}])", dimensions).alias("mean")
    cluster_stats = points.groupBy(start.alias("cluster")).agg(mean).collect()
    assignment = start
    if not cluster_stats:
        return points.withColumn("cluster", assignment)
    for _ in range(max_iterations):
        means = [row.mean for row in sorted(cluster_stats)]
        centers = _fill_empty_clusters(points, means, k)
        nearest = _nearest_center(centers)
        cluster_stats = (
            points.select(
                "vector", nearest.alias("cluster"), assignment.alias("before")
            )
            .groupBy("cluster")
            .agg(
                mean,
                count("*").alias("size"),
                count_if(col("cluster") == col("before")).alias("stayed"),
            )
            .collect()
        )
        unchanged_fraction = sum(row.stayed for row in cluster_stats) / sum(
            row.size for row in cluster_stats
        )
        if len(centers) == len(means) and unchanged_fraction >= convergence_fraction:
            break
        assignment = nearest
    else:
        logger.warning(
            "The clusters had not settled after %d iterations", max_iterations
        )
    return points.withColumn("cluster", assignment)


def _squared_distances(centers: Sequence[Vector]) -> Column:
    return transform(
        matrix_literal(centers), lambda center: squared_distance(col("vector"), center)
    )


def _nearest_center(centers: Sequence[Vector]) -> Column:
    indexed_distances = transform(
        _squared_distances(centers),
        lambda squared_dist, i: struct(squared_dist.alias("square"), i.alias("number")),
    )
    return array_min(indexed_distances)["number"]


def _fill_empty_clusters(
    points: DataFrame, means: Sequence[Vector], k: int
) -> list[Vector]:
    """Add centers by farthest-point selection until there are ``k`` or distinct points run out."""
    centers = list(means)
    while len(centers) < k:
        farthest = (
            points.select(
                "vector", array_min(_squared_distances(centers)).alias("square")
            )
            .orderBy(desc("square"), "vector")
            .first()
        )
        if farthest.square < 1e-20:
            break
        centers.append(farthest.vector)
    return centers
