"""K-means clustering of L2-normalized vectors."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.vectors import EMBEDDING_LENGTH, dot, unit

log = logging.getLogger(__name__)

NUM_CLUSTERS = 64
MAX_ITERATIONS = 200
# K-means has converged when no centroid moves further than this in one iteration.
CONVERGENCE_TOLERANCE = 0.01
SEED = 7


def with_unit_vector(df: DataFrame, vector_col: str) -> DataFrame:
    """Replace ``vector_col``, which must hold usable vectors, with an L2-normalized ``features`` column."""
    return df.select(
        *[name for name in df.columns if name != vector_col],
        unit(vector_col).alias("features"),
    )


def _with_ml_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("point", array_to_vector("features"))


def fit(
    df: DataFrame, num_clusters: int, max_iterations: int = MAX_ITERATIONS
) -> KMeansModel:
    """Fit k-means on ``features`` with at most ``max(num_clusters, 2)`` centroids. ``df`` must not be empty."""
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=max(num_clusters, 2),
        maxIter=max_iterations,
        tol=CONVERGENCE_TOLERANCE,
        seed=SEED,
        solver="row",
    )
    model = (
        kmeans.setFeaturesCol("point")
        .setPredictionCol("cluster_id")
        .fit(_with_ml_vector(df))
    )
    if model.summary.numIter >= max_iterations:
        log.warning(
            "k-means reached its limit of %d passes and may not have converged",
            max_iterations,
        )
    return model


def assign_clusters(
    df: DataFrame, num_clusters: int, max_iterations: int = MAX_ITERATIONS
) -> tuple[DataFrame, int]:
    """Run k-means and return the rows with their ``cluster_id``, along with the iteration count."""
    if df.isEmpty():
        return df.withColumn("cluster_id", F.lit(0)), 0
    model = fit(df, num_clusters, max_iterations)
    return model.transform(_with_ml_vector(df)), model.summary.numIter


def mean_vector() -> Column:
    """Return an aggregate expression for the element-wise mean of ``features``, aliased as ``centre``."""
    return F.expr(
        f"array({', '.join(f'avg(features[{i}])' for i in range(EMBEDDING_LENGTH))}) AS centre"
    )


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the size and centroid of each cluster."""
    return assignments.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size"), mean_vector()
    )


def with_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each point's ``cluster_size`` and Euclidean ``distance`` to its centroid.

    ``centroids`` has one row per cluster, so it is small enough to broadcast.
    """
    offset = F.zip_with("features", "centre", lambda value, mean: value - mean)
    return assignments.join(F.broadcast(centroids), "cluster_id").withColumn(
        "distance", F.sqrt(dot(offset, offset))
    )
