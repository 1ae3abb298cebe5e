"""PCA and positioning regime clustering on the feature matrix, pooled across symbols."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    covar_pop,
    expr,
    get,
    lit,
    log,
    struct,
)

from perplake.functions.columns import all_of
from perplake.functions.numbers import is_finite, is_positive, varies
from perplake.operators.frames import create_local_df
from perplake.plans.features.matrix import POSITIONING_FEATURES, RATIO_FEATURES

COMPONENT_SCHEMA = (
    "component int, feature string, n bigint, eigenvalue double, loading double"
)
CENTROID_SCHEMA = "regime int, centre array<double>"

# Clustering has converged once at most this fraction of the points would be reassigned.
REASSIGNMENT_TOLERANCE = 0.005

Centroids = list[list[float]]


def compute_principal_components(
    matrix: DataFrame, features: Sequence[str] = RATIO_FEATURES
) -> DataFrame:
    """Compute the eigenvectors of the correlation matrix, using rows where all features are finite.

    The covariances come from a single aggregation, and only that small matrix is collected to the
    driver. The result is empty if any feature is constant.
    """
    pairs = list(itertools.combinations_with_replacement(range(len(features)), 2))
    covariance_exprs = [covar_pop(features[i], features[j]) for i, j in pairs]
    valid_rows = matrix.filter(is_finite(*features))
    n, all_vary, *moments = valid_rows.agg(
        count("*"), all_of(map(varies, features)), *covariance_exprs
    ).first()

    rows = []
    if all_vary:
        covariance = np.zeros((len(features), len(features)))
        for (i, j), moment in zip(pairs, moments, strict=True):
            covariance[i, j] = covariance[j, i] = moment
        stddevs = np.sqrt(np.diag(covariance))
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        for component, index in enumerate(np.argsort(-eigenvalues), start=1):
            vector = eigenvectors[:, index]
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            rows += [
                (component, feature, n, eigenvalues[index], loading)
                for feature, loading in zip(features, loadings, strict=True)
            ]
    return create_local_df(matrix.sparkSession, rows, COMPONENT_SCHEMA)


def build_positioning_points(matrix: DataFrame) -> DataFrame:
    """Build a ``point`` of log long/short ratios for each symbol-hour where all three are valid."""
    point = array(*[log(name) for name in POSITIONING_FEATURES])
    valid_rows = matrix.filter(is_positive(*POSITIONING_FEATURES))
    return valid_rows.select("symbol", "ts", point.alias("point"))


def fit_regimes(
    points: DataFrame, path: str, num_regimes: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means, save the centroids, and return each point's ``regime`` and ``distance``.

    MLlib stops when centroids barely move, so they may differ from their cluster means and clusters
    may be empty. Its result is therefore refined with Lloyd iterations until neither is the case.
    ``points`` is scanned many times, so it should be materialized first.
    """
    centroids = (
        [] if points.isEmpty() else _fit_kmeans_centroids(points, num_regimes, seed)
    )
    assignments = points.withColumn("regime", lit(0))
    while centroids:
        assignments = points.withColumn("regime", _nearest_centroid(centroids))
        centroids = _compute_cluster_means(assignments, len(centroids[0]))
        reassignment_rate, farthest = assignments.agg(
            avg((_nearest_centroid(centroids) != col("regime")).cast("double")),
            F.max(
                struct(
                    array_min(_centroid_distances(centroids)).alias("distance"), "point"
                )
            ),
        ).first()
        if len(centroids) < num_regimes and not np.isclose(farthest.distance, 0):
            centroids.append(farthest.point)
        elif reassignment_rate <= (
            REASSIGNMENT_TOLERANCE if len(centroids) == num_regimes else 0
        ):
            break

    create_local_df(
        points.sparkSession, list(enumerate(centroids)), CENTROID_SCHEMA
    ).write.parquet(path)
    return _with_distance(assignments, centroids)


def assign_regimes(points: DataFrame, path: str) -> DataFrame:
    """Assign new points to the nearest centroid saved by ``fit_regimes``."""
    centroid_rows = (
        points.sparkSession.read.schema(CENTROID_SCHEMA).parquet(path).collect()
    )
    centroids = [row.centre for row in sorted(centroid_rows)]
    return _with_distance(
        points.withColumn("regime", _nearest_centroid(centroids)), centroids
    )


def _fit_kmeans_centroids(points: DataFrame, num_regimes: int, seed: int) -> Centroids:
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(k=num_regimes, seed=seed, maxIter=60, tol=2e-3).fit(vectors)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _compute_cluster_means(assignments: DataFrame, dimensions: int) -> Centroids:
    mean = array(*[avg(col("point")[axis]) for axis in range(dimensions)])
    return [
        row.mean
        for row in sorted(
            assignments.groupBy("regime").agg(mean.alias("mean")).collect()
        )
    ]


def _centroid_distances(centroids: Centroids) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        squared_diffs = [
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        ]
        return f"sqrt({' + '.join(squared_diffs)})"

    return expr(
        f"cast(array({', '.join(map(build_distance_sql, centroids))}) AS array<double>)"
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _centroid_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _with_distance(assignments: DataFrame, centroids: Centroids) -> DataFrame:
    distance = get(_centroid_distances(centroids), col("regime"))
    return assignments.select("symbol", "ts", "regime", distance.alias("distance"))
