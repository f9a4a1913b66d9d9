"""Unsupervised analysis of image features: PCA and k-means clustering.

Both scan their input several times, so pass a checkpointed DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.functions.text import linear_combination
from foldgrade.operators.classifier import repartition_by_feature_hash
from foldgrade.session import create_small_df


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model. It has no components when fitted on fewer than two rows."""

    mean: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, df: DataFrame, n_components: int = 5) -> PrincipalComponents:
        """Fit the top ``n_components`` principal components of the centred, unscaled ``features``."""
        vectors = df.select(array_to_vector("features").alias("vector"))
        if len(vectors.take(2)) < 2:
            return cls(np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        summary = Summarizer.metrics("mean", "variance").summary(vectors.vector)
        mean, variance = vectors.select(summary).first()[0]
        total_variance = float(variance.toArray().sum())
        if total_variance == 0:
            return cls(
                mean.toArray(),
                np.eye(n_components, len(mean)),
                np.zeros(n_components),
                total_variance,
            )
        model = PCA(k=n_components, inputCol="vector").fit(vectors)
        return cls(
            mean.toArray(),
            model.pc.toArray().T,
            model.explainedVariance.toArray() * total_variance,
            total_variance,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per component, numbered from 1: variance, explained variance ratio and unit vector."""
        rows = [
            (
                component,
                variance,
                variance / self.total_variance if self.total_variance else None,
                loadings,
            )
            for component, (variance, loadings) in enumerate(
                zip(self.variances, self.loadings.tolist()), 1
            )
        ]
        schema = "component INT, variance DOUBLE, variance_share DOUBLE, loadings ARRAY<DOUBLE>"
        return create_small_df(spark, rows, schema)

    def project(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``coordinates``, their projection onto the components."""
        coordinates_expr = ", ".join(
            linear_combination("features", axis, -axis @ self.mean)
            for axis in self.loadings
        )
        return df.selectExpr(
            "* EXCEPT (features)",
            f"CAST(array({coordinates_expr}) AS ARRAY<DOUBLE>) AS coordinates",
        )


def cluster(
    df: DataFrame, n_clusters: int = 16, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Group rows into at most ``n_clusters`` clusters by running k-means on their unscaled ``features``.

    Returns the rows with their ``cluster`` and ``squared_distance`` to its centroid, and the
    clusters with their size and centroid (``centre``). Neither depends on how the input is partitioned.
    """
    vectors = df.withColumn("vector", array_to_vector("features"))
    n_values = df.selectExpr("sum(size(features))").first()[0]
    if n_values:
        # The block solver fails when there are fewer distinct rows than clusters.
        kmeans = KMeans(
            k=n_clusters,
            featuresCol="vector",
            predictionCol="cluster",
            solver="row",
            maxIter=30,
            seed=seed,
        )
        assignments = kmeans.fit(
            repartition_by_feature_hash(vectors, n_values)
        ).transform(vectors)
    else:
        assignments = vectors.selectExpr("*", "0 AS cluster")
    cluster_stats = assignments.groupBy("cluster").agg(
        F.expr("count(*) AS n_images"),
        vector_to_array(Summarizer.mean(F.col("vector"))).alias("centre"),
    )
    schema = "cluster INT, n_images BIGINT, centre ARRAY<DOUBLE>"
    centroids = create_small_df(df.sparkSession, cluster_stats.take(n_clusters), schema)
    squared_diffs_expr = (
        "zip_with(features, centre, (x, mean) -> (x - mean) * (x - mean))"
    )
    members = assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        *[name for name in df.columns if name != "features"],
        "cluster",
        f"aggregate({squared_diffs_expr}, 0D, (total, gap) -> total + gap) AS squared_distance",
    )
    return members, centroids
