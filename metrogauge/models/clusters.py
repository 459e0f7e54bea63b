"""Cluster metros by their real wage and permit growth since the base year."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.arithmetic import is_finite_positive
from metrogauge.functions.columns import is_in_integers
from metrogauge.operators.panel import collect_vectors
from metrogauge.session import run_concurrently, materialize


def build_growth_paths(
    cumulative_metrics: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Concatenate each metro's log wage and log permit indices into ``path``, dropping incomplete metros."""
    is_valid = is_finite_positive("cumul_wage_index") & is_finite_positive(
        "cumul_permit_index"
    )
    log_df = cumulative_metrics.filter(
        is_in_integers("year", years) & is_valid
    ).selectExpr(
        "*", "ln(cumul_wage_index) AS wages", "ln(cumul_permit_index) AS permits"
    )
    complete_df = collect_vectors(
        log_df, "year", "wages", "permits", "structural_gap"
    ).filter(f"size(wages) = {len(set(years))}")
    return complete_df.selectExpr(
        "code",
        "element_at(structural_gap, -1) AS final_gap",
        "concat(wages, permits) AS path",
    )


def cluster_paths(
    paths_df: DataFrame, num_clusters: int = 4, num_runs: int = 6
) -> DataFrame:
    """Cluster the output of ``build_growth_paths`` with k-means, keeping the best of ``num_runs`` fits.

    Clusters are numbered by the final gap of their centroid, so the highest number is the most constrained
    cluster. ``distance`` is the Euclidean distance from a path to its cluster mean.
    """
    features_df = materialize(paths_df.withColumn("features", array_to_vector("path")))
    if features_df.isEmpty():
        return features_df.selectExpr(
            "code", "final_gap", "0L AS cluster_no", "0D AS distance"
        )

    # Only the row solver handles fewer distinct paths than clusters.
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row")
        for seed in range(num_runs)
    ]
    fit_jobs = [partial(estimator.fit, features_df) for estimator in estimators]
    best_model = min(
        run_concurrently(features_df.sparkSession, *fit_jobs),
        key=lambda m: m.summary.trainingCost,
    )
    wages, permits = np.hsplit(np.array(best_model.clusterCenters()), 2)
    ranks_sql = ", ".join(
        f"{rank}L" for rank in np.argsort(np.argsort(wages[:, -1] - permits[:, -1]))
    )
    clustered_df = best_model.transform(features_df).selectExpr(
        "*", f"array({ranks_sql})[prediction] AS cluster_no"
    )

    # One row per cluster, so it is safe to broadcast.
    means_df = clustered_df.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs_sql = "zip_with(path, mean, (own, typical) -> pow(own - typical, 2))"
    return clustered_df.join(F.broadcast(means_df), "cluster_no").selectExpr(
        "code",
        "final_gap",
        "cluster_no",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (a, b) -> a + b)) AS distance",
    )
