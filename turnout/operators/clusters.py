"""Deterministic k-means that runs to convergence and reinitializes empty clusters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from turnout.functions.constants import array_literal

Centroids = list[list[float]]

# Tolerance for floating-point rounding error in the centroids.
_EPSILON = 1e-13


def k_means(df: DataFrame, vector_col: str, weight_col: str, k: int) -> DataFrame:
    """Add each row's `cluster` number and its `distance` from the cluster's unweighted centroid.

    Produces `k` clusters, or one per distinct vector if there are fewer. Initial centroids and
    replacements for empty clusters are taken from the row that maximizes `weight_col` times squared
    distance. Every iteration scans `df`, so it should be materialized.
    """
    centroids: Centroids = []
    while True:
        while len(centroids) < k and (
            seed := _select_next_centroid(df, vector_col, weight_col, centroids)
        ):
            centroids.append(seed)
        assigned_df = _assign_clusters(df, vector_col, centroids)
        if not centroids:
            return assigned_df
        mean_sql = ", ".join(
            f"avg({vector_col}[{index}])" for index in range(len(centroids[0]))
        )
        clusters = (
            assigned_df.groupBy("cluster").agg(expr(f"array({mean_sql})")).collect()
        )
        means = [centroid for _, centroid in sorted(clusters)]
        if len(means) == len(centroids) and np.allclose(
            means, centroids, rtol=0, atol=_EPSILON
        ):
            return assigned_df
        centroids = means


def _assign_clusters(df: DataFrame, vector_col: str, centroids: Centroids) -> DataFrame:
    squares_sql = f"zip_with({vector_col}, centre, (a, b) -> (a - b) * (a - b))"
    distances_sql = f"transform(centres, centre -> sqrt(aggregate({squares_sql}, 0D, (a, b) -> a + b)))"
    return (
        df.withColumn("centres", array_literal(centroids, "array<array<double>>"))
        .selectExpr("*", f"{distances_sql} AS distances")
        .selectExpr(
            "* EXCEPT (centres, distances)",
            "array_position(distances, array_min(distances)) AS cluster",
            "array_min(distances) AS distance",
        )
    )


def _select_next_centroid(
    df: DataFrame, vector_col: str, weight_col: str, centroids: Centroids
) -> list[float] | None:
    candidates_df = _assign_clusters(df, vector_col, centroids).filter(
        f"distance IS NULL OR distance > {_EPSILON}"
    )
    weighted_cost = expr(f"{weight_col} * coalesce(distance * distance, 1)")
    seed_row = candidates_df.orderBy(weighted_cost.desc(), vector_col).first()
    return seed_row and seed_row[vector_col]
