"""Per-group geometric medians on the planar city projection, with a guaranteed error bound.

A group's points are never collected into one task. Spark aggregates them into the cells of a
log-polar grid around the current estimate, and a task finds the median of the cell centroids.
Replacing points with their centroid never increases a mean distance, so the minimum mean distance
of the centroids is a lower bound for that of the points. A group has converged once its true mean
distance is within the tolerance of that bound; other groups iterate from the improved estimate.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pandas_udf

from turnout.functions.geo import KM_PER_DEGREE_EAST, KM_PER_DEGREE_NORTH, POINT_COLUMNS
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.joins import lookup_join
from turnout.operators.summaries import tally, union_sources
from turnout.workspace import materialize

TOLERANCE = 5e-5

# With this many sectors, distances from the grid centre are underestimated by less than 2e-5.
_SECTORS = 512
_RINGS_PER_DOUBLING = 4
_INNERMOST_RING_KM = 1e-11
_MAX_ITERATIONS = 50


def compute_geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Return the geometric median, `point_count` and `mean_distance_km` per non-null `key`."""
    locations = materialize(
        tally(points.where(f"{key} IS NOT NULL"), key, *POINT_COLUMNS)
    )
    centres = locations.groupBy(key).agg(
        expr("percentile_approx(longitude, 0.5, 100) AS centre_x"),
        expr("percentile_approx(latitude, 0.5, 100) AS centre_y"),
    )
    converged_dfs = []
    for _ in range(_MAX_ITERATIONS):
        estimates = (
            _aggregate_polar_cells(
                _compute_center_offsets(locations, centres, key), key
            )
            .groupBy(key, "centre_x", "centre_y")
            .agg(
                _build_geometric_median_udf()("east", "north", WEIGHT_COLUMN).alias(
                    "median"
                )
            )
            .selectExpr(
                key,
                f"centre_x + median[0] / {KM_PER_DEGREE_EAST} AS centre_x",
                f"centre_y + median[1] / {KM_PER_DEGREE_NORTH} AS centre_y",
                "median[2] AS bound_km",
            )
        )
        evaluated_df = materialize(
            _compute_center_offsets(locations, estimates, key)
            .groupBy(*estimates.columns)
            .agg(
                F.sum(WEIGHT_COLUMN).alias("point_count"),
                expr(
                    f"sum({WEIGHT_COLUMN} * hypot(east, north)) / sum({WEIGHT_COLUMN}) AS mean_distance_km"
                ),
            )
        )
        has_converged = (
            f"mean_distance_km <= bound_km * {1 + TOLERANCE} + {_INNERMOST_RING_KM}"
        )
        converged_dfs.append(evaluated_df.where(has_converged))
        centres = evaluated_df.where(f"NOT ({has_converged})").select(
            key, "centre_x", "centre_y"
        )
        if centres.isEmpty():
            coordinate_exprs = ["centre_x AS longitude", "centre_y AS latitude"]
            medians = union_sources(converged_dfs)
            return medians.selectExpr(
                key, "point_count", *coordinate_exprs, "mean_distance_km"
            )
    raise RuntimeError(f"Geometric medians not settled after {_MAX_ITERATIONS} passes")


def _compute_center_offsets(
    locations: DataFrame, centres: DataFrame, key: str
) -> DataFrame:
    """Inner join locations to their group's centre and add `east` and `north` offsets in km."""
    return lookup_join(locations, centres, [key], "inner").selectExpr(
        "*",
        f"(longitude - centre_x) * {KM_PER_DEGREE_EAST} AS east",
        f"(latitude - centre_y) * {KM_PER_DEGREE_NORTH} AS north",
    )


def _aggregate_polar_cells(offsets: DataFrame, key: str) -> DataFrame:
    """Return each cell's centroid and weight. About 110,000 cells per group cover the globe."""
    radius = f"greatest(hypot(east, north), {_INNERMOST_RING_KM})"
    ring = expr(f"floor(log2({radius}) * {_RINGS_PER_DOUBLING}) AS ring")
    sector = expr(f"floor(atan2(north, east) / (2 * pi()) * {_SECTORS}) AS sector")
    return offsets.groupBy(key, "centre_x", "centre_y", ring, sector).agg(
        expr(f"sum({WEIGHT_COLUMN} * east) / sum({WEIGHT_COLUMN}) AS east"),
        expr(f"sum({WEIGHT_COLUMN} * north) / sum({WEIGHT_COLUMN}) AS north"),
        F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
    )


def _build_geometric_median_udf() -> Callable:
    """Build an aggregate UDF returning [east, north, lower bound on the minimum mean distance].

    It uses the ellipsoid method in Shor's form. Unlike Weiszfeld's algorithm, this converges at a
    steady rate even if the median is at or near a heavily weighted point, and it yields the bound.
    """

    @pandas_udf("array<double>")
    def geometric_median(east: pd.Series, north: pd.Series, weight: pd.Series) -> list:
        centroids = np.column_stack([east, north])
        weights = weight.to_numpy() / weight.sum()
        position = best_position = np.zeros(2)
        best_distance = weights @ np.hypot(*centroids.T)
        lower_bound = 0.0
        axes = 2 * best_distance * np.eye(2)
        while best_distance - lower_bound > 1e-6 * best_distance:
            offsets = position - centroids
            distances = np.hypot(*offsets.T)
            mean_distance = weights @ distances
            if mean_distance < best_distance:
                best_distance = mean_distance
                best_position = position
            gradient = axes.T @ (
                weights / np.where(distances > 0, distances, np.inf) @ offsets
            )
            gradient_norm = np.hypot(*gradient)
            lower_bound = max(lower_bound, mean_distance - gradient_norm)
            direction = gradient / (gradient_norm or 1.0)
            step = axes @ direction
            position = position - step / 3
            axes = (2 * axes + (2 / 3**0.5 - 2) * np.outer(step, direction)) / 3**0.5
        return [*best_position, min(lower_bound, best_distance)]

    return geometric_median
