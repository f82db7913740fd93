"""Ridge regression on categorical factors, using the same solver at any cardinality.

The normal equations are sparse and stay on the cluster. The conjugate gradient method needs only
their product with a vector of one entry per level, which takes a single aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, get, row_number

from turnout.functions.constants import array_literal
from turnout.workspace import materialize

MAX_STEPS = 1000

# Convergence tolerance, relative to the initial residual norm.
_TOLERANCE = 1e-11


def fit_ridge_effects(
    cells: DataFrame, factors: Sequence[str], penalty: float
) -> DataFrame:
    """Fit the `effect` of each `factor` and `level`, with L2 regularization strength `penalty`.

    Each row of `cells` aggregates `n` rows with the same non-null levels, whose targets sum to
    `total`. Levels are returned as strings. Raises `ArithmeticError` if the fit does not converge.
    """
    stack_args = ", ".join(f"'{factor}', string({factor})" for factor in factors)
    levels = materialize(
        cells.selectExpr(
            "n", "total", f"stack({len(factors)}, {stack_args}) AS (factor, level)"
        )
        .groupBy("factor", "level")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .withColumn("index", row_number().over(Window.orderBy("factor", "level")) - 1)
    )
    indexes = [f"{factor}_index" for factor in factors]
    for factor, index in zip(factors, indexes):
        lookup = levels.filter(col("factor") == factor).selectExpr(
            "level", f"index AS {index}"
        )
        cells = cells.join(lookup, expr(f"string({factor}) = level")).drop("level")
    design = materialize(cells.select("n", *indexes).hint("rebalance"))
    level_stats = levels.select("index", "n", "total").toArrow().sort_by("index")

    def matvec(vector: np.ndarray) -> np.ndarray:
        values = array_literal(vector.tolist(), "array<double>")
        fitted = col("n") * sum(get(values, index) for index in indexes)
        terms = design.select(
            explode(array(*indexes)).alias("index"), fitted.alias("fitted")
        )
        sums = terms.groupBy("index").sum("fitted").toArrow().sort_by("index")
        return sums[1].to_numpy() + penalty * vector

    diagonal = level_stats["n"].to_numpy() + penalty
    totals = level_stats["total"].to_numpy()
    effects = array_literal(
        _solve_conjugate_gradient(matvec, diagonal, totals).tolist(), "array<double>"
    )
    return levels.select("factor", "level", get(effects, "index").alias("effect"))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system by conjugate gradients with a diagonal (Jacobi) preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(MAX_STEPS):
        if norm_sq <= _TOLERANCE**2 * initial_norm_sq:
            return solution
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, previous_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / previous_norm_sq * direction
    raise ArithmeticError(f"The ridge regression did not converge in {MAX_STEPS} steps")
