"""Weighted least squares for a few terms. Spark aggregates the normal equations in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

# An eigenvalue of the scaled Gram matrix below this threshold indicates collinear terms.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LeastSquaresFit:
    """The fitted coefficients, the pseudoinverse of X'WX (for standard errors) and its rank.

    A coefficient is `identified` unless its term is a linear combination of the other terms.
    """

    coefficients: np.ndarray
    inverse: np.ndarray
    rank: int
    identified: np.ndarray


def build_normal_equations(terms: Sequence[str], target: str, weight: str) -> Column:
    """Build an aggregate expression for the augmented matrix [X'WX | X'Wy]."""
    matrix_rows = (
        ", ".join(
            f"sum(double({weight}) * {term} * {other})" for other in (*terms, target)
        )
        for term in terms
    )
    return expr(f"array({', '.join(f'array({row})' for row in matrix_rows)})")


def solve_full_rank(
    equations: Sequence[Sequence[float | None]],
) -> LeastSquaresFit | None:
    """Solve the collected normal equations. Return None for empty input or collinear terms."""
    fit = solve_identifiable(equations)
    return fit if fit.rank == len(equations) else None


def solve_identifiable(equations: Sequence[Sequence[float | None]]) -> LeastSquaresFit:
    """Solve the collected `build_normal_equations` result for all identifiable coefficients."""
    matrix = np.nan_to_num(np.array(equations, dtype=float))
    gram, moments = matrix[:, :-1], matrix[:, -1]
    norms = np.sqrt(np.diag(gram))
    norms = np.where(norms > 0, norms, 1)
    eigvals, eigvecs = np.linalg.eigh(gram / np.outer(norms, norms))
    eigvals, eigvecs = (
        eigvals[eigvals >= _COLLINEARITY_TOLERANCE],
        eigvecs[:, eigvals >= _COLLINEARITY_TOLERANCE],
    )
    inverse = (eigvecs / eigvals) @ eigvecs.T / np.outer(norms, norms)
    return LeastSquaresFit(
        inverse @ moments, inverse, len(eigvals), (eigvecs**2).sum(axis=1) > 1 - 1e-6
    )


def linear_combination(terms: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Return the sum of each term multiplied by its coefficient."""
    products = (f"{float(coef)!r}D * {term}" for term, coef in zip(terms, coefficients))
    return expr(" + ".join(products))
