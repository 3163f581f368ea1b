"""Linear regression for a small number of groups, using sufficient statistics from one aggregation.

Spark reduces each group to a small cross-product matrix. Any number of models can share that pass,
and solving them on the driver afterwards is cheap.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from gaugebook.functions.vectors import matrix_literal


def cross_products(features: Sequence[str], target: str, where: Column) -> Column:
    """Sum the pairwise products of ``[1, *features, target]`` over the rows matching ``where``."""
    terms = [lit(1.0), *map(col, features), col(target)]
    pairs = combinations_with_replacement(terms, 2)
    return array(*[F.sum(when(where, a * b).otherwise(0.0)) for a, b in pairs])


def fit_group_regressions(
    group_sums: Sequence[Sequence[float] | None],
    features: int,
    borrowed_rows: float | None,
) -> np.ndarray:
    """Fit one row of coefficients, intercept first, from each group's :func:`cross_products`.

    Each group has its own intercept. Its slopes are shrunk toward the pooled fit with a weight of
    ``borrowed_rows`` pseudo-observations, which stabilizes small groups. If that is None, all
    groups share the pooled slopes. Empty groups fall back to a fit over all groups combined.
    """
    matrices = [_build_symmetric_matrix(sums, features + 2) for sums in group_sums]
    total = sum(matrices)
    pooled_cov = sum(_center_cross_products(matrix)[1] for matrix in matrices) / max(
        total[0, 0], 1
    )

    def fit(matrix: np.ndarray) -> list[float]:
        means, group_scatter = _center_cross_products(matrix if matrix[0, 0] else total)
        scatter = (
            pooled_cov
            if borrowed_rows is None
            else group_scatter + borrowed_rows * pooled_cov
        )
        slopes = np.linalg.lstsq(scatter[:-1, :-1], scatter[:-1, -1], rcond=1e-10)[0]
        return [means[-1] - slopes @ means[:-1], *slopes]

    return np.array([fit(matrix) for matrix in matrices])


def predict(
    coefficients: np.ndarray, group_index: Column, features: Sequence[str]
) -> Column:
    """Return each row's predicted value, using the coefficients at ``group_index``."""
    intercept, *slopes = (
        matrix_literal([column])[0][group_index] for column in coefficients.T
    )
    return sum((slope * col(name) for slope, name in zip(slopes, features)), intercept)


def _build_symmetric_matrix(
    upper_triangle: Sequence[float] | None, size: int
) -> np.ndarray:
    matrix = np.zeros((size, size))
    if upper_triangle is not None and np.isfinite(upper_triangle).all():
        matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _center_cross_products(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and target means and their scatter matrix (centered cross products)."""
    n_rows = matrix[0, 0]
    totals = matrix[0, 1:]
    products = matrix[1:, 1:]
    means = totals / max(n_rows, 1)
    scatter = products - np.outer(totals, means)
    # Centering a constant column leaves only floating-point error; zero it so it is not fitted.
    return means, np.where(np.abs(scatter) > 1e-12 * np.abs(products), scatter, 0.0)
