"""Least-squares regression from sufficient statistics.

Spark aggregates any number of rows into these statistics in one pass. This module then operates on
one small matrix with a row and a column per variable.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# A standard deviation this small relative to the mean is treated as rounding error in a constant.
CONSTANT_TOLERANCE = 1e-13
_COLLINEAR_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Row count, means, and centered sums of squares and cross products."""

    names: tuple[str, ...]
    rows: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def from_pairs(cls, names: Sequence[str], pairs: Iterable[Mapping]) -> "Moments":
        """Build moments from the rows that ``pairwise_moments`` returns for a table without nulls."""
        rows = 0
        means = np.zeros(len(names))
        products = np.zeros((len(names), len(names)))
        for pair in pairs:
            a, b = pair["a"], pair["b"]
            products[a, b] = products[b, a] = pair["products"]
            rows, means[a] = int(pair["pair_rows"]), pair["mean_a"]
        return cls(
            tuple(names),
            rows,
            means,
            _zero_near_constant_variables(
                products, rows * (CONSTANT_TOLERANCE * means) ** 2
            ),
        )

    def without(self, part: "Moments") -> "Moments":
        """Return the moments after excluding ``part``, which must describe a subset of these rows."""
        rows = self.rows - part.rows
        if rows == 0:
            return Moments.from_pairs(self.names, [])
        delta = part.means - self.means
        products = (
            self.products
            - part.products
            - np.outer(delta, delta) * (part.rows * self.rows / rows)
        )
        tolerance = _COLLINEAR_TOLERANCE * np.diag(self.products)
        return Moments(
            self.names,
            rows,
            self.means - delta * (part.rows / rows),
            _zero_near_constant_variables(products, tolerance),
        )

    def select(self, names: Sequence[str]) -> "Moments":
        indices = [self.names.index(name) for name in names]
        return Moments(
            tuple(names),
            self.rows,
            self.means[indices],
            self.products[np.ix_(indices, indices)],
        )


@dataclass(frozen=True)
class LinearFit:
    """An ordinary least-squares fit, with the intercept first in every array.

    ``unit_covariance`` is the unscaled covariance matrix of the coefficients (residual variance of 1).
    """

    target: str
    regressors: tuple[str, ...]
    observations: int
    df_residual: int
    coefficients: np.ndarray
    std_errors: np.ndarray
    unit_covariance: np.ndarray
    residual_squares: float
    total_squares: float

    @property
    def t_values(self) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.coefficients / self.std_errors

    def r2_on(self, moments: Moments) -> float | None:
        """Return R-squared (1 - SSE/SST) on another dataset, using its own mean; None if its target is constant."""
        moments = moments.select([*self.regressors, self.target])
        if moments.products[-1, -1] == 0:
            return None
        weights = np.append(-self.coefficients[1:], 1.0)
        bias = weights @ moments.means - self.coefficients[0]
        return float(
            1
            - (weights @ moments.products @ weights + moments.rows * bias**2)
            / moments.products[-1, -1]
        )


def fit_least_squares(
    moments: Moments, target: str, regressors: Sequence[str]
) -> LinearFit | None:
    """Fit OLS with an intercept; return None for collinear regressors or no residual degrees of freedom."""
    moments = moments.select([*regressors, target])
    df_residual = moments.rows - len(regressors) - 1
    centered_norms = np.sqrt(np.diag(moments.products)[:-1])
    if df_residual <= 0 or not centered_norms.all():
        return None
    # Normalize to correlations so that the tolerance is independent of the variables' units.
    scale = np.outer(centered_norms, centered_norms)
    correlations = moments.products[:-1, :-1] / scale
    if (np.linalg.eigvalsh(correlations) < _COLLINEAR_TOLERANCE).any():
        return None
    inverse = np.linalg.inv(correlations) / scale
    means = moments.means[:-1]
    xy_products = moments.products[:-1, -1]
    total_squares = moments.products[-1, -1]
    slopes = inverse @ xy_products
    residual_squares = max(float(total_squares - slopes @ xy_products), 0.0)
    intercept_cov = -inverse @ means
    intercept_var = 1 / moments.rows - means @ intercept_cov
    unit_covariance = np.block(
        [[intercept_var, intercept_cov], [intercept_cov[:, None], inverse]]
    )
    return LinearFit(
        target=target,
        regressors=tuple(regressors),
        observations=moments.rows,
        df_residual=df_residual,
        coefficients=np.append(moments.means[-1] - slopes @ means, slopes),
        std_errors=np.sqrt(np.diag(unit_covariance) * residual_squares / df_residual),
        unit_covariance=unit_covariance,
        residual_squares=residual_squares,
        total_squares=float(total_squares),
    )


def _zero_near_constant_variables(
    products: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Zero the rows and columns of variables whose centered sum of squares does not exceed ``tolerance``."""
    has_variance = np.diag(products) > tolerance
    return np.where(np.outer(has_variance, has_variance), products, 0.0)
