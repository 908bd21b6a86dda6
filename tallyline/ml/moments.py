"""Column means and covariances, computed in a single scan.

These are sufficient statistics for least squares, so one scan is enough to fit any number of linear models
and compute each model's error on the scanned rows.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tallyline.ml.preparation import drop_incomplete_rows

# A variance this small relative to the mean square it was computed from is rounding error and is treated as 0.
_ZERO_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means and population covariances of the ``features`` followed by the ``label``."""

    features: tuple[str, ...]
    label: str
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def empty(cls, features: Sequence[str], label: str) -> Moments:
        """Return the moments of an empty dataset."""
        size = len(features) + 1
        return cls(tuple(features), label, 0, np.zeros(size), np.zeros((size, size)))

    def __add__(self, other: Moments) -> Moments:
        """Return the moments of the two datasets combined."""
        if not other.count:
            return self
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(
            self.features,
            self.label,
            count,
            self.mean + weight * delta,
            within_cov + between_cov,
        )

    @property
    def label_mean(self) -> float:
        """The mean of the label, which is the best constant prediction."""
        return float(self.mean[-1])

    @property
    def deviation(self) -> np.ndarray:
        """Each column's population standard deviation."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, with zeros for constant columns."""
        scale = np.where(self.deviation > 0, self.deviation, 1.0)
        return self.covariance / np.outer(scale, scale)

    def intercept(self, coefficients: np.ndarray) -> float:
        """Return the intercept that gives a linear model a mean residual of 0 on this dataset."""
        return float(self.mean[-1] - coefficients @ self.mean[:-1])

    def rmse(self, coefficients: np.ndarray, intercept: float) -> float | None:
        """Return a linear model's root mean squared error on this dataset, or None if the dataset is empty."""
        if not self.count:
            return None
        residual_weights = np.append(-coefficients, 1.0)
        bias = residual_weights @ self.mean - intercept
        variance = residual_weights @ self.covariance @ residual_weights
        is_constant = variance <= _ZERO_VARIANCE_TOLERANCE * self.covariance[-1, -1]
        return math.sqrt((0.0 if is_constant else variance) + bias * bias)

    def r2(self, coefficients: np.ndarray, intercept: float) -> float | None:
        """The share of the label's variance that a linear model explains; None for a constant label."""
        variance = float(self.covariance[-1, -1])
        return (
            1 - self.rmse(coefficients, intercept) ** 2 / variance if variance else None
        )


def compute_moments(df: DataFrame, features: Sequence[str], label: str) -> Moments:
    """Compute the moments of the complete rows of ``df``."""
    return compute_moments_by_group(df, features, label, lit(0)).get(
        0, Moments.empty(features, label)
    )


def compute_moments_by_group(
    df: DataFrame, features: Sequence[str], label: str, group_col: Column
) -> dict[Hashable, Moments]:
    """Compute the moments of the complete rows for each value of ``group_col``.

    ``group_col`` must have low cardinality, such as a split or date. Values are shifted by a reference row before
    summing. This keeps the sums of products numerically stable for columns far from zero, while Spark still
    computes only plain sums.
    """
    columns = [*features, label]
    complete_df = drop_incomplete_rows(df, columns).select(
        group_col.alias("_part"), *(col(name).cast("double") for name in columns)
    )
    origin = complete_df.select(columns).first()
    if origin is None:
        return {}
    shifted_cols = [col(name) - value for name, value in zip(columns, origin)]
    sums_df = complete_df.groupBy("_part").agg(
        F.count("*"),
        array(*map(F.sum, shifted_cols)),
        array(
            *(F.sum(x * y) for x, y in combinations_with_replacement(shifted_cols, 2))
        ),
    )
    return {
        group_key: Moments(
            tuple(features),
            label,
            count,
            *_moments_from_sums(np.array(origin), count, sums, products),
        )
        for group_key, count, sums, products in sums_df.collect()
    }


def _moments_from_sums(
    origin: np.ndarray, count: int, sums: Sequence[float], products: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute means and covariances from the shifted sums and the upper triangle of the sums of products."""
    offset = np.array(sums) / count
    mean_products = np.empty((len(origin), len(origin)))
    upper_indices = np.triu_indices(len(origin))
    mean_products[upper_indices] = mean_products.T[upper_indices] = (
        np.array(products) / count
    )
    covariance = mean_products - np.outer(offset, offset)
    has_variance = np.diag(covariance) > _ZERO_VARIANCE_TOLERANCE * np.diag(
        mean_products
    )
    return origin + offset, np.where(
        np.outer(has_variance, has_variance), covariance, 0.0
    )
