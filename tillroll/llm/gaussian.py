"""Means and covariances from Spark aggregates, and the chi-squared CDF and quantile function."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def moment_sums(features: Sequence[str]) -> Column:
    """Aggregate the row count, feature sums and pairwise product sums into a single array."""
    products = [
        f"{left} * {right}"
        for left, right in combinations_with_replacement(features, 2)
    ]
    return F.expr(
        f"array({', '.join(f'sum({term})' for term in ['1d', *features, *products])})"
    )


def mean_and_covariance(
    moments: Sequence[float], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and covariance matrix from the output of ``moment_sums``."""
    averages = np.asarray(moments[1:]) / moments[0]
    mean = averages[:n_features]
    products = np.zeros((n_features, n_features))
    products[np.triu_indices(n_features)] = averages[n_features:]
    return mean, products + np.triu(products, 1).T - np.outer(mean, mean)


def chi2_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF with ``dof`` degrees of freedom at ``value``."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(int(value) + 50)
    )


def chi2_quantile(probability: float, dof: int) -> float:
    """Invert the chi-squared CDF with ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi2_cdf(mid, dof) < probability else (low, mid)
    return high
