"""Closed-form linear models fitted from sufficient statistics.

Spark aggregates the feature products into a small Gram matrix, and the system is solved on the
driver. Unlike an iterative fit, this scans the data once. Gram matrices are additive, so models
with overlapping training data share most of the computation. Scoring is a column expression.
"""

from collections.abc import Hashable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Keeps the covariance matrix invertible when a feature is constant.
_MIN_VARIANCE = 1e-6


def summed_products(
    rows: DataFrame, by: str, columns: Sequence[str], weight: str = "1D"
) -> dict[Hashable, np.ndarray]:
    """Compute the weighted Gram matrix of an intercept term and ``columns`` for each group.

    Results are collected to the driver, so ``by`` must have low cardinality.
    """
    terms = ["1D", *columns]
    upper_indices = np.triu_indices(len(terms))
    pairs = zip(*upper_indices, strict=True)
    sums_sql = ", ".join(f"sum({weight} * {terms[i]} * {terms[j]})" for i, j in pairs)
    grams = {}
    for key, values in rows.groupBy(by).agg(expr(f"array({sums_sql})")).collect():
        grams[key] = np.zeros((len(terms), len(terms)))
        grams[key][upper_indices] = grams[key].T[upper_indices] = values
    return grams


def fit_ridge(gram: np.ndarray, penalty: float) -> list[float]:
    """Fit a ridge regression with the last column as the label. Return [intercept, *weights]."""
    means, covariance = _mean_and_covariance(gram)
    weights = np.linalg.solve(
        _regularize_covariance(covariance[:-1, :-1], penalty), covariance[:-1, -1]
    )
    return [float(means[-1] - weights @ means[:-1]), *weights.tolist()]


def center_within_groups(gram: np.ndarray, group_means_gram: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the data after subtracting each row's group mean."""
    centered = gram - group_means_gram
    centered[0, 0] = gram[0, 0]
    return centered


def fit_linear_discriminant(
    grams: dict[str, np.ndarray], penalty: float
) -> dict[str, list[float]]:
    """Fit a linear discriminant per class with equal priors. The top score is the prediction."""
    moments = {label: _mean_and_covariance(gram) for label, gram in grams.items()}
    class_counts = [gram[0, 0] for gram in grams.values()]
    pooled_cov = np.average(
        [cov for _, cov in moments.values()], axis=0, weights=class_counts
    )
    discriminants = {}
    for label, (means, _) in moments.items():
        weights = np.linalg.solve(_regularize_covariance(pooled_cov, penalty), means)
        discriminants[label] = [float(-weights @ means / 2), *weights.tolist()]
    return discriminants


def weighted_sum_sql(features: Iterable[str], weights_col: str = "weights") -> str:
    """Build SQL for a linear score from an array column holding [intercept, *weights]."""
    terms = (
        f"{weights_col}[{i}] * ({feature})"
        for i, feature in enumerate(features, start=1)
    )
    return f"({weights_col}[0] + {' + '.join(terms)})"


def _mean_and_covariance(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    means = gram[0, 1:] / gram[0, 0]
    return means, gram[1:, 1:] / gram[0, 0] - np.outer(means, means)


def _regularize_covariance(covariance: np.ndarray, penalty: float) -> np.ndarray:
    return covariance + np.diag(penalty * np.diag(covariance) + _MIN_VARIANCE)
