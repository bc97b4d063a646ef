"""Exact NumPy reference solvers for validating MLlib's linear models."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from coursecast.models.inputs import TARGETS


class DatasetArrays(NamedTuple):
    """IDs, features, targets and the training mask as NumPy arrays sorted by course ID."""

    ids: np.ndarray
    x: np.ndarray
    y: dict[str, np.ndarray]
    train: np.ndarray

    @classmethod
    def of(cls, features_df: DataFrame) -> DatasetArrays:
        pdf = pd.DataFrame(
            features_df.collect(), columns=features_df.columns
        ).sort_values("course_id")
        targets = {
            target: pdf[column].to_numpy(float) for target, column in TARGETS.items()
        }
        is_train = (pdf.split_name == "train").to_numpy()
        features = np.stack([vector.toArray() for vector in pdf.features])
        return cls(pdf.course_id.to_numpy(), features, targets, is_train)


class LinearFit(NamedTuple):
    """A fitted linear model."""

    weights: np.ndarray
    intercept: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.intercept


def fit_intercept(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> LinearFit:
    """Return a model with the given weights and their least-squares intercept."""
    return LinearFit(weights, y.mean() - x.mean(0) @ weights)


def least_squares(x: np.ndarray, y: np.ndarray) -> LinearFit:
    """Return the minimum-norm least-squares fit."""
    return fit_intercept(
        x, y, np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-10)[0]
    )


def ridge(x: np.ndarray, y: np.ndarray, penalty: float = 10.0) -> LinearFit:
    """Fit ridge regression in closed form."""
    centered = x - x.mean(0)
    gram = centered.T @ centered + penalty * np.eye(x.shape[1])
    return fit_intercept(x, y, np.linalg.solve(gram, centered.T @ y))


def lasso(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> LinearFit:
    """Fit lasso regression by running coordinate descent to convergence."""
    centered = x - x.mean(0)
    gram = centered.T @ centered / len(y)
    cov_xy = centered.T @ y / len(y)
    weights = np.zeros(x.shape[1])
    nonconstant_indices = np.flatnonzero(np.ptp(x, axis=0))
    while True:
        prev_weights = weights.copy()
        for j in nonconstant_indices:
            partial_residual_cov = (
                cov_xy[j] - gram[j] @ weights + gram[j, j] * weights[j]
            )
            weights[j] = (
                np.sign(partial_residual_cov)
                * max(abs(partial_residual_cov) - penalty, 0)
                / gram[j, j]
            )
        if np.abs(weights - prev_weights).max() <= 1e-11 * y.std():
            return fit_intercept(x, y, weights)


def compute_regression_metrics(
    actual: np.ndarray, predicted: np.ndarray
) -> tuple[float, float, float]:
    """Return the mean absolute error, root mean squared error and R-squared."""
    mse = np.mean((actual - predicted) ** 2)
    return np.abs(actual - predicted).mean(), np.sqrt(mse), 1 - mse / actual.var()
