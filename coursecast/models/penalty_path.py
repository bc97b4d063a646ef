"""Lasso regularization path."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coursecast.models.dataset import Dataset, filter_split
from coursecast.models.diagnostics import linear_weights
from coursecast.models.inputs import DEMAND, TARGETS
from coursecast.models.regressors import LASSO, ModelSpec, Settings, fit_models
from coursecast.models.split import TEST, TRAIN
from coursecast.session import run_concurrently_ordered
from coursecast.sources.tables import create_local_df

PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)
MIN_ACTIVE_WEIGHT = 1e-6

# Fraction of each successive fit's prediction that is subtracted from the target.
REFINEMENT = (0.99, 1.0)


def lasso_path(
    dataset: Dataset, target: str = DEMAND, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return the objective, train and test RMSE, and active feature count for each penalty."""
    spark = dataset.matrix.sparkSession
    results = run_concurrently_ordered(
        spark,
        *(
            partial(_evaluate_penalty, dataset, target, penalty)
            for penalty in penalties
        ),
    )
    return create_local_df(
        spark,
        ((step_no, *result) for step_no, result in enumerate(results, 1)),
        "step_no int, penalty double, objective double, train_rmse double, test_rmse double,"
        " active_features int",
    )


def _evaluate_penalty(dataset: Dataset, target: str, penalty: float) -> tuple:
    """Fit and evaluate the Lasso for one penalty.

    MLlib's precision is relative to the target's standard deviation, which is too coarse for a
    small penalty. To refine the solution, subtract most of the first fit and refit on the residual.
    The remaining weights keep their signs, so the two fits sum to the original problem's optimum.
    """
    spec = ModelSpec(target, LASSO, Settings(lasso_penalty=penalty))
    label_col = TARGETS[target]
    residual_df = dataset.matrix
    weights = np.zeros(len(dataset.encoder.feature_names))
    for fraction in REFINEMENT:
        model = fit_models(filter_split(residual_df, TRAIN), [spec])[spec]
        weights += fraction * linear_weights(model, len(weights))
        residual = col(label_col) - fraction * col("prediction")
        residual_df = (
            model.transform(residual_df)
            .withColumn(label_col, residual)
            .select(residual_df.columns)
        )
    rmse_exprs = (
        f"sqrt(avg(if(split_name = '{s}', pow({label_col}, 2), NULL)))"
        for s in (TRAIN, TEST)
    )
    (train_rmse, test_rmse), abs_weights = residual_df.selectExpr(
        *rmse_exprs
    ).first(), np.abs(weights)
    objective = train_rmse**2 / 2 + penalty * abs_weights.sum()
    return (
        penalty,
        objective,
        train_rmse,
        test_rmse,
        sum(abs_weights > MIN_ACTIVE_WEIGHT),
    )
