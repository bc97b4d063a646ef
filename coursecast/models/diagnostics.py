"""Model diagnostics: coefficients, feature importances and boosting learning curves.

These tables have one row per feature or tree, and are built from model parameters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coursecast.models.dataset import Dataset
from coursecast.models.inputs import DEMAND, REVENUE
from coursecast.models.split import TEST, TRAIN
from coursecast.session import run_concurrently
from coursecast.sources.tables import create_local_df


def linear_weights(model: PipelineModel, n_features: int) -> np.ndarray:
    """Return each feature's linear coefficient, summed over its copies; 0 for constant features."""
    indices = model.stages[0].getIndices()
    weights = np.zeros(n_features)
    weights[indices] = (
        model.stages[-1].coefficients.toArray().reshape(-1, len(indices)).sum(axis=0)
    )
    return weights


def coefficients(dataset: Dataset, model: PipelineModel) -> DataFrame:
    """Return a linear model's coefficients, ranked by magnitude."""
    names = dataset.encoder.feature_names
    weights = linear_weights(model, len(names))
    return create_local_df(
        dataset.matrix.sparkSession,
        _rank_by_last_value(names, weights, np.abs(weights)),
        "feature string, coefficient double, abs_coefficient double, driver_rank int",
    )


def importances(
    dataset: Dataset, forest: PipelineModel, boosting: PipelineModel
) -> DataFrame:
    """Return the feature importances of both ensembles, ranked by boosting importance."""
    scores = (
        model.stages[-1].featureImportances.toArray() for model in (forest, boosting)
    )
    return create_local_df(
        dataset.matrix.sparkSession,
        _rank_by_last_value(dataset.encoder.feature_names, *scores),
        "feature string, forest_importance double, boosting_importance double, importance_rank int",
    )


def strongest_features(
    demand: DataFrame, revenue: DataFrame, top_n: int = 10
) -> DataFrame:
    """Union the `top_n` rows each of the demand `coefficients` and the revenue `importances`."""
    weights = demand.selectExpr(
        f"'{DEMAND}' AS target", "driver_rank", "feature", "coefficient AS weight"
    ).union(
        revenue.selectExpr(
            f"'{REVENUE}'", "importance_rank", "feature", "boosting_importance"
        )
    )
    return weights.filter(col("driver_rank") <= top_n).withColumn(
        "strength", F.abs("weight")
    )


def boosting_curve(dataset: Dataset, model: PipelineModel) -> DataFrame:
    """Return train and test RMSE after each boosting round, flagging the lowest test RMSE."""
    spark = dataset.matrix.sparkSession
    gbt_model = model.stages[-1]
    mse_by_split = run_concurrently(
        spark,
        {
            split: partial(
                gbt_model.evaluateEachIteration, dataset.side(split), "squared"
            )
            for split in (TRAIN, TEST)
        },
    )
    train_rmse, test_rmse = (
        [math.sqrt(mse) for mse in mse_by_split[split]] for split in (TRAIN, TEST)
    )
    best_index = test_rmse.index(min(test_rmse))
    return create_local_df(
        spark,
        (
            (i + 1, train_rmse[i], test_rmse[i], i == best_index)
            for i in range(len(train_rmse))
        ),
        "round_no int, train_rmse double, test_rmse double, is_best boolean",
    )


def _rank_by_last_value(names: Sequence[str], *values: np.ndarray) -> list[tuple]:
    """Return `(name, *values, rank)` rows, ranked by the last value descending, then by name."""
    rows = zip(names, *(column.tolist() for column in values), strict=True)
    sorted_rows = sorted(rows, key=lambda row: (-row[-1], row[0]))
    return [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
