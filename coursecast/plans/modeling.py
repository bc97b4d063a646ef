"""Queries that fit, compare and explain the regressors. Each query fits its models from scratch."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coursecast.models import diagnostics, evaluation, penalty_path
from coursecast.models.dataset import Dataset, prepare_dataset
from coursecast.models.inputs import DEMAND, REVENUE, TARGETS
from coursecast.models.regressors import (
    BOOSTING,
    DEFAULT_SETTINGS,
    FOREST,
    LASSO,
    LINEAR,
    REGRESSORS,
    RIDGE,
    Models,
    Settings,
    fit_models,
    build_model_specs,
)
from coursecast.models.split import TEST, TRAIN
from coursecast.plans.inputs import load_courses_with_teachers


def linear_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict demand and revenue for courses with complete data using ordinary least squares."""
    return _fit_and_predict(_load_dataset(spark, data_dir), LINEAR, settings)


def ridge_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict demand and revenue for courses with complete data using ridge regression."""
    return _fit_and_predict(_load_dataset(spark, data_dir), RIDGE, settings)


def lasso_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict demand and revenue for courses with complete data using Lasso regression."""
    return _fit_and_predict(_load_dataset(spark, data_dir), LASSO, settings)


def forest_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict demand and revenue for courses with complete data using a random forest."""
    return _fit_and_predict(_load_dataset(spark, data_dir), FOREST, settings)


def boosting_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict demand and revenue for courses with complete data using gradient-boosted trees."""
    return _fit_and_predict(_load_dataset(spark, data_dir), BOOSTING, settings)


def overfit_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare training and test errors for all ten models."""
    dataset = _load_dataset(spark, data_dir)
    report = evaluation.overfit_report(dataset.matrix, _fit(dataset, settings))
    return dataset.with_counts(report, "train_rows", "test_rows")


def leak_free_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute test errors for all ten models, using training-only benchmarks to avoid leakage."""
    dataset = prepare_dataset(
        load_courses_with_teachers(spark, data_dir), benchmarks_from="train"
    )
    leaderboard = evaluation.leaderboard(dataset.side(TEST), _fit(dataset, settings))
    return dataset.with_counts(leaderboard, "test_rows", "default_rows")


def cross_validated_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate all ten models with three-fold cross-validation on the training set."""
    train_df = _load_dataset(spark, data_dir).side(TRAIN)
    return evaluation.cross_validate(train_df, build_model_specs(settings=settings))


def demand_coefficients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the feature coefficients of the Lasso demand model."""
    dataset = _load_dataset(spark, data_dir)
    (lasso_model,) = _fit(dataset, settings, [LASSO], [DEMAND]).values()
    return diagnostics.coefficients(dataset, lasso_model)


def revenue_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return feature importances for the random forest and gradient-boosted revenue models."""
    dataset = _load_dataset(spark, data_dir)
    forest_model, gbt_model = _fit(
        dataset, settings, [FOREST, BOOSTING], [REVENUE]
    ).values()
    return diagnostics.importances(dataset, forest_model, gbt_model)


def lasso_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand model's Lasso regularization path, showing accuracy versus sparsity."""
    return penalty_path.lasso_path(_load_dataset(spark, data_dir))


def boosting_error_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the revenue model's errors per boosting iteration to show where improvement stops."""
    dataset = _load_dataset(spark, data_dir)
    (gbt_model,) = _fit(dataset, settings, [BOOSTING], [REVENUE]).values()
    curve = diagnostics.boosting_curve(dataset, gbt_model)
    return dataset.with_counts(curve, "train_rows", "test_rows")


def _load_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return prepare_dataset(load_courses_with_teachers(spark, data_dir))


def _fit(
    dataset: Dataset,
    settings: Settings,
    regressors: Sequence[str] = REGRESSORS,
    targets: Iterable[str] = TARGETS,
) -> Models:
    return fit_models(
        dataset.side(TRAIN), build_model_specs(regressors, targets, settings)
    )


def _fit_and_predict(dataset: Dataset, regressor: str, settings: Settings) -> DataFrame:
    predictions = evaluation.predictions(
        dataset.matrix, _fit(dataset, settings, [regressor])
    )
    return predictions.select(
        "target", "course_id", "split_name", "actual", "prediction"
    )
