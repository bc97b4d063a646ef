"""Model evaluation and comparison.

All models are scored in a single pass, and a single aggregation computes their metrics. The
ranking windows are small: each partition has one row per model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    first,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from coursecast.functions.numeric import round_even, is_non_constant
from coursecast.models.inputs import DEMAND, REVENUE, TARGETS
from coursecast.models.regressors import Models, ModelSpec, fit_models, predict
from coursecast.models.split import TEST, TRAIN, with_fold
from coursecast.operators.joins import union_all
from coursecast.operators.proposals import with_heuristic_forecast
from coursecast.session import run_concurrently

REPORTED_DIGITS = {"mae": 2, "rmse": 2, "r2": 4}

# Baseline predictors, which need no training, mapped to their prediction columns.
BASELINES = {
    (DEMAND, "Category Average"): "category_avg_enrollment",
    (REVENUE, "Category Average"): "category_avg_revenue",
    (DEMAND, "Heuristic"): "forecast_demand",
    (REVENUE, "Heuristic"): "forecast_revenue",
}


def predictions(matrix: DataFrame, models: Models) -> DataFrame:
    """Return `actual` and `prediction`, with one row per course, `target` and `model`."""
    columns = {spec: f"prediction_{index}" for index, spec in enumerate(models)}
    scored_df = predict(
        matrix, {columns[spec]: model for spec, model in models.items()}
    )
    return _unpivot_predictions(
        scored_df, {(s.target, s.regressor): name for s, name in columns.items()}
    )


def regression_metrics(predictions_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute unrounded `mae`, `rmse` and `r2` per group; `r2` is null for a constant target."""
    error = col("actual") - col("prediction")
    mse = avg(error * error)
    return predictions_df.groupBy(*group_cols).agg(
        count("*").alias("course_count"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        when(is_non_constant("actual"), 1 - try_divide(mse, var_pop("actual"))).alias(
            "r2"
        ),
    )


def baseline_metrics(courses: DataFrame) -> DataFrame:
    """Compute metrics for the `BASELINES` on the train and test splits of the model inputs."""
    forecast_df = with_heuristic_forecast(
        courses.withColumn("domain_match", col("expertise_match_score") == 1)
    )
    predictions_df = _unpivot_predictions(forecast_df, BASELINES).withColumnRenamed(
        "model", "predictor"
    )
    return regression_metrics(predictions_df, "target", "predictor", "split_name")


def leaderboard(test: DataFrame, models: Models) -> DataFrame:
    """Return each model's rounded test metrics and its rank by R2 within its target."""
    metrics = _round_metrics(
        regression_metrics(predictions(test, models), "target", "model")
    )
    return metrics.select(
        "target", "model", *REPORTED_DIGITS, _rank("r2").alias("model_rank")
    )


def overfit_report(matrix: DataFrame, models: Models) -> DataFrame:
    """Compare each model's train and test metrics; a large gap indicates overfitting."""
    split_metrics = regression_metrics(
        predictions(matrix, models), "target", "model", "split_name"
    )
    return (
        _round_metrics(split_metrics)
        .groupBy("target", "model")
        .pivot("split_name", [TRAIN, TEST])
        .agg(*(first(metric).alias(metric) for metric in REPORTED_DIGITS))
        .select(
            "target",
            "model",
            "train_mae",
            "test_mae",
            "test_rmse",
            "train_r2",
            "test_r2",
        )
        .withColumn("model_rank", _rank("test_r2"))
    )


def cross_validate(
    train: DataFrame, specs: Sequence[ModelSpec], num_folds: int = 3
) -> DataFrame:
    """Run k-fold cross-validation and return each model's metrics per held-out fold.

    For each target, `is_best` flags the rows of the model with the highest mean R2.
    """
    folds_df = with_fold(train, num_folds)

    def predict_out_of_fold(fold: int) -> DataFrame:
        models = fit_models(folds_df.filter(col("fold") != fold), specs)
        return predictions(folds_df.filter(col("fold") == fold), models)

    non_empty_folds = folds_df.agg(collect_set("fold")).first()[0]
    if len(non_empty_folds) < 2:
        raise ValueError("Cross-validation needs courses in at least two folds.")
    results = run_concurrently(
        train.sparkSession,
        {fold: partial(predict_out_of_fold, fold) for fold in non_empty_folds},
    )
    return (
        regression_metrics(union_all(results.values()), "target", "model", "fold")
        .withColumnRenamed("course_count", "fold_rows")
        .withColumn("mean_r2", avg("r2").over(Window.partitionBy("target", "model")))
        .withColumn("is_best", _rank("mean_r2") == 1)
    )


def _unpivot_predictions(
    df: DataFrame, columns: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Unpivot prediction columns, keyed by (target, model name), into long format."""
    structs_sql = ", ".join(
        f"struct('{target}' AS target, '{model}' AS model,"
        f" double({TARGETS[target]}) AS actual, double({column}) AS prediction)"
        for (target, model), column in columns.items()
    )
    return df.selectExpr("*", f"inline(array({structs_sql}))").drop(*columns.values())


def _round_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {
            name: round_even(col(name), digits)
            for name, digits in REPORTED_DIGITS.items()
        }
    )


def _rank(score_col: str) -> Column:
    return dense_rank().over(
        Window.partitionBy("target").orderBy(desc(score_col), "model")
    )
