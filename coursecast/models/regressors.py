"""Configuration, training and inference for the five MLlib regression pipelines."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, stddev_pop

from coursecast.models.inputs import TARGETS
from coursecast.operators.sizing import checkpoint
from coursecast.session import run_concurrently

LINEAR = "Linear Regression"
RIDGE = "Ridge"
LASSO = "Lasso"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
REGRESSORS = (LINEAR, RIDGE, LASSO, FOREST, BOOSTING)

# The features are collinear. A near-zero ridge penalty keeps the normal equations solvable
# and selects the minimum-norm least-squares solution.
NEAR_ZERO_PENALTY = 1e-9
SOLVER_ITERATIONS = 10_000

# MLlib's single-pass normal solver supports up to this many features. Above that, L-BFGS makes
# one pass per iteration and stops when the objective's relative change is below the tolerance.
MAX_NORMAL_SOLVER_FEATURES = 4096
WIDE_TOLERANCE = 1e-13

# A Lasso fit has stopped prematurely if its final objective exceeds its best objective by more
# than this fraction of the initial one.
LASSO_TOLERANCE = 1e-9
MAX_LASSO_ATTEMPTS = 4

# Candidate split thresholds per feature. A forest holds statistics for all its trees at once.
FOREST_BINS = 128
BOOSTING_BINS = 256
FOREST_TASK_MEGABYTES = 64

# (min, max) rows per task: fewer do not justify the scheduling overhead, and more are unsafe.
TASK_ROWS = (8_000, 500_000)
PREFERRED_TASKS = 32

# Boosting launches two short tasks per partition and tree level, so it uses larger partitions.
BOOSTING_TASK_ROWS = (100_000, 500_000)


@dataclass(frozen=True)
class Settings:
    """Hyperparameters. Penalties are relative to the SSE for Ridge and half the MSE for Lasso."""

    ridge_penalty: float = 10.0
    lasso_penalty: float = 1.0
    forest_trees: int = 100
    forest_depth: int = 5
    boosting_trees: int = 100
    boosting_depth: int = 3
    learning_rate: float = 0.05
    seed: int = 42


DEFAULT_SETTINGS = Settings()


class ModelSpec(NamedTuple):
    """The target, regressor and hyperparameters of a model to fit."""

    target: str
    regressor: str
    settings: Settings = DEFAULT_SETTINGS


Models = Mapping[ModelSpec, PipelineModel]


def build_model_specs(
    regressors: Sequence[str] = REGRESSORS,
    targets: Iterable[str] = TARGETS,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[ModelSpec]:
    """Build a spec for each (target, regressor) pair; defaults to all ten models."""
    return [
        ModelSpec(target, name, settings) for target in targets for name in regressors
    ]


def fit_models(
    train: DataFrame, specs: Iterable[ModelSpec]
) -> dict[ModelSpec, PipelineModel]:
    """Fit one model per spec on the training feature matrix.

    Gradient boosting runs hundreds of short sequential jobs, so all fits run concurrently.
    """
    specs = list(specs)
    examples = boosting_examples = _TrainingData.of(train)
    num_partitions = _choose_num_partitions(examples.count, BOOSTING_TASK_ROWS)
    if num_partitions < _choose_num_partitions(examples.count, TASK_ROWS) and any(
        s.regressor == BOOSTING for s in specs
    ):
        boosting_examples = replace(
            examples, rows=_repartition_for_training(examples.rows, num_partitions)
        )
    fit_fns = {
        s: partial(_fit, s, boosting_examples if s.regressor == BOOSTING else examples)
        for s in specs
    }
    return run_concurrently(train.sparkSession, fit_fns)


def predict(encoded_df: DataFrame, models: Mapping[str, PipelineModel]) -> DataFrame:
    """Add a prediction column per model, named by its key in `models`, and drop `features`."""
    df = encoded_df
    for name, model in models.items():
        df = model.transform(df).select(*df.columns, col("prediction").alias(name))
    return df.drop("features")


@dataclass(frozen=True)
class _TrainingData:
    """Training data checkpointed for iterative fitting, with the statistics the solvers need."""

    rows: DataFrame
    count: int
    deviations: Mapping[str, float]
    varying_features: list[int]

    @classmethod
    def of(cls, train: DataFrame) -> _TrainingData:
        row_count = train.count()
        if row_count == 0:
            raise ValueError("There are no complete courses to train on.")
        df = _repartition_for_training(
            train, _choose_num_partitions(row_count, TASK_ROWS)
        )
        stats = df.agg(
            Summarizer.metrics("min", "max").summary(col("features")).alias("bounds"),
            *(stddev_pop(column).alias(target) for target, column in TARGETS.items()),
        ).first()
        non_constant_indices = [
            i for i, (low, high) in enumerate(zip(*stats.bounds)) if low < high
        ]
        return cls(
            df,
            row_count,
            {target: stats[target] for target in TARGETS},
            non_constant_indices or [0],
        )


def _choose_num_partitions(row_count: int, task_row_bounds: tuple[int, int]) -> int:
    max_partitions, min_partitions = (
        math.ceil(row_count / bound) for bound in task_row_bounds
    )
    return max(min_partitions, min(max_partitions, PREFERRED_TASKS))


def _repartition_for_training(train: DataFrame, tasks: int) -> DataFrame:
    # Random forest bootstrap samples depend on row position, so partition and sort deterministically.
    sorted_df = train.repartition(tasks, "course_id").sortWithinPartitions("course_id")
    return checkpoint(sorted_df.select("course_id", "features", *TARGETS.values()))


def _fit(spec: ModelSpec, examples: _TrainingData) -> PipelineModel:
    if spec.regressor == LASSO:
        return _fit_lasso(spec, examples)
    is_ensemble = spec.regressor in (FOREST, BOOSTING)
    stages = (
        [_build_ensemble(spec)] if is_ensemble else _build_linear_stages(spec, examples)
    )
    return Pipeline(stages=stages).fit(examples.rows)


def _fit_lasso(spec: ModelSpec, examples: _TrainingData) -> PipelineModel:
    """Fit the Lasso, retrying if MLlib mistakes an increase in the objective for convergence.

    Each retry adds a copy of every feature, changing the optimization path but not the minimum.
    """
    for copies in range(1, MAX_LASSO_ATTEMPTS + 1):
        model = Pipeline(stages=_build_linear_stages(spec, examples, copies)).fit(
            examples.rows
        )
        objectives = model.stages[-1].summary.objectiveHistory
        if objectives[-1] - min(objectives) <= LASSO_TOLERANCE * objectives[0]:
            return model
    raise ArithmeticError(f"The Lasso did not converge for {spec}.")


def _build_linear_stages(
    spec: ModelSpec, examples: _TrainingData, copies: int = 1
) -> list:
    # MLlib averages the loss and divides the ridge penalty by the target's standard deviation.
    target_stddev = examples.deviations[spec.target]
    penalties = {
        LINEAR: NEAR_ZERO_PENALTY * target_stddev,
        RIDGE: spec.settings.ridge_penalty * target_stddev / examples.count,
        LASSO: spec.settings.lasso_penalty,
    }
    is_wide = copies * len(examples.varying_features) > MAX_NORMAL_SOLVER_FEATURES
    regression = LinearRegression(
        featuresCol="varying",
        labelCol=TARGETS[spec.target],
        regParam=penalties[spec.regressor],
        elasticNetParam=float(spec.regressor == LASSO),
        standardization=False,
        solver="l-bfgs" if is_wide else "normal",
        maxIter=SOLVER_ITERATIONS,
        tol=WIDE_TOLERANCE if is_wide else 0.0,
    )
    # Drop constant features: they carry no signal and would force a fallback from MLlib's exact solver.
    slicer = VectorSlicer(
        inputCol="features", outputCol="varying", indices=examples.varying_features
    )
    if copies == 1:
        return [slicer, regression]
    assembler = VectorAssembler(inputCols=["varying"] * copies, outputCol="repeated")
    return [slicer, assembler, regression.setFeaturesCol("repeated")]


def _build_ensemble(spec: ModelSpec) -> RandomForestRegressor | GBTRegressor:
    settings = spec.settings
    common_params = {"labelCol": TARGETS[spec.target], "seed": settings.seed}
    if spec.regressor == FOREST:
        return RandomForestRegressor(
            numTrees=settings.forest_trees,
            maxDepth=settings.forest_depth,
            featureSubsetStrategy="all",
            maxBins=FOREST_BINS,
            maxMemoryInMB=FOREST_TASK_MEGABYTES,
            **common_params,
        )
    # MLlib fits each tree after the first to twice the residual, so halve the step size.
    return GBTRegressor(
        maxIter=settings.boosting_trees,
        maxDepth=settings.boosting_depth,
        stepSize=settings.learning_rate / 2,
        maxBins=BOOSTING_BINS,
        **common_params,
    )
