"""Model training job and queries over the saved model bundle."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coursecast.models import bundle, scoring
from coursecast.models.dataset import prepare_dataset
from coursecast.models.regressors import (
    DEFAULT_SETTINGS,
    Settings,
    fit_models,
    build_model_specs,
)
from coursecast.models.split import TRAIN
from coursecast.plans.inputs import load_courses_with_teachers
from coursecast.plans.preparation import model_inputs
from coursecast.session import get_work_folder
from coursecast.sources import files
from coursecast.sources.schemas import COURSES, TEACHERS, TRANSACTIONS
from coursecast.sources.tables import table_path


def train_and_save_models(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and compare ten models, replace the saved bundle, and return its leaderboards."""
    bundle_dir = bundle_dir or default_bundle_dir(spark, data_dir)
    bundle.save_bundle(spark, train(spark, data_dir, settings), bundle_dir)
    return bundle.load_bundle_tables(spark, bundle_dir)[bundle.LEADERBOARD]


def saved_model_metadata(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Return the saved bundle's leaderboards, top importances, benchmarks and scaler statistics."""
    tables = bundle.load_bundle_tables(
        spark, _ensure_bundle(spark, data_dir, bundle_dir)
    )
    return bundle.describe_bundle(tables)


def rescore_catalog(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Find courses whose sales are above or below the saved models' predictions."""
    saved_bundle = load_or_train(spark, data_dir, bundle_dir)
    return scoring.rescore_catalog(model_inputs(spark, data_dir), saved_bundle)


def train(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> bundle.Bundle:
    """Fit ten models on the tables in `data_dir` and return a new bundle."""
    dataset = prepare_dataset(load_courses_with_teachers(spark, data_dir))
    models = fit_models(dataset.side(TRAIN), build_model_specs(settings=settings))
    return bundle.build_bundle(dataset, models)


def load_or_train(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> bundle.Bundle:
    """Load the saved bundle, first training it on `data_dir` if it is missing or incomplete."""
    return bundle.load_bundle(spark, _ensure_bundle(spark, data_dir, bundle_dir))


def default_bundle_dir(spark: SparkSession, data_dir: str) -> str:
    """Return this application's bundle directory, keyed by a fingerprint of the input tables."""
    table_paths = (
        table_path(spark, data_dir, table)
        for table in (COURSES, TRANSACTIONS, TEACHERS)
    )
    fingerprint = repr([files.signature(spark, path) for path in table_paths])
    return f"{get_work_folder(spark)}/bundle-{hashlib.sha256(fingerprint.encode()).hexdigest()}"


def _ensure_bundle(spark: SparkSession, data_dir: str, bundle_dir: str | None) -> str:
    bundle_dir = bundle_dir or default_bundle_dir(spark, data_dir)
    bundle.ensure_bundle(spark, bundle_dir, partial(train, spark, data_dir))
    return bundle_dir
