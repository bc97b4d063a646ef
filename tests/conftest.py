"""Shared fixtures for the Spark session, test data and trained models."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from coursecast.models import bundle, dataset, regressors
from coursecast.models.split import TRAIN
from coursecast.plans.inputs import load_courses_with_teachers
from coursecast.session import build_session
from tests import catalogs

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that every operator uses its large-table code path."""
    spark.conf.set(BROADCAST_THRESHOLD_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_SETTING)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return catalogs.write_tables(
        tmp_path_factory.mktemp("odd"), **catalogs.EDGE_CASE_CATALOG
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return catalogs.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def prepared(spark: SparkSession, data_dir: str) -> dataset.Dataset:
    return dataset.prepare_dataset(load_courses_with_teachers(spark, data_dir))


@pytest.fixture(scope="session")
def models(prepared: dataset.Dataset) -> regressors.Models:
    return regressors.fit_models(prepared.side(TRAIN), regressors.build_model_specs())


@pytest.fixture(scope="session")
def trained(prepared: dataset.Dataset, models: regressors.Models) -> bundle.Bundle:
    return bundle.build_bundle(prepared, models)


@pytest.fixture(scope="session")
def bundle_dir(
    spark: SparkSession,
    trained: bundle.Bundle,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    folder = str(tmp_path_factory.mktemp("bundle"))
    bundle.save_bundle(spark, trained, folder)
    return folder


@pytest.fixture(scope="session")
def few_trees() -> regressors.Settings:
    """Return small ensemble settings for tests that do not depend on model accuracy."""
    return regressors.Settings(forest_trees=3, boosting_trees=3)
