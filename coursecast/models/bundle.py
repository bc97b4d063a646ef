"""The model bundle: two selected models, their scaler and their metadata, stored in one folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from coursecast.models import diagnostics, encoding, evaluation
from coursecast.models.dataset import Dataset
from coursecast.models.encoding import FeatureEncoder
from coursecast.models.inputs import DEMAND, REVENUE
from coursecast.models.regressors import BOOSTING, FOREST, LASSO, Models
from coursecast.models.split import TEST
from coursecast.operators.categories import BENCHMARKS
from coursecast.operators.joins import union_all
from coursecast.session import run_concurrently, run_concurrently_ordered
from coursecast.sources import files
from coursecast.sources.store import Store

# The regressor served for each target. The choice is pinned so that forecast behaviour stays
# stable when a particular holdout reorders the leaderboard.
SELECTED_REGRESSORS = {DEMAND: LASSO, REVENUE: BOOSTING}

MODEL_FOLDERS = {DEMAND: "demand_model", REVENUE: "revenue_model"}
SCALER = "scaler"
VOCABULARY = "metadata/vocabulary"
CATEGORY_BENCHMARKS = "metadata/category_benchmarks"
LEADERBOARD = "metadata/leaderboard"
IMPORTANCES = "metadata/importances"
FEATURES = "metadata/features"
TABLE_SCHEMAS = {
    SCALER: encoding.SCALER_SCHEMA,
    FEATURES: encoding.FEATURES_SCHEMA,
    VOCABULARY: "column_name string, column_value string, feature string, is_dropped boolean,"
    " course_count bigint",
    CATEGORY_BENCHMARKS: "course_category string, category_avg_revenue double,"
    " category_avg_enrollment double, category_avg_price double",
    LEADERBOARD: "target string, model string, mae double, rmse double, r2 double, model_rank int,"
    " selected boolean, train_rows bigint, test_rows bigint, dropped_rows bigint",
    IMPORTANCES: "feature string, forest_importance double, boosting_importance double,"
    " importance_rank int",
}
SUCCESS_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Bundle:
    """Scoring artifacts: a model per target, the encoder, and the tables in `TABLE_SCHEMAS`."""

    models: Mapping[str, PipelineModel]
    encoder: FeatureEncoder
    tables: Mapping[str, DataFrame]


def build_bundle(
    dataset: Dataset, models: Models, selected: Mapping[str, str] = SELECTED_REGRESSORS
) -> Bundle:
    """Evaluate the ten models fitted on a dataset and bundle the `selected` one for each target."""
    models_by_key = {
        (spec.target, spec.regressor): model for spec, model in models.items()
    }
    regressor_by_target = create_map(
        *(lit(name) for pair in selected.items() for name in pair)
    )
    leaderboard = evaluation.leaderboard(dataset.side(TEST), models).withColumn(
        "selected", col("model") == regressor_by_target[col("target")]
    )
    return Bundle(
        models={
            target: models_by_key[target, regressor]
            for target, regressor in selected.items()
        },
        encoder=dataset.encoder,
        tables={
            SCALER: dataset.scaler_table(),
            FEATURES: dataset.feature_table(),
            VOCABULARY: dataset.vocabulary,
            CATEGORY_BENCHMARKS: dataset.benchmarks,
            LEADERBOARD: dataset.with_counts(
                leaderboard, "train_rows", "test_rows", "dropped_rows"
            ),
            IMPORTANCES: diagnostics.importances(
                dataset,
                models_by_key[REVENUE, FOREST],
                models_by_key[REVENUE, BOOSTING],
            ),
        },
    )


def save_bundle(spark: SparkSession, bundle: Bundle, folder: str) -> None:
    """Save a new bundle version. Readers see the previous version until all writes complete."""
    writers = {
        MODEL_FOLDERS[target]: model.save for target, model in bundle.models.items()
    }
    writers |= {name: table.write.parquet for name, table in bundle.tables.items()}

    def save(name: str, path: str) -> None:
        writers[name](path)
        files.create_marker(spark, f"{path}/{SUCCESS_MARKER}")

    with Store(spark, folder).new_version() as staged:
        run_concurrently(
            spark, {name: partial(save, name, staged.path(name)) for name in writers}
        )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the latest bundle has both models, the scaler and all its metadata."""
    store = Store(spark, folder)
    versions = store.versions()
    return bool(versions) and all(
        files.exists(spark, f"{store.path(name, versions[-1].number)}/{SUCCESS_MARKER}")
        for name in (*MODEL_FOLDERS.values(), *TABLE_SCHEMAS)
    )


def ensure_bundle(
    spark: SparkSession, folder: str, train: Callable[[], Bundle]
) -> bool:
    """Train and save a bundle unless the folder has a complete one. Return whether training ran."""
    if is_complete(spark, folder):
        return False
    save_bundle(spark, train(), folder)
    return True


def load_bundle(spark: SparkSession, folder: str) -> Bundle:
    """Load the latest bundle, pinned to its version so that later saves do not affect it."""
    resolve_path = _get_latest_path_resolver(spark, folder)
    tables = _read_tables(spark, resolve_path)
    scaling, indicators, *models = run_concurrently_ordered(
        spark,
        partial(encoding.fetch_scaling, tables[SCALER]),
        partial(encoding.fetch_indicators, tables[VOCABULARY]),
        *(
            partial(PipelineModel.load, resolve_path(name))
            for name in MODEL_FOLDERS.values()
        ),
    )
    return Bundle(
        dict(zip(MODEL_FOLDERS, models)), FeatureEncoder(scaling, indicators), tables
    )


def load_bundle_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the latest bundle's tables without the cost of loading its models."""
    return _read_tables(spark, _get_latest_path_resolver(spark, folder))


def describe_bundle(
    tables: Mapping[str, DataFrame], top_features: int = 12
) -> DataFrame:
    """Unpivot a bundle's statistics into `section`, `item`, `measure` and `stored_value` rows."""
    top_importances = tables[IMPORTANCES].filter(col("importance_rank") <= top_features)
    sections = [
        (tables[LEADERBOARD], "target", "model", evaluation.REPORTED_DIGITS),
        (
            top_importances,
            "'importance'",
            "feature",
            ("forest_importance", "boosting_importance"),
        ),
        (tables[CATEGORY_BENCHMARKS], "'benchmark'", "course_category", BENCHMARKS),
        (tables[SCALER], "'scaler'", "feature", ("train_mean", "train_scale")),
    ]
    return union_all(
        table.selectExpr(f"{section} AS section", f"{item} AS item", *measures).unpivot(
            ["section", "item"], list(measures), "measure", "stored_value"
        )
        for table, section, item, measures in sections
    )


def _get_latest_path_resolver(spark: SparkSession, folder: str) -> Callable[[str], str]:
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"There is no complete model bundle in {folder}.")
    store = Store(spark, folder)
    return partial(store.path, number=store.versions()[-1].number)


def _read_tables(
    spark: SparkSession, resolve_path: Callable[[str], str]
) -> dict[str, DataFrame]:
    return {
        name: spark.read.schema(schema).parquet(resolve_path(name))
        for name, schema in TABLE_SCHEMAS.items()
    }
