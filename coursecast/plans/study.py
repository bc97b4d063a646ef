"""End-to-end catalog analysis pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.models import diagnostics, evaluation
from coursecast.models.dataset import prepare_dataset
from coursecast.models.inputs import DEMAND, REVENUE, TARGETS
from coursecast.models.regressors import (
    BOOSTING,
    FOREST,
    LASSO,
    ModelSpec,
    fit_models,
    build_model_specs,
)
from coursecast.models.split import TRAIN
from coursecast.operators import features, merging
from coursecast.plans.audit import build_audit_tables
from coursecast.plans.exploration import build_exploration_tables
from coursecast.plans.preparation import NUMERIC_FEATURES, build_matrix_tables
from coursecast.plans.reports import finalize_reporting_tables
from coursecast.session import run_concurrently
from coursecast.sources.schemas import CATALOG_TABLES, COURSES, TEACHERS
from coursecast.sources.store import (
    LOOKUP_PARQUET_OPTIONS,
    DraftVersion,
    open_output_store,
)
from coursecast.sources.tables import load_tables_with_extra_columns


def full_catalog_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit, merge, explore and model the catalog; return the top ten features for each target.

    The course summary is computed once and reused. The pipeline steps then run concurrently,
    and all output tables are published as a single version.
    """
    tables = load_tables_with_extra_columns(spark, data_dir, *CATALOG_TABLES)
    with open_output_store(spark, output_dir).new_version() as draft:
        summary = draft.write("course_summary", merging.course_summary(tables))
        courses_with_teachers = summary.select(
            *COURSES.columns, *TARGETS.values(), *TEACHERS.columns
        )
        master = merging.master_transactions(tables)
        steps = {
            "models": lambda: _write_model_study(draft, courses_with_teachers),
            "audit": lambda: draft.write_all(build_audit_tables(tables)),
            "reports": lambda: finalize_reporting_tables(
                draft,
                draft.write("master_transactions", master, LOOKUP_PARQUET_OPTIONS),
                summary,
            ),
            "exploration": lambda: draft.write_all(
                build_exploration_tables(courses_with_teachers)
            ),
        }
        return run_concurrently(spark, steps)["models"]["strongest_features"]


def _write_model_study(draft: DraftVersion, summary: DataFrame) -> dict[str, DataFrame]:
    dataset = prepare_dataset(summary)
    models = fit_models(dataset.side(TRAIN), build_model_specs())
    overfit_metrics = evaluation.overfit_report(dataset.matrix, models)
    demand_coefficients = diagnostics.coefficients(
        dataset, models[ModelSpec(DEMAND, LASSO)]
    )
    revenue_importances = diagnostics.importances(
        dataset,
        models[ModelSpec(REVENUE, FOREST)],
        models[ModelSpec(REVENUE, BOOSTING)],
    )
    features_df = features.course_features(summary)
    return draft.write_all(
        {
            "course_features": features_df.select("course_id", *NUMERIC_FEATURES),
            "course_buckets": features_df.select("course_id", *features.BUCKET_COLUMNS),
            **build_matrix_tables(dataset),
            "overfit_report": dataset.with_counts(
                overfit_metrics, "train_rows", "test_rows"
            ),
            "demand_coefficients": demand_coefficients,
            "revenue_feature_importance": revenue_importances,
            "strongest_features": diagnostics.strongest_features(
                demand_coefficients, revenue_importances
            ),
        }
    )
