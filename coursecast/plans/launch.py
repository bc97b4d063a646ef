"""Launch planning queries that validate, forecast, price and shortlist course proposals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from coursecast.models import scoring
from coursecast.models.bundle import Bundle, load_bundle
from coursecast.models.dataset import (
    filter_split,
    prepare_dataset,
    split_complete_cases,
    materialize_inputs,
)
from coursecast.models.split import TEST
from coursecast.operators import catalog, features
from coursecast.operators import proposals as rules
from coursecast.operators.categories import (
    BENCHMARKS,
    category_benchmarks,
    lookup_benchmarks,
)
from coursecast.operators.sizing import ensure_min_parallelism, stage
from coursecast.plans.inputs import load_courses_with_sales, load_courses_with_teachers
from coursecast.plans.training import load_or_train
from coursecast.sources.schemas import COURSES, PROPOSALS, TRANSACTIONS
from coursecast.sources.store import open_output_store, publish
from coursecast.sources.tables import load_table, load_tables, read_table, table_path


def validate_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each proposal against the allowed ranges and list its failed checks."""
    validated = rules.validate_proposals(load_table(spark, data_dir, PROPOSALS))
    return validated.select("proposal_id", "is_valid", "failed_checks")


def proposal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category benchmarks and derived features for each proposal."""
    return rules.with_proposal_features(
        _load_proposals_with_benchmarks(spark, data_dir, BENCHMARKS)
    ).select(
        "proposal_id",
        "known_category",
        *BENCHMARKS,
        *features.BUCKET_COLUMNS,
        "course_type",
        "course_level_encoded",
        "is_paid",
        "expertise_match_score",
        "instructor_quality_score",
    )


def proposal_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per proposal and model feature, encoded and scaled as in training."""
    proposals = ensure_min_parallelism(
        load_table(spark, data_dir, PROPOSALS), "proposal_id"
    )
    dataset = prepare_dataset(load_courses_with_teachers(spark, data_dir))
    inputs = scoring.proposal_inputs(lookup_benchmarks(proposals, dataset.benchmarks))
    feature_values = dataset.encoder.itemize(dataset.encoder.encode(inputs))
    return feature_values.select("proposal_id", "feature", "feature_value")


def pricing_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each proposed price with its category average and return pricing advice."""
    proposals, courses = load_tables(spark, data_dir, PROPOSALS, COURSES)
    avg_prices = category_benchmarks(courses, ("category_avg_price",))
    advice = rules.with_pricing_advice(lookup_benchmarks(proposals, avg_prices))
    return advice.select(
        "proposal_id", "category_avg_price", "pricing_position", "advice"
    )


def heuristic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each proposal's demand and revenue from its category average, without a model."""
    proposals = _load_proposals_with_benchmarks(
        spark, data_dir, ("category_avg_enrollment",)
    )
    forecast = rules.with_heuristic_forecast(proposals)
    return forecast.select(
        "proposal_id", "category_avg_enrollment", *rules.FORECAST_COLUMNS
    )


def heuristic_launch_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heuristic forecasts for all valid proposals by category and recommendation."""
    benchmark_cols = ("category_avg_enrollment", "category_avg_price")
    proposals = rules.validate_proposals(
        _load_proposals_with_benchmarks(spark, data_dir, benchmark_cols)
    )
    decisions = rules.with_launch_decisions(rules.with_heuristic_forecast(proposals))
    return rules.launch_portfolio(rules.with_pricing_advice(decisions))


def score_proposals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    proposals_path: str | None = None,
) -> DataFrame:
    """Score every proposal with the saved models, and write the forecasts and decisions.

    Reads proposals from the Parquet data at `proposals_path` if given, otherwise from `data_dir`.
    """
    proposals = _load_proposals(spark, data_dir, proposals_path)
    scored = scoring.score_proposals(
        proposals, load_or_train(spark, data_dir, bundle_dir)
    )
    published = publish(spark, output_dir, {"scored_proposals": scored})
    return published["scored_proposals"].drop("course_category")


def score_with_current_benchmarks(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str,
    output_dir: str | None = None,
    proposals_path: str | None = None,
) -> DataFrame:
    """Score every proposal using a saved model bundle and the current category benchmarks.

    The bundle must be complete; it is neither trained nor modified. The result includes the
    scaled benchmarks passed to the models, which indicate catalog drift since training.
    """
    proposals = _load_proposals(spark, data_dir, proposals_path)
    bundle = load_bundle(spark, bundle_dir)
    benchmarks = category_benchmarks(load_courses_with_sales(spark, data_dir))
    scored = scoring.assess_proposals(proposals, bundle, benchmarks=benchmarks).select(
        "proposal_id",
        *(_scale_benchmark(name, bundle) for name in BENCHMARKS),
        *scoring.RAW_PREDICTIONS.values(),
        *rules.FORECAST_COLUMNS,
        "recommendation",
        "pricing_position",
        "advice",
    )
    return publish(spark, output_dir, {"scored_proposals": scored})["scored_proposals"]


def launch_advice_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score test-set courses as proposals and compare the recommendations with actual sales.

    The `advice_outcomes` table counts courses by predicted and actual recommendation.
    """
    bundle = load_or_train(spark, data_dir, bundle_dir)
    courses = stage(load_courses_with_teachers(spark, data_dir).drop("course_name"))
    test_df = filter_split(split_complete_cases(materialize_inputs(courses)), TEST)
    backtest = scoring.backtest_advice(
        courses.join(test_df, "course_id", "left_semi"), bundle
    )
    with open_output_store(spark, output_dir).new_version() as writer:
        backtest = writer.write("launch_advice_backtest", backtest)
        outcomes = backtest.groupBy("recommendation", "earned_recommendation").count()
        writer.write(
            "advice_outcomes", outcomes.withColumnRenamed("count", "course_count")
        )
        return backtest


def launch_shortlist(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Return the top ten proposals per category by the saved models' revenue forecast."""
    proposals = ensure_min_parallelism(
        load_table(spark, data_dir, PROPOSALS), "proposal_id"
    )
    scored = scoring.score_proposals(
        proposals, load_or_train(spark, data_dir, bundle_dir)
    )
    # Materialize the scores so Spark does not recompute both predictions in every filter predicate.
    return rules.launch_shortlist(stage(scored.drop("pricing_position", "advice")))


def best_price_search(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Find the revenue-maximizing price that preserves each valid proposal's demand level."""
    proposals = load_table(spark, data_dir, PROPOSALS)
    return scoring.best_prices(proposals, load_or_train(spark, data_dir, bundle_dir))


def _load_proposals(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    proposals = read_table(
        spark, path or table_path(spark, data_dir, PROPOSALS), PROPOSALS
    )
    return ensure_min_parallelism(proposals, "proposal_id")


def _scale_benchmark(benchmark: str, bundle: Bundle) -> Column:
    mean, scale = bundle.encoder.scaling[benchmark]
    return ((col(benchmark) - mean) / scale).alias(
        benchmark.replace("category", "scaled")
    )


def _load_proposals_with_benchmarks(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> DataFrame:
    proposals, *tables = load_tables(spark, data_dir, PROPOSALS, COURSES, TRANSACTIONS)
    return lookup_benchmarks(
        proposals, category_benchmarks(catalog.with_sales(*tables), names)
    )
