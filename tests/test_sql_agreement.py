"""Compare every SQL-expressible query with DuckDB on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coursecast.plans import (
    audit,
    audit_sql,
    dashboard,
    dashboard_sql,
    exploration,
    exploration_sql,
    launch,
    launch_sql,
    preparation,
    preparation_sql,
    reports,
    reports_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_REPORT = {
    reports.master_transactions: reports_sql.MASTER_TRANSACTIONS_SQL,
    reports.course_metrics: reports_sql.COURSE_METRICS_SQL,
    reports.primary_teacher: reports_sql.PRIMARY_TEACHER_SQL,
    reports.course_summary: reports_sql.COURSE_SUMMARY_SQL,
    reports.top_courses: reports_sql.TOP_COURSES_SQL,
    reports.category_summary: reports_sql.CATEGORY_SUMMARY_SQL,
    reports.category_benchmarks: reports_sql.CATEGORY_BENCHMARKS_SQL,
    reports.category_ranking: reports_sql.CATEGORY_RANKING_SQL,
    reports.price_band_yield: reports_sql.PRICE_BAND_YIELD_SQL,
    reports.audience_by_category: reports_sql.AUDIENCE_BY_CATEGORY_SQL,
    reports.teacher_scorecard: reports_sql.TEACHER_SCORECARD_SQL,
    reports.instructor_impact: reports_sql.INSTRUCTOR_IMPACT_SQL,
    reports.expertise_rating_tiers: reports_sql.EXPERTISE_RATING_TIERS_SQL,
    reports.join_integrity: reports_sql.REPORTING_TABLE_SHAPES_SQL,
    reports.build_reporting_tables: reports_sql.REPORTING_TABLE_SHAPES_SQL,
    dashboard.filter_domains: dashboard_sql.FILTER_DOMAINS_SQL,
    dashboard.price_bounds: dashboard_sql.PRICE_BOUNDS_SQL,
    dashboard.filter_courses: dashboard_sql.FILTER_COURSES_SQL,
    dashboard.executive_kpis: dashboard_sql.EXECUTIVE_KPIS_SQL,
    dashboard.category_performance: dashboard_sql.CATEGORY_PERFORMANCE_SQL,
    dashboard.instructor_performance: dashboard_sql.INSTRUCTOR_PERFORMANCE_SQL,
    dashboard.kpi_cube: dashboard_sql.KPI_CUBE_SQL,
    dashboard.dashboard_refresh: dashboard_sql.CATEGORY_PERFORMANCE_SQL,
    audit.table_shapes: audit_sql.TABLE_SHAPES_SQL,
    audit.quality_summary: audit_sql.QUALITY_SUMMARY_SQL,
    audit.column_profile: audit_sql.COLUMN_PROFILE_SQL,
    audit.describe_numeric: audit_sql.DESCRIBE_NUMERIC_SQL,
    audit.value_counts: audit_sql.VALUE_COUNTS_SQL,
    audit.unmatched_references: audit_sql.UNMATCHED_IDS_SQL,
    audit.repeated_transactions: audit_sql.DUPLICATE_TRANSACTIONS_SQL,
    audit.data_quality_audit: audit_sql.QUALITY_SUMMARY_SQL,
    exploration.target_histograms: exploration_sql.TARGET_HISTOGRAMS_SQL,
    exploration.target_density_curves: exploration_sql.TARGET_DENSITY_CURVES_SQL,
    exploration.course_relationships: exploration_sql.COURSE_RELATIONSHIPS_SQL,
    exploration.duration_trend_line: exploration_sql.DURATION_TREND_LINE_SQL,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX_SQL,
    exploration.course_z_scores: exploration_sql.COURSE_Z_SCORES_SQL,
    exploration.box_plot_summary: exploration_sql.BOX_PLOT_SUMMARY_SQL,
    exploration.outlier_courses: exploration_sql.OUTLIER_COURSES_SQL,
    exploration.exploration_report: exploration_sql.EXPLORATION_TABLE_SHAPES_SQL,
    preparation.course_buckets: preparation_sql.COURSE_BUCKETS_SQL,
    preparation.feature_bucket_counts: preparation_sql.FEATURE_BUCKET_COUNTS_SQL,
    preparation.course_features: preparation_sql.COURSE_FEATURES_SQL,
    preparation.feature_preview: preparation_sql.FEATURE_PREVIEW_SQL,
    preparation.model_inputs: preparation_sql.MODEL_INPUTS_SQL,
    preparation.feature_vocabulary: preparation_sql.FEATURE_VOCABULARY_SQL,
    preparation.train_test_split: preparation_sql.TRAIN_TEST_SPLIT_SQL,
    preparation.stable_holdout_split: preparation_sql.STABLE_HOLDOUT_SPLIT_SQL,
    preparation.scaler_statistics: preparation_sql.SCALER_STATISTICS_SQL,
    preparation.baseline_metrics: preparation_sql.BASELINE_METRICS_SQL,
    preparation.build_training_matrix: preparation_sql.TRAINING_MATRIX_SQL,
    preparation.model_matrix_report: launch_sql.MODEL_MATRIX_REPORT_SQL,
    launch.validate_proposals: launch_sql.VALIDATE_PROPOSALS_SQL,
    launch.proposal_features: launch_sql.PROPOSAL_FEATURES_SQL,
    launch.proposal_model_matrix: launch_sql.PROPOSAL_MODEL_MATRIX_SQL,
    launch.pricing_advice: launch_sql.PRICING_ADVICE_SQL,
    launch.heuristic_forecast: launch_sql.HEURISTIC_FORECAST_SQL,
    launch.heuristic_launch_portfolio: launch_sql.HEURISTIC_LAUNCH_PORTFOLIO_SQL,
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check(spark, folder, query):
    result_df = query(spark, folder)
    assert_matches_sql(result_df, SQL_BY_REPORT[query], folder)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def checks(request, spark):
    """Run all checks on one input directory concurrently.

    Automatic broadcast joins are disabled for the edge-case tables to simulate large inputs.
    """
    folder = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "odd_dir":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(check, session, folder, query) for query in SQL_BY_REPORT
        }


@pytest.mark.parametrize("query", SQL_BY_REPORT, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(checks, query):
    checks[query].result()
