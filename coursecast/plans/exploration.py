"""Queries that produce chart data for exploratory analysis of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators import (
    catalog,
    categories,
    dashboard,
    distributions,
    quality,
    trends,
)
from coursecast.operators.sizing import stage
from coursecast.plans.inputs import load_courses_with_sales, load_courses_with_teachers
from coursecast.session import run_concurrently
from coursecast.sources.store import publish

TREND_COLUMN_RENAMES = {"x": "duration", "observations": "course_count"}


def target_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-bin histograms of enrollments and revenue per course."""
    return distributions.histograms(load_courses_with_sales(spark, data_dir))


def target_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density curves to overlay on the enrollment and revenue histograms."""
    return distributions.density_curves(load_courses_with_sales(spark, data_dir))


def course_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for experience, price and rating against sales."""
    return catalog.course_relationships(load_courses_with_teachers(spark, data_dir))


def duration_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress enrollments on course duration, with an analytic 95% confidence band."""
    return _fit_duration_trend(load_courses_with_sales(spark, data_dir))


def duration_trend_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the duration trend with a 95% confidence band from 1,000 bootstrap resamples."""
    course_sales = load_courses_with_sales(spark, data_dir)
    band = trends.bootstrap_trend(
        course_sales, "course_id", "course_duration", "enrollment_count"
    )
    return band.withColumnsRenamed(TREND_COLUMN_RENAMES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among price, duration, ratings, experience, enrollments and revenue."""
    return distributions.correlation_matrix(load_courses_with_teachers(spark, data_dir))


def course_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the seven measures of each course as z-scores."""
    return distributions.z_scores(load_courses_with_teachers(spark, data_dir))


def box_plot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count for each standardized measure."""
    return distributions.summarize_box_plots(
        distributions.with_outlier_flags(course_z_scores(spark, data_dir))
    )


def outlier_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses that fall outside the box plot whiskers for any measure."""
    return distributions.filter_outliers(
        distributions.with_outlier_flags(course_z_scores(spark, data_dir))
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all chart tables from one transaction scan; return row and missing-value counts."""
    courses = load_courses_with_teachers(spark, data_dir).select(
        "course_id", *dashboard.FACETS, *distributions.COURSE_MEASURES
    )
    published = publish(spark, output_dir, build_exploration_tables(stage(courses)))
    shapes = quality.table_shapes(published)
    return shapes.selectExpr("table_name AS report_name", "row_count", "missing_cells")


def build_exploration_tables(courses: DataFrame) -> dict[str, DataFrame]:
    """Build chart tables keyed by name. Materialize `courses` first, as it is read repeatedly."""
    tables = run_concurrently(
        courses.sparkSession,
        {
            "target_histograms": lambda: distributions.histograms(courses),
            "target_density_curves": lambda: distributions.density_curves(courses),
            "category_ranking": lambda: categories.category_ranking(courses),
            "course_relationships": lambda: catalog.course_relationships(courses),
            "duration_trend_line": lambda: _fit_duration_trend(courses),
            "correlation_matrix": lambda: distributions.correlation_matrix(courses),
            "fenced": lambda: distributions.with_outlier_flags(
                distributions.z_scores(courses)
            ),
        },
    )
    flagged_scores = tables.pop("fenced")
    tables["box_plot_summary"] = distributions.summarize_box_plots(flagged_scores)
    tables["outlier_courses"] = distributions.filter_outliers(flagged_scores)
    return tables


def _fit_duration_trend(course_sales: DataFrame) -> DataFrame:
    line = trends.trend_line(course_sales, "course_duration", "enrollment_count")
    return line.withColumnsRenamed(TREND_COLUMN_RENAMES)
