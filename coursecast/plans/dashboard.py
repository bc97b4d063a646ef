"""Catalog dashboard queries for saved and ad hoc filter selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators import catalog, dashboard
from coursecast.operators.categories import BENCHMARKS, with_category_benchmarks
from coursecast.operators.dashboard import Selection
from coursecast.operators.joins import union_all
from coursecast.operators.sizing import stage
from coursecast.plans.inputs import load_courses_with_sales, load_courses_with_teachers
from coursecast.sources.schemas import (
    COURSES,
    DASHBOARD_FILTERS,
    TEACHERS,
    TRANSACTIONS,
)
from coursecast.sources.store import open_output_store, publish
from coursecast.sources.tables import load_table, load_tables

# No filters, high-priced paid courses, a narrow multi-column filter, and an empty level list.
EXAMPLE_SELECTIONS = (
    Selection(),
    Selection(types=["Paid"], price_min=350, price_max=490),
    Selection(
        categories=["Data Analysis", "Children's Learning"],
        levels=["Beginner", "Intermediate"],
        price_max=300,
    ),
    Selection(levels=[]),
)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories, levels and types available as filter options."""
    return dashboard.filter_domains(load_table(spark, data_dir, COURSES))


def price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum price in the catalog."""
    return dashboard.price_bounds(load_table(spark, data_dir, COURSES))


def filter_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courses matching each selection, with benchmarks computed before filtering."""
    course_sales, selections = _load_sales_and_selections(spark, data_dir)
    return dashboard.apply_selections(
        with_category_benchmarks(course_sales), selections
    ).select("filter_id", "course_id", "enrollment_count", "total_revenue", *BENCHMARKS)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, enrollments, mean price and course count for each selection."""
    course_sales, selections = _load_sales_and_selections(spark, data_dir)
    return dashboard.executive_kpis(
        dashboard.apply_selections(course_sales, selections), selections
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue within each selection."""
    return dashboard.category_performance(
        dashboard.apply_selections(*_load_sales_and_selections(spark, data_dir))
    )


def instructor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and teacher experience for each selected course."""
    selected = dashboard.apply_selections(
        *_load_teacher_courses_and_selections(spark, data_dir)
    )
    return dashboard.instructor_performance(selected)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of category, level and type."""
    return dashboard.kpi_cube(load_courses_with_sales(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all dashboard tables from one transaction scan and return category performance."""
    courses_with_teachers, selections = _load_teacher_courses_and_selections(
        spark, data_dir
    )
    courses = stage(courses_with_teachers)
    selected = dashboard.apply_selections(courses, selections)
    tables = {
        "filter_domains": dashboard.filter_domains(courses),
        "price_bounds": dashboard.price_bounds(courses),
        "executive_kpis": dashboard.executive_kpis(selected, selections),
        "instructor_performance": dashboard.instructor_performance(selected),
        "category_performance": dashboard.category_performance(selected),
    }
    return publish(spark, output_dir, tables)["category_performance"]


def answer_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    selection: Selection = Selection(),
) -> DataFrame:
    """Compute overall and per-category KPIs for an ad hoc selection.

    Reads the course summary stored in the output directory, building it on the first call.
    Run the reporting job on that directory to refresh the summary.
    """
    summary = _get_stored_summary(spark, data_dir, output_dir)
    return _summarize_selection(summary, selection).orderBy("course_category")


def adhoc_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selections: Sequence[Selection] = EXAMPLE_SELECTIONS,
) -> DataFrame:
    """Compute `answer_selection` KPIs for each selection, numbered from 1, using one summary."""
    summary = _get_stored_summary(spark, data_dir, output_dir)
    return union_all(
        _summarize_selection(summary, selection).selectExpr(
            f"{selection_no} AS selection_no", "*"
        )
        for selection_no, selection in enumerate(selections, 1)
    )


def _summarize_selection(summary: DataFrame, selection: Selection) -> DataFrame:
    return dashboard.figures_by_category(dashboard.filter_courses(summary, *selection))


def _get_stored_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    store = open_output_store(spark, output_dir)
    if not store.versions():
        tables = load_tables(spark, data_dir, COURSES, TRANSACTIONS, TEACHERS)
        publish(
            spark, store.folder, {"course_summary": catalog.course_summary(*tables)}
        )
    return store.read("course_summary")


def _load_sales_and_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    courses, transactions, selections = load_tables(
        spark, data_dir, COURSES, TRANSACTIONS, DASHBOARD_FILTERS
    )
    course_facets = courses.select("course_id", *dashboard.FACETS, "course_price")
    return catalog.with_sales(course_facets, transactions), selections


def _load_teacher_courses_and_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    courses = load_courses_with_teachers(
        spark, data_dir, "teacher_name", "years_of_experience"
    )
    return courses, load_table(spark, data_dir, DASHBOARD_FILTERS)
