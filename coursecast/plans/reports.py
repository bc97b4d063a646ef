"""Sales reports by transaction, course, category and teacher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators import (
    catalog,
    categories,
    instructors,
    merging,
    quality,
    sales,
)
from coursecast.operators.sizing import stage
from coursecast.plans.inputs import load_courses_with_sales, load_courses_with_teachers
from coursecast.sources.schemas import (
    CATALOG_TABLES,
    COURSES,
    TEACHERS,
    TRANSACTIONS,
    USERS,
)
from coursecast.sources.store import (
    LOOKUP_PARQUET_OPTIONS,
    DraftVersion,
    open_output_store,
)
from coursecast.sources.tables import (
    load_tables_with_extra_columns,
    load_table,
    load_tables,
)


def master_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions enriched with course, teacher and user attributes."""
    return merging.master_transactions(
        load_tables_with_extra_columns(spark, data_dir, *CATALOG_TABLES)
    )


def course_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate enrollments, revenue, average payment and distinct buyers per course ID sold."""
    return sales.course_metrics(load_table(spark, data_dir, TRANSACTIONS))


def primary_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each course's primary teacher from transactions, as the catalog records none."""
    return sales.primary_teacher(load_table(spark, data_dir, TRANSACTIONS))


def course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all courses, including unsold ones, with their sales metrics and primary teacher."""
    tables = load_tables_with_extra_columns(
        spark, data_dir, COURSES, TRANSACTIONS, TEACHERS
    )
    return merging.course_summary(tables)


def top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five courses by revenue."""
    return catalog.top_courses(
        load_courses_with_teachers(spark, data_dir, "teacher_name")
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, prices, ratings and teacher experience by category, ranked by revenue."""
    return categories.category_summary(
        load_courses_with_teachers(spark, data_dir, "years_of_experience")
    )


def category_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average course revenue, enrollment count and price for each category."""
    return categories.category_benchmarks(load_courses_with_sales(spark, data_dir))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue and by enrollments."""
    return categories.category_ranking(load_courses_with_sales(spark, data_dir))


def price_band_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average enrollments across price bands within each category."""
    return categories.price_band_yield(load_courses_with_sales(spark, data_dir))


def audience_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, distinct buyers and average buyer age by category and gender."""
    tables = load_tables(spark, data_dir, COURSES, TRANSACTIONS, USERS)
    return categories.audience_by_category(*tables)


def teacher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teacher's course count, sales, distinct learners and average course rating."""
    tables = load_tables(spark, data_dir, COURSES, TRANSACTIONS, TEACHERS)
    return instructors.teacher_scorecard(*tables)


def instructor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare course sales by teacher experience bucket and expertise match."""
    return instructors.instructor_impact(load_courses_with_teachers(spark, data_dir))


def expertise_rating_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare course rating tiers by whether the teacher's expertise matches the category."""
    return instructors.expertise_rating_tiers(
        load_courses_with_teachers(spark, data_dir, "expertise")
    )


def join_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, column and null counts for the reporting tables without publishing them."""
    master, summary = _build_master_and_summary(spark, data_dir)
    summary = stage(summary)
    return _compute_table_shapes(master, summary, categories.category_summary(summary))


def build_reporting_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the transaction, course and category tables; return their shapes and null counts."""
    master, summary = _build_master_and_summary(spark, data_dir)
    merged_tables = {"master_transactions": master, "course_summary": summary}
    with open_output_store(spark, output_dir).new_version() as draft:
        written_tables = draft.write_all(merged_tables, LOOKUP_PARQUET_OPTIONS)
        return finalize_reporting_tables(draft, *written_tables.values())


def audit_and_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the four input tables, write both merged tables and audit every column of all six.

    IDs may be strings. Columns outside the declared schemas are also audited and preserved.
    """
    tables = load_tables_with_extra_columns(spark, data_dir, *CATALOG_TABLES)
    merged_tables = {
        "master_transactions": merging.master_transactions(tables),
        "course_summary": merging.course_summary(tables),
    }
    with open_output_store(spark, output_dir).new_version() as draft:
        written_tables = draft.write_all(merged_tables, LOOKUP_PARQUET_OPTIONS)
        return draft.write("column_audit", quality.column_audit(tables, written_tables))


def finalize_reporting_tables(
    draft: DraftVersion, master: DataFrame, summary: DataFrame
) -> DataFrame:
    """Given the two persisted tables, write the category summary and all three table shapes."""
    category_df = draft.write("category_summary", categories.category_summary(summary))
    return draft.write(
        "join_integrity", _compute_table_shapes(master, summary, category_df)
    )


def _build_master_and_summary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = load_tables_with_extra_columns(spark, data_dir, *CATALOG_TABLES)
    return merging.master_transactions(tables), merging.course_summary(tables)


def _compute_table_shapes(
    master: DataFrame, summary: DataFrame, category_df: DataFrame
) -> DataFrame:
    return quality.table_shapes(
        {
            "master_transactions": master,
            "course_summary": summary,
            "category_summary": category_df,
        }
    )
