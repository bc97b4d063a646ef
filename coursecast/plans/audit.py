"""Profiling and data quality checks on the input tables, ahead of downstream processing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from coursecast.operators import integrity, quality, sketches
from coursecast.operators.joins import union_all
from coursecast.operators.quality import Tables
from coursecast.sources.schemas import CATALOG_TABLES, COURSES, TEACHERS, TRANSACTIONS
from coursecast.sources.store import publish
from coursecast.sources.tables import (
    load_tables_with_extra_columns,
    load_named_tables,
    load_tables,
)

DESCRIBED_COLUMNS = {
    COURSES.name: ("course_price", "course_duration", "course_rating"),
    TEACHERS.name: ("years_of_experience", "teacher_rating", "age"),
    TRANSACTIONS.name: ("amount",),
}
COUNTED_COLUMNS = {
    COURSES.name: ("course_category", "course_type", "course_level"),
    TRANSACTIONS.name: ("payment_method",),
}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and null cells of the four input tables without shuffling their rows."""
    return quality.table_shapes(
        load_tables_with_extra_columns(spark, data_dir, *CATALOG_TABLES)
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, null cells and duplicate rows of the four input tables."""
    return quality.quality_summary(
        load_tables_with_extra_columns(spark, data_dir, *CATALOG_TABLES)
    )


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of each input table, serialized as JSON objects."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
    return union_all(
        quality.preview(table).select(lit(name).alias("table_name"), row_json)
        for name, table in load_tables_with_extra_columns(
            spark, data_dir, *CATALOG_TABLES
        ).items()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input column's data type, null count and percentage, and distinct count."""
    return quality.column_profile(
        load_tables_with_extra_columns(spark, data_dir, *CATALOG_TABLES)
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and exact quartiles for numeric course, teacher and payment columns."""
    tables = load_named_tables(spark, data_dir, COURSES, TEACHERS, TRANSACTIONS)
    return quality.describe_numeric(_select_columns(tables, DESCRIBED_COLUMNS))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each course category, type, level and payment method."""
    tables = load_named_tables(spark, data_dir, COURSES, TRANSACTIONS)
    return quality.value_counts(*_select_columns(tables, COUNTED_COLUMNS).values())


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user, course and teacher ids in transactions with no match in their dimension table."""
    users, teachers, courses, transactions = load_tables(
        spark, data_dir, *CATALOG_TABLES
    )
    dimensions = {"user_id": users, "course_id": courses, "teacher_id": teachers}
    return integrity.find_unmatched_ids(transactions, dimensions)


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids, which inflate sales totals."""
    (transactions,) = load_tables_with_extra_columns(
        spark, data_dir, TRANSACTIONS
    ).values()
    return integrity.find_duplicate_transactions(transactions)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input column's null count and approximate distinct count."""
    return sketches.approx_column_profile(
        load_tables_with_extra_columns(spark, data_dir, *CATALOG_TABLES)
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles for numeric course, teacher and payment columns."""
    tables = load_named_tables(spark, data_dir, COURSES, TEACHERS, TRANSACTIONS)
    return sketches.approx_quartiles(_select_columns(tables, DESCRIBED_COLUMNS))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyer count per course, per category and overall."""
    return sketches.approx_unique_users(
        *load_tables(spark, data_dir, COURSES, TRANSACTIONS)
    )


def data_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write previews and profiles of the input tables, and return the quality summary."""
    tables = load_tables_with_extra_columns(spark, data_dir, *CATALOG_TABLES)
    return publish(spark, output_dir, build_audit_tables(tables))["quality_summary"]


def build_audit_tables(tables: Tables) -> dict[str, DataFrame]:
    """Build the audit reports for the four input tables, keyed by report name."""
    return {
        "quality_summary": quality.quality_summary(tables),
        "column_profile": quality.column_profile(tables),
        "describe_numeric": quality.describe_numeric(
            _select_columns(tables, DESCRIBED_COLUMNS)
        ),
        "value_counts": quality.value_counts(
            *_select_columns(tables, COUNTED_COLUMNS).values()
        ),
        **{f"{name}_preview": quality.preview(table) for name, table in tables.items()},
    }


def _select_columns(
    tables: Tables, columns: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    return {
        name: tables[name].select(*column_names)
        for name, column_names in columns.items()
    }
