"""Loaders for the input tables shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators import catalog
from coursecast.sources import workbooks
from coursecast.sources.schemas import (
    COURSES,
    TEACHERS,
    TRANSACTIONS,
    WORKBOOKS,
    MissingTableError,
)
from coursecast.sources.tables import load_table, load_tables


def load_courses_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all courses with their enrollments and revenue."""
    return catalog.with_sales(*load_tables(spark, data_dir, COURSES, TRANSACTIONS))


def load_courses_with_teachers(
    spark: SparkSession, data_dir: str, *teacher_cols: str
) -> DataFrame:
    """Load all courses with sales and their primary teacher's `teacher_cols` (all by default)."""
    *tables, teachers = load_tables(spark, data_dir, COURSES, TRANSACTIONS, TEACHERS)
    teacher_details = (
        teachers.select("teacher_id", *teacher_cols) if teacher_cols else teachers
    )
    return catalog.taught_courses(*tables, teacher_details)


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `workbooks` table, falling back to the directory's xlsx files if it is missing."""
    try:
        return load_table(spark, data_dir, WORKBOOKS)
    except MissingTableError:
        workbook_files = workbooks.read_workbook_folder(spark, data_dir)
        if workbook_files.isEmpty():
            raise
        return workbook_files
