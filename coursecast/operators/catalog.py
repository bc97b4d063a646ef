"""Joins between transactions and the course, teacher and user dimensions.

Course-level tables aggregate transactions before joining and compute only the metrics they need.
The distinct buyer count is by far the most expensive, so only `course_summary` computes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, lit, row_number

from coursecast.functions.numeric import to_cents
from coursecast.operators import sales
from coursecast.operators.joins import lookup_join, lookup_join_all


def fill_unsold(courses: DataFrame) -> DataFrame:
    """Fill null enrollments and revenue with zero for unsold courses; other metrics stay null."""
    return courses.withColumns(
        {name: coalesce(name, lit(0)) for name in ("enrollment_count", "total_revenue")}
    )


def with_sales(courses: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add `enrollment_count` and `total_revenue` to every course, including unsold ones."""
    return fill_unsold(
        courses.join(sales.course_sales(transactions), "course_id", "left")
    )


def with_sales_and_teacher_id(courses: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the `with_sales` columns and the primary teacher's id in one pass over transactions."""
    course_sales = sales.roll_up_teacher_counts(
        sales.teacher_sales_counts(transactions)
    ).drop("teacher_rows")
    return fill_unsold(courses.join(course_sales, "course_id", "left"))


def with_teacher(
    courses: DataFrame, teachers: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Left join teacher attributes on `teacher_id`; unmatched rows get nulls."""
    teacher_cols = [name for name in teachers.columns if name != "teacher_id"]
    joined_df = lookup_join(
        courses, teachers, "teacher_id", key_source=key_source, many_rows=False
    )
    return joined_df.select(*courses.columns, *teacher_cols)


def taught_courses(
    courses: DataFrame, transactions: DataFrame, teachers: DataFrame
) -> DataFrame:
    """Build the base table for reports and models: courses with sales and their primary teacher."""
    return with_teacher(with_sales_and_teacher_id(courses, transactions), teachers)


def course_summary(
    courses: DataFrame, transactions: DataFrame, teachers: DataFrame
) -> DataFrame:
    """Return the `taught_courses` columns plus average payment and distinct buyer count."""
    primary_teachers = sales.primary_teacher(transactions).drop("teacher_rows")
    course_metrics = courses.join(
        sales.course_metrics(transactions), "course_id", "left"
    )
    return with_teacher(
        fill_unsold(course_metrics).join(primary_teachers, "course_id", "left"),
        teachers,
    )


def master_transactions(
    users: DataFrame, teachers: DataFrame, courses: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Denormalize transactions with course, teacher and buyer attributes, preserving every row.

    Age and gender are suffixed with `_trans` for the transaction's teacher and `_user` for its buyer.
    """
    users = users.withColumnsRenamed({"age": "age_user", "gender": "gender_user"})
    teachers = teachers.withColumnsRenamed(
        {"age": "age_trans", "gender": "gender_trans"}
    )
    # Each join may shuffle the intermediate result, so join the narrowest table first.
    dimensions = {"user_id": users, "teacher_id": teachers, "course_id": courses}
    joined_df = lookup_join_all(transactions, dimensions, repeated=["user_id"])
    columns = (
        name
        for table in (transactions, courses, teachers, users)
        for name in table.columns
    )
    return joined_df.select(*dict.fromkeys(columns))


def top_courses(enriched_courses: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` courses by revenue, breaking ties by ascending `course_id`."""
    sort_keys = [to_cents("total_revenue").desc(), "course_id"]
    return (
        enriched_courses.orderBy(sort_keys)
        .limit(n)
        .select(
            row_number().over(Window.orderBy(sort_keys)).alias("revenue_rank"),
            "course_id",
            "course_name",
            "course_category",
            "course_type",
            "course_price",
            "teacher_name",
            "enrollment_count",
            "total_revenue",
        )
    )


def course_relationships(enriched_courses: DataFrame) -> DataFrame:
    """Return one row per course for plotting experience, price and rating against sales."""
    return enriched_courses.select(
        "course_id",
        "course_type",
        "course_level",
        "course_price",
        "course_rating",
        "years_of_experience",
        "enrollment_count",
        "total_revenue",
    )
