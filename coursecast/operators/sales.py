"""Per-course aggregations of the transaction log.

Every aggregate is partially computed map-side before the shuffle by course, so a hot key, such as
a course with a third of all sales, causes no skew. Duplicate rows count as additional sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    isnotnull,
    negative,
    struct,
    when,
)

from coursecast.functions.numeric import total
from coursecast.operators.grouping import aggregate_high_cardinality
from coursecast.operators.sizing import is_small


def sales_measures(
    enrollments_alias: str = "enrollment_count", revenue_alias: str = "total_revenue"
) -> list[Column]:
    """Return aggregates that count non-null transaction ids and sum the amount over all rows."""
    return [
        count("transaction_id").alias(enrollments_alias),
        total("amount").alias(revenue_alias),
    ]


def course_sales(transactions: DataFrame) -> DataFrame:
    """Return the enrollment count and revenue for each course id in the transactions."""
    return (
        _drop_null_course_ids(transactions).groupBy("course_id").agg(*sales_measures())
    )


def course_metrics(transactions: DataFrame) -> DataFrame:
    """Return `course_sales` plus the average transaction amount and exact distinct user count.

    Nearly every sale has a unique (course, user) pair. For large inputs the pairs are aggregated
    separately, to avoid shuffling a set of partial sums with each one.
    """
    sales = _drop_null_course_ids(transactions)
    measures = [*sales_measures(), avg("amount").alias("avg_transaction_amount")]
    if is_small(transactions):
        unique_users = count_distinct("user_id").alias("unique_users")
        return sales.groupBy("course_id").agg(*measures, unique_users)
    course_user_pairs = aggregate_high_cardinality(
        sales, ["course_id", "user_id"], count("*")
    )
    user_counts = course_user_pairs.groupBy("course_id").agg(
        count("user_id").alias("unique_users")
    )
    return (
        sales.groupBy("course_id")
        .agg(*measures)
        .join(user_counts.hint("merge"), "course_id")
    )


def teacher_sales_counts(transactions: DataFrame) -> DataFrame:
    """Return row counts and sales per course and teacher, including null teacher ids.

    The results are additive across batches.
    """
    return (
        _drop_null_course_ids(transactions)
        .groupBy("course_id", "teacher_id")
        .agg(count("*").alias("teacher_rows"), *sales_measures())
    )


def roll_up_teacher_counts(teacher_counts: DataFrame) -> DataFrame:
    """Return each course's sales and most frequent teacher, breaking ties by the smallest id."""
    sort_key = struct(negative("teacher_rows").alias("deficit"), "teacher_id")
    per_course = teacher_counts.groupBy("course_id").agg(
        F.sum("enrollment_count").alias("enrollment_count"),
        F.sum("total_revenue").alias("total_revenue"),
        F.min(when(isnotnull("teacher_id"), sort_key)).alias("main"),
    )
    return per_course.selectExpr(
        "course_id",
        "enrollment_count",
        "total_revenue",
        "main.teacher_id",
        "coalesce(-main.deficit, 0) AS teacher_rows",
    )


def primary_teacher(transactions: DataFrame) -> DataFrame:
    """Return the most frequent teacher for each course id, with that teacher's row count."""
    rolled_up = roll_up_teacher_counts(teacher_sales_counts(transactions))
    return rolled_up.select("course_id", "teacher_id", "teacher_rows")


def _drop_null_course_ids(transactions: DataFrame) -> DataFrame:
    return transactions.filter("course_id IS NOT NULL")
