"""Sales tables that are updated incrementally from batches of transactions.

Merges never reprocess earlier batches, and their results do not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from coursecast.operators import catalog, sales
from coursecast.operators.joins import lookup_join
from coursecast.operators.sizing import cached
from coursecast.session import run_concurrently_ordered
from coursecast.sources.store import DraftVersion
from coursecast.streaming.keyed import KeyedTable
from coursecast.streaming.seen import DeduplicationState

COURSE_METRICS = KeyedTable("course_metrics", ("course_id",))
COURSE_SUMMARY = KeyedTable("course_summary", ("course_id",))
DAILY_REVENUE = KeyedTable(
    "daily_category_revenue", ("transaction_date", "course_category")
)

# Additive intermediate state for the non-additive metrics: main teacher and distinct buyer count.
TEACHER_SALES_COUNTS = KeyedTable("teacher_tallies", ("course_id", "teacher_id"))
BUYER_COUNTS = KeyedTable("buyer_counts", ("course_id",))
BUYERS = DeduplicationState("buyers", clustered_by="course_id")


def merge_course_metrics(draft: DraftVersion, transactions: DataFrame) -> None:
    """Update `COURSE_METRICS`: sales, distinct buyers and main teacher per course id."""
    course_sales, buyer_counts = run_concurrently_ordered(
        transactions.sparkSession,
        lambda: _merge_sales(draft, transactions),
        lambda: _merge_buyer_counts(draft, transactions),
    )
    changes = course_sales.join(buyer_counts, "course_id")
    COURSE_METRICS.upsert(
        draft,
        changes.select(
            "course_id",
            "enrollment_count",
            "total_revenue",
            "unique_users",
            "teacher_id",
        ),
    )


def merge_course_summary(
    draft: DraftVersion,
    transactions: DataFrame,
    courses: DataFrame,
    teachers: DataFrame,
) -> None:
    """Update `COURSE_SUMMARY`: sales and main teacher of every course in the catalog.

    The first batch writes all courses, including unsold ones. Later batches upsert only courses
    with sales.
    """
    course_sales = _merge_sales(draft, transactions)
    how = "inner" if draft.earlier else "left"
    changes = catalog.fill_unsold(
        courses.select("course_id").join(course_sales, "course_id", how)
    )
    teacher_names = teachers.select("teacher_id", "teacher_name")
    with cached(changes):
        COURSE_SUMMARY.upsert(
            draft, catalog.with_teacher(changes, teacher_names, key_source=changes)
        )


def merge_daily_revenue(
    draft: DraftVersion, transactions: DataFrame, courses: DataFrame
) -> None:
    """Update `DAILY_REVENUE`: sales per day and category. Late rows count toward their event date."""
    dated_sales = transactions.filter("transaction_date IS NOT NULL")
    categories = courses.filter("course_category IS NOT NULL").select(
        "course_id", "course_category"
    )
    totals = (
        lookup_join(
            dated_sales, categories, "course_id", "inner", key_source=dated_sales
        )
        .groupBy(*DAILY_REVENUE.keys)
        .agg(*sales.sales_measures("enrollments", "revenue"))
    )
    DAILY_REVENUE.add(draft, totals)


def _merge_sales(draft: DraftVersion, transactions: DataFrame) -> DataFrame:
    """Update teacher counts and return cumulative sales and main teacher for the batch's courses."""
    merged = TEACHER_SALES_COUNTS.add(
        draft, sales.teacher_sales_counts(transactions), scope=["course_id"]
    )
    return sales.roll_up_teacher_counts(merged).drop("teacher_rows")


def _merge_buyer_counts(draft: DraftVersion, transactions: DataFrame) -> DataFrame:
    """Update and return cumulative distinct buyer counts for the batch's courses.

    Only new (course, user) pairs are stored.
    """
    purchases = transactions.filter("course_id IS NOT NULL").select(
        "course_id", "user_id"
    )
    new_pairs = BUYERS.add(draft, purchases.filter("user_id IS NOT NULL"))
    new_buyer_counts = (
        new_pairs.unionByName(purchases.select("course_id"), allowMissingColumns=True)
        .groupBy("course_id")
        .agg(count("user_id").alias("unique_users"))
    )
    return BUYER_COUNTS.add(draft, new_buyer_counts)
