"""Running monthly data quality counts for incoming transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    date_format,
    isnotnull,
    isnull,
    lit,
)

from coursecast.functions.numeric import count_nulls
from coursecast.operators.joins import lookup_join
from coursecast.sources.store import DraftVersion
from coursecast.streaming.keyed import KeyedTable
from coursecast.streaming.seen import DeduplicationState

MONTHLY_QUALITY = KeyedTable("monthly_quality", ("month_label",))
DISTINCT_ROWS = DeduplicationState("distinct_rows", clustered_by="transaction_date")
UNDATED = "undated"


def merge_quality_counts(
    draft: DraftVersion, transactions: DataFrame, courses: DataFrame
) -> None:
    """Update the row, missing cell, duplicate and unknown course counts in `MONTHLY_QUALITY`.

    A duplicate can arrive arbitrarily late, so every distinct row is stored. Duplicates share a
    date, so a batch is compared only with the stored rows for the dates it contains.
    """
    counts = _roll_up_by_month(_count_by_day(transactions, courses))
    new_rows = DISTINCT_ROWS.add(draft, transactions)
    new_counts = _roll_up_by_month(
        new_rows.groupBy("transaction_date").agg(count("*").alias("originals"))
    )
    deltas = counts.join(new_counts, "month_label", "left").selectExpr(
        "month_label",
        "row_count",
        "missing_cells",
        "row_count - coalesce(originals, 0) AS duplicate_rows",
        "unknown_course_rows",
    )
    MONTHLY_QUALITY.add(draft, deltas)


def _count_by_day(transactions: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute daily quality counts. The result is small regardless of batch or catalog size."""
    null_count = count_nulls(transactions.columns).alias("nulls")
    rows = transactions.select("transaction_date", "course_id", null_count)
    known_courses = courses.select("course_id", lit(True).alias("is_known"))
    is_unknown = isnotnull("course_id") & isnull("is_known")
    return (
        lookup_join(rows, known_courses, "course_id", key_source=rows)
        .groupBy("transaction_date")
        .agg(
            count("*").alias("row_count"),
            F.sum("nulls").alias("missing_cells"),
            count_if(is_unknown).alias("unknown_course_rows"),
        )
    )


def _roll_up_by_month(daily_counts: DataFrame) -> DataFrame:
    """Sum daily counts by month, formatting the month label once per day instead of per row."""
    month = coalesce(date_format("transaction_date", "yyyy-MM"), lit(UNDATED))
    sums = (
        F.sum(name).alias(name)
        for name in daily_counts.columns
        if name != "transaction_date"
    )
    return daily_counts.groupBy(month.alias("month_label")).agg(*sums)
