"""Jobs that incrementally update an output directory as new data arrives.

Each `follow_` job starts a streaming query on the files that land in `inbox`. If the trigger
interval `every` is set, the query keeps running; otherwise it stops after processing all
available data. Restarting with the same output directory resumes with exactly-once semantics.
The catalog in `data_dir` is assumed to be static.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursecast.plans.training import load_or_train
from coursecast.sources.schemas import (
    COURSES,
    PROPOSALS,
    TEACHERS,
    TRANSACTIONS,
    WORKBOOKS,
)
from coursecast.sources.store import Store
from coursecast.sources.tables import load_table, load_tables, read_table
from coursecast.streaming import arrivals, monitor, sales
from coursecast.streaming.batches import Inbox, apply_batch, start_stream


def merge_transaction_batch(
    spark: SparkSession, batch_path: str, batch_name: str, output_dir: str
) -> DataFrame:
    """Merge a transaction batch into the stored course metrics and return the updated metrics.

    Idempotent: merging the same `batch_name` again is a no-op.
    """
    batch = read_table(spark, batch_path, TRANSACTIONS)
    apply_batch(output_dir, batch_name, batch, sales.merge_course_metrics)
    return sales.COURSE_METRICS.read(Store(spark, output_dir))


def follow_course_summary(
    spark: SparkSession,
    data_dir: str,
    inbox: Inbox,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update each course's sales and primary teacher from incoming transactions."""
    courses, teachers = load_tables(spark, data_dir, COURSES, TEACHERS)
    merge_batch = partial(
        sales.merge_course_summary, courses=courses, teachers=teachers
    )
    return start_stream(inbox.rows(spark, TRANSACTIONS), output_dir, merge_batch, every)


def follow_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    inbox: Inbox,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update each category's daily sales from incoming transactions, with no late-data cutoff."""
    merge_batch = partial(
        sales.merge_daily_revenue, courses=load_table(spark, data_dir, COURSES)
    )
    return start_stream(inbox.rows(spark, TRANSACTIONS), output_dir, merge_batch, every)


def follow_data_quality(
    spark: SparkSession,
    data_dir: str,
    inbox: Inbox,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update monthly counts of nulls, duplicates and unmatched courses in incoming transactions."""
    merge_batch = partial(
        monitor.merge_quality_counts, courses=load_table(spark, data_dir, COURSES)
    )
    return start_stream(inbox.rows(spark, TRANSACTIONS), output_dir, merge_batch, every)


def follow_proposals(
    spark: SparkSession,
    data_dir: str,
    inbox: Inbox,
    output_dir: str,
    every: str | None = None,
    bundle_dir: str | None = None,
) -> StreamingQuery:
    """Score incoming proposals using the saved model bundle as of query start."""
    bundle = load_or_train(spark, data_dir, bundle_dir)
    append_batch = partial(arrivals.append_scored_proposals, bundle=bundle)
    return start_stream(inbox.rows(spark, PROPOSALS), output_dir, append_batch, every)


def follow_workbooks(
    spark: SparkSession,
    inbox: Inbox,
    output_dir: str,
    every: str | None = None,
    packed: bool = False,
) -> StreamingQuery:
    """Ingest transactions from incoming xlsx files or, if `packed`, files stored in workbooks tables."""
    files = inbox.rows(spark, WORKBOOKS) if packed else inbox.xlsx_files(spark)
    append_batch = partial(
        arrivals.append_workbooks, table=inbox.declared(TRANSACTIONS)
    )
    return start_stream(files, output_dir, append_batch, every)
