"""Test that incremental output matches a full run regardless of batching, order or restarts."""

import random
from collections import Counter
from functools import partial
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from coursecast.plans import continuous, launch, reports
from coursecast.session import get_work_folder
from coursecast.sources import files
from coursecast.sources.schemas import (
    COURSES,
    PROPOSALS,
    TEACHERS,
    TRANSACTIONS,
    MissingColumnError,
    Table,
)
from coursecast.sources.store import Store, publish
from coursecast.sources.tables import load_tables
from coursecast.streaming import arrivals, monitor, sales
from coursecast.streaming.batches import Inbox, apply_batch
from coursecast.streaming.seen import DeduplicationState
from tests.catalogs import MARCH, EDGE_CASE_CATALOG, write_table
from tests.comparison import assert_rows

TRANSACTION_ROWS = [
    tuple(value if value == value else None for value in row)
    for row in EDGE_CASE_CATALOG["course_transactions"]
]
CATEGORY_BY_COURSE_ID = {row[0]: row[2] for row in EDGE_CASE_CATALOG["courses"]}


def split_into_batches(rows):
    """Shuffle the rows and split them into three batches plus an empty one."""
    shuffled = random.Random(4).sample(rows, len(rows))
    return [shuffled[0::3], [], shuffled[1::3], shuffled[2::3]]


@pytest.fixture
def stop_before_finishing(monkeypatch):
    """Fail the commit of a store's third version after all of its tables are written."""
    create_marker = files.create_marker

    def create_marker_or_fail(spark, path):
        if "/finished/3-" in path:
            raise InterruptedError("made-up stop")
        create_marker(spark, path)

    monkeypatch.setattr(files, "create_marker", create_marker_or_fail)


@pytest.fixture
def run_stream(spark, tmp_path, stop_before_finishing):
    """Feed rows to a streaming job that fails in its third micro-batch and is restarted."""

    def run(job, table, rows):
        landing_zone = Inbox(f"{tmp_path}/inbox", files_per_batch=1)
        output_dir = f"{tmp_path}/out"
        for batch_index, batch in enumerate(split_into_batches(rows)):
            write_table(tmp_path / "inbox" / f"{batch_index}.parquet", table, batch)
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            job(landing_zone, output_dir).awaitTermination()
        job(landing_zone, output_dir).awaitTermination()
        store = Store(spark, output_dir)
        assert [version.number for version in store.versions()] == [1, 2, 4, 5]
        return store

    return run


@pytest.fixture
def stream_log(spark, odd_dir, run_stream):
    rows = EDGE_CASE_CATALOG["course_transactions"]
    return lambda job: run_stream(partial(job, spark, odd_dir), TRANSACTIONS, rows)


@pytest.mark.usefixtures("stop_before_finishing")
def test_incremental_merges_match_full_recompute(spark, odd_dir, tmp_path):
    batches = split_into_batches(EDGE_CASE_CATALOG["course_transactions"])

    def merge_batch(batch_index):
        path = write_table(
            tmp_path / f"{batch_index}.parquet", TRANSACTIONS, batches[batch_index]
        )
        return continuous.merge_transaction_batch(
            spark, path, f"day {batch_index}", f"{tmp_path}/out"
        )

    merge_batch(0)
    merge_batch(1)
    with pytest.raises(InterruptedError):
        merge_batch(2)
    for batch_index in (3, 2, 3, 0):
        actual_df = merge_batch(batch_index)
    teachers_df = reports.primary_teacher(spark, odd_dir)
    expected_df = reports.course_metrics(spark, odd_dir).join(teachers_df, "course_id")
    assert_rows(actual_df, expected_df.select(actual_df.columns))
    applied_labels = [
        version.label for version in Store(spark, f"{tmp_path}/out").versions()
    ]
    assert applied_labels == ["day 0", "day 1", "day 3", "day 2"]


def test_streaming_summary_matches_batch_summary(spark, odd_dir, stream_log):
    actual_df = sales.COURSE_SUMMARY.read(stream_log(continuous.follow_course_summary))
    assert_rows(
        actual_df, reports.course_summary(spark, odd_dir).select(actual_df.columns)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_late_rows_are_aggregated_by_event_date(stream_log):
    enrollments, revenue = Counter(), Counter()
    for transaction_id, _, course_id, day, amount, _, _ in TRANSACTION_ROWS:
        key = (day, CATEGORY_BY_COURSE_ID.get(course_id))
        if None not in key:
            enrollments[key] += transaction_id is not None
            revenue[key] += amount or 0.0
    actual_df = sales.DAILY_REVENUE.read(stream_log(continuous.follow_daily_revenue))
    assert_rows(actual_df, [(*key, enrollments[key], revenue[key]) for key in revenue])


def test_detects_duplicates_across_batches(stream_log):
    rows_by_month = {}
    for row in TRANSACTION_ROWS:
        rows_by_month.setdefault(f"{row[3]:%Y-%m}" if row[3] else "undated", []).append(
            row
        )
    expected = [
        (
            month,
            len(rows),
            sum(row.count(None) for row in rows),
            len(rows) - len(set(rows)),
            sum(row[2] not in (None, *CATEGORY_BY_COURSE_ID) for row in rows),
        )
        for month, rows in rows_by_month.items()
    ]
    first, _, second, third = map(set, split_into_batches(TRANSACTION_ROWS))
    assert first & second or first & third or second & third
    assert_rows(
        monitor.MONTHLY_QUALITY.read(stream_log(continuous.follow_data_quality)),
        expected,
    )


def test_merge_is_not_committed_after_concurrent_write(spark, tmp_path):
    output_dir = str(tmp_path)

    def merge_with_concurrent_write(draft, batch_df):
        apply_batch(
            output_dir,
            "fast",
            batch_df,
            lambda other_draft, df: other_draft.write("rows", df),
        )

    with pytest.raises(RuntimeError, match="Another job"):
        apply_batch(output_dir, "slow", spark.range(1), merge_with_concurrent_write)
    assert [version.label for version in Store(spark, output_dir).versions()] == [
        "fast"
    ]


def test_stream_rejects_existing_output_without_checkpoint(spark, odd_dir, tmp_path):
    publish(spark, f"{tmp_path}/out", {"other": spark.range(1)})
    write_table(tmp_path / "in" / "a.parquet", TRANSACTIONS, [])
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        continuous.follow_daily_revenue(
            spark, odd_dir, Inbox(f"{tmp_path}/in"), f"{tmp_path}/out"
        )


def test_stream_rejects_files_with_missing_columns(spark, tmp_path):
    write_table(tmp_path / "a.parquet", PROPOSALS, [])
    with pytest.raises(MissingColumnError, match="amount"):
        Inbox(str(tmp_path)).rows(spark, TRANSACTIONS)


def test_running_stream_fails_on_file_with_missing_column(spark, odd_dir, tmp_path):
    def add_input_file(name, table, row):
        write_table(tmp_path / "outbox", table, [row])
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "outbox").rename(tmp_path / "in" / name)

    add_input_file("a.parquet", TRANSACTIONS, ("X", 1, 1, MARCH, 5.0, "Card", 1))
    landing_zone = Inbox(f"{tmp_path}/in")
    output_dir = f"{tmp_path}/out"
    query = continuous.follow_daily_revenue(
        spark, odd_dir, landing_zone, output_dir, every="0 seconds"
    )
    try:
        add_input_file(
            "all null [1].parquet", TRANSACTIONS, ("Y", 1, 1, MARCH, None, "Card", 1)
        )
        query.processAllAvailable()
        columns = {
            name: dtype
            for name, dtype in TRANSACTIONS.columns.items()
            if name != "amount"
        }
        add_input_file(
            "c.parquet", Table("short", columns), ("Z", 1, 1, MARCH, "Card", 1)
        )
        with pytest.raises(StreamingQueryException, match="c.parquet lacks amount"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        sales.DAILY_REVENUE.read(Store(spark, output_dir)), [(MARCH, "Data", 2, 5.0)]
    )


def test_deduplication_reads_few_directories_and_skips_unrelated_state(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    dedup_state = DeduplicationState("rows", clustered_by="day")

    def make_batch(*days):
        return (
            spark.range(1000)
            .selectExpr("id", f"explode(array{days}) AS day")
            .coalesce(1)
        )

    for day in range(1, 23):
        with store.new_version() as draft:
            assert (
                dedup_state.add(draft, make_batch(day, max(1, day // 2))).count()
                == 1000
            )
    with store.new_version() as draft:
        candidates_df = dedup_state.within_reach(draft, make_batch(3, 3))
        assert (
            len({path.rpartition("/")[0] for path in candidates_df.inputFiles()}) == 4
        )
        assert len(candidates_df.collect()) == 1000
        scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 16_000
        all_days_df = spark.range(1000).selectExpr("id", "nullif(int(id), 0) AS day")
        assert dedup_state.add(draft, all_days_df).count() == 1000 - 22


@pytest.mark.usefixtures("nothing_is_small")
def test_batches_do_not_leak_temp_files_or_persisted_rdds(spark, odd_dir, tmp_path):
    courses_df, teachers_df, transactions_df = load_tables(
        spark, odd_dir, COURSES, TEACHERS, TRANSACTIONS
    )
    merge_fns = {
        "metrics": sales.merge_course_metrics,
        "summary": partial(
            sales.merge_course_summary, courses=courses_df, teachers=teachers_df
        ),
        "quality": partial(monitor.merge_quality_counts, courses=courses_df),
    }

    def get_temp_resources():
        persisted_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        return {*files.list_folder(spark, get_work_folder(spark)), *persisted_rdds}

    before = get_temp_resources()
    for (name, merge_fn), label in product(merge_fns.items(), "ab"):
        apply_batch(f"{tmp_path}/{name}", label, transactions_df, merge_fn)
    assert get_temp_resources() <= before


def test_streaming_scores_match_batch_scores(spark, odd_dir, bundle_dir, run_stream):
    job = partial(continuous.follow_proposals, spark, odd_dir, bundle_dir=bundle_dir)
    store = run_stream(job, PROPOSALS, EDGE_CASE_CATALOG["proposals"])
    expected_df = launch.score_proposals(spark, odd_dir, bundle_dir=bundle_dir)
    assert_rows(
        store.read_appended(arrivals.SCORED_PROPOSALS).select(expected_df.columns),
        expected_df,
    )
