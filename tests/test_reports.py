"""Test reports on the edge-case catalog against hand-computed results."""

import json

import pytest

from coursecast.operators import dashboard as selection
from coursecast.plans import audit, dashboard, exploration, preparation, reports
from coursecast.sources.schemas import COURSES, DASHBOARD_FILTERS
from coursecast.sources.store import Store
from coursecast.sources.tables import load_tables
from tests.catalogs import MARCH, write_tables
from tests.comparison import assert_rows, collect_rows


def test_course_summary_handles_ties_duplicates_and_unsold_courses(spark, odd_dir):
    summary_df = reports.course_summary(spark, odd_dir).filter(
        "course_id BETWEEN 1 AND 7"
    )
    columns = [
        "enrollment_count",
        "total_revenue",
        "unique_users",
        "teacher_id",
        "teacher_name",
    ]
    expected = [
        (1, 2, 200.0, 2, 1, "Ada"),
        (2, 5, 851.0, 2, 2, "Bo"),
        (3, 1, 0.0, 1, None, None),
        (4, 0, 0.0, None, None, None),
        (5, 2, -20.25, 1, 1, "Ada"),
        (6, 1, 50.0, 0, 2, "Bo"),
        (7, 1, 0.0, 1, 99, None),
    ]
    assert_rows(summary_df.select("course_id", *columns), expected)


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark, odd_dir):
    expected = [("X3", 2, 1, 1, 601.0), ("X4", 3, 2, 1, 250.0)]
    assert_rows(audit.repeated_transactions(spark, odd_dir), expected)


def test_previews_return_first_rows_by_key(spark, odd_dir):
    previews = collect_rows(audit.table_previews(spark, odd_dir))
    users = [json.loads(row) for table, row in previews if table == "users"]
    assert len(previews) == 12
    assert [user["user_id"] for user in users] == [1, 2, 2]
    assert users[1] == {"user_id": 2, "age": None, "gender": "male", "email": ""}


def test_adhoc_and_saved_filters_select_same_courses(spark, odd_dir):
    courses_df, saved_filters_df = load_tables(
        spark, odd_dir, COURSES, DASHBOARD_FILTERS
    )
    matches = collect_rows(
        selection.apply_selections(courses_df, saved_filters_df).select(
            "filter_id", "course_id"
        )
    )
    for filter_id, _, *criteria in collect_rows(saved_filters_df):
        actual_df = selection.filter_courses(courses_df, *criteria).select("course_id")
        assert_rows(
            actual_df,
            [(course_id,) for saved_id, course_id in matches if saved_id == filter_id],
        )


def test_supports_string_ids(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        text_ids=True,
        teachers=[
            ("T10", "Ada", 41, "F", "Data", 8, 4.5),
            ("T9", "Bo", 29, "M", "Art", 4, 3.0),
        ],
        courses=[("C1", "Joins", "Data", "Paid", "Beginner", 10.0, 5.0, 4.0)],
        course_transactions=[
            ("X", "U1", "C1", MARCH, 10.0, "Card", t) for t in ("T9", "T10")
        ],
    )
    summary_df = reports.course_summary(spark, input_dir)
    assert_rows(
        summary_df.select("course_id", "teacher_name", "total_revenue"),
        [("C1", "Ada", 20.0)],
    )
    assert_rows(preparation.train_test_split(spark, input_dir), [("C1", "test")])
    assert_rows(
        audit.unmatched_references(spark, input_dir), [("user_id", "U1", 2, 20.0)]
    )


def test_constant_columns_yield_histograms_but_no_spread_statistics(spark, tmp_path):
    courses = [(n, "Same", "Data", "Paid", "Beginner", 0.1, 0.7, 4.1) for n in range(7)]
    input_dir = write_tables(tmp_path, courses=courses)
    nonempty_bins_df = exploration.target_histograms(spark, input_dir).filter(
        "course_count > 0"
    )
    assert_rows(nonempty_bins_df.select("bin_no", "course_count"), [(8, 7), (8, 7)])
    assert exploration.target_density_curves(spark, input_dir).isEmpty()
    assert exploration.duration_trend_line(spark, input_dir).isEmpty()
    assert exploration.duration_trend_bootstrap(spark, input_dir).isEmpty()
    assert exploration.box_plot_summary(spark, input_dir).isEmpty()
    assert exploration.correlation_matrix(spark, input_dir).dropna().isEmpty()


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (dashboard.dashboard_refresh, dashboard.executive_kpis),
        (audit.data_quality_audit, audit.describe_numeric),
        (reports.build_reporting_tables, reports.master_transactions),
        (exploration.exploration_report, exploration.outlier_courses),
    ],
    ids=lambda function: function.__name__,
)
def test_job_rerun_replaces_output_tables(
    spark, empty_dir, odd_dir, tmp_path, job, query
):
    job(spark, empty_dir, str(tmp_path))
    job(spark, odd_dir, str(tmp_path))
    assert_rows(Store(spark, str(tmp_path)).read(query.__name__), query(spark, odd_dir))


def test_transactions_are_scanned_once_with_column_pruning(spark, data_dir, capsys):
    reports.category_summary(spark, data_dir).explain("formatted")
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    ]
    assert [scan for scan in scans if "amount" in scan] == [
        "ReadSchema: struct<transaction_id:string,course_id:bigint,amount:double,teacher_id:bigint>"
    ]
    assert not [scan for scan in scans if "_name" in scan]
