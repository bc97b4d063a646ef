"""Test reports against hand-computed results on a small synthetic catalog with nulls and ties."""

from math import sqrt

import pytest

from coursecast.models import evaluation
from coursecast.operators.dashboard import Selection
from coursecast.plans import dashboard, launch, reports
from coursecast.sources.tables import create_local_df
from tests.catalogs import MARCH, NAN, write_tables
from tests.comparison import assert_rows


def make_transaction_row(transaction_id, user_id, course_id, amount, teacher_id):
    return (transaction_id, user_id, course_id, MARCH, amount, "Card", teacher_id)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a catalog where Art and Data tie on revenue and course 1's teachers tie on row count."""
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        users=[
            (1, 20, "F", ""),
            (2, 40, "F", ""),
            (2, 40, "F", ""),
            (3, None, "M", ""),
        ],
        teachers=[
            (1, "Ann", 40, "F", " data ", 3, 4.0),
            (2, "Ben", 50, "M", "Art", 10, 5.0),
            (3, None, 30, None, None, 6, 3.0),
        ],
        courses=[
            (1, "", "Data", "Paid", "Beginner", 100.0, 10.0, 4.0),
            (2, "", "Data", "Paid", "Advanced", 200.0, 10.0, NAN),
            (3, "", "Art", "Paid", "Beginner", 400.0, 10.0, 4.5),
            (4, "", "Art", "Free", None, 0.0, 10.0, 2.0),
            (5, "", None, "Paid", "Beginner", 50.0, 10.0, 3.0),
            (6, "", "Zen", "Paid", "Beginner", None, 10.0, None),
            (7, "", "Data", "Paid", "Beginner", None, 10.0, 3.6),
        ],
        course_transactions=[
            make_transaction_row("A", 1, 1, 100.0, 2),
            make_transaction_row("B", 2, 1, 100.0, 1),
            make_transaction_row("C", 1, 2, 200.0, 1),
            make_transaction_row(None, 3, 2, None, 1),
            make_transaction_row("D", 9, 3, 200.0, 2),
            make_transaction_row("D", 9, 3, 200.0, 2),
            make_transaction_row("E", None, 3, NAN, 2),
            make_transaction_row("F", 1, 5, 50.0, 2),
            make_transaction_row("G", 2, 7, 0.0, 2),
            make_transaction_row("H", 1, 99, 70.0, 1),
        ],
        proposals=[
            (1, "Data", "Beginner", 200.0, 10.0, 3.0, 5, 4.0, False),
            (2, "Data", "Beginner", 195.0, 10.0, 3.0, 5, 4.0, False),
            (3, None, "Beginner", 100.0, 10.0, 3.0, 5, 4.0, True),
            (4, None, "Beginner", 300.0, 10.0, 5.0, 5, 4.0, None),
            (5, "Data", "Beginner", None, 10.0, 3.0, 5, 4.0, True),
        ],
    )


EXPECTED_ROWS_BY_REPORT = {
    reports.category_summary: [
        ("Art", 2, 3, 400.0, 200.0, 3.25, 10.0, 1),
        ("Data", 3, 4, 400.0, 150.0, 3.8, 16 / 3, 2),
        ("Zen", 1, 0, 0.0, None, None, None, 3),
    ],
    reports.category_ranking: [
        ("Art", 400.0, 3, 1, 2),
        ("Data", 400.0, 4, 2, 1),
        ("Zen", 0.0, 0, 3, 3),
    ],
    reports.price_band_yield: [
        ("Data", "Budget", 1, 100.0, 2.0, 200.0, 1.5),
        ("Data", "Mid-Tier", 1, 200.0, 1.0, 200.0, 0.75),
        ("Art", "Premium", 1, 400.0, 3.0, 400.0, 2.0),
        ("Art", "Free", 1, 0.0, 0.0, 0.0, 0.0),
    ],
    reports.audience_by_category: [
        ("Data", "F", 4, 400.0, 2, 30.0),
        ("Data", "M", 0, 0.0, 1, None),
        ("Art", None, 3, 400.0, 1, None),
    ],
    reports.teacher_scorecard: [
        (1, "Ann", 2, 3, 400.0, 3, 4.0),
        (2, "Ben", 3, 5, 450.0, 3, 3.7),
        (3, None, 0, 0, 0.0, 0, None),
    ],
    reports.instructor_impact: [
        ("Junior (1-4y)", 1, 2, 1, 1.5, 1.5, 200.0),
        ("Senior (9y+)", 1, 1, 1, 3.0, 3.0, 400.0),
        ("Senior (9y+)", 0, 2, 1, 1.0, 1.0, 25.0),
    ],
    reports.expertise_rating_tiers: [
        (1, "Good", 1, 0.5, 2.0),
        (1, "Top Rated", 1, 0.5, 3.0),
        (0, "Good", 1, 1.0, 1.0),
    ],
    launch.heuristic_launch_portfolio: [
        ("Data", "Re-evaluate Strategy", 2, 200, 39_500.0, 1, 0),
        (None, "Re-evaluate Strategy", 1, 167, 16_700.0, 0, 1),
        (None, "Proceed with Caution", 1, 168, 50_400.0, 1, 0),
    ],
}


@pytest.mark.parametrize(
    "report", EXPECTED_ROWS_BY_REPORT, ids=lambda report: report.__name__
)
def test_report_matches_expected_rows(spark, folder, report):
    assert_rows(report(spark, folder), EXPECTED_ROWS_BY_REPORT[report])


def test_kpi_cube_distinguishes_subtotals_from_null_values(spark, folder):
    assert_rows(
        dashboard.kpi_cube(spark, folder).filter("rolled_up IN (3, 4, 7)"),
        [
            (3, "Data", None, None, 2, 400.0, 3, 150.0),
            (3, "Art", None, None, 2, 400.0, 3, 200.0),
            (3, None, None, None, 1, 50.0, 1, 50.0),
            (4, None, "Beginner", "Paid", 3, 650.0, 6, 550 / 3),
            (4, None, "Advanced", "Paid", 1, 200.0, 1, 200.0),
            (4, None, None, "Free", 1, 0.0, 0, 0.0),
            (7, None, None, None, 5, 850.0, 7, 150.0),
        ],
    )


def test_adhoc_filters_use_materialized_summary(spark, folder, tmp_path):
    selections = [Selection(), Selection(["Art"], price_min=400), Selection(levels=[])]
    assert_rows(
        dashboard.adhoc_dashboard(spark, folder, str(tmp_path), selections),
        [
            (1, None, 850.0, 7, 150.0, 5),
            (1, "Data", 400.0, 3, 150.0, 2),
            (1, "Art", 400.0, 3, 200.0, 2),
            (2, None, 400.0, 3, 400.0, 1),
            (2, "Art", 400.0, 3, 400.0, 1),
            (3, None, 0.0, 0, 0.0, 0),
        ],
    )
    free_kpis_df = dashboard.answer_selection(
        spark, "nowhere", str(tmp_path), Selection(types=["Free"])
    )
    assert_rows(free_kpis_df, [(None, 0.0, 0, 0.0, 1), ("Art", 0.0, 0, 0.0, 1)])


def test_baseline_metrics(spark):
    courses_df = create_local_df(
        spark,
        [
            ("train", 1, 150.0, 1000.0, 3.0, 10.0, 152, 1500.0),
            ("train", 0, 150.0, 1000.0, 5.0, 0.0, 146, 500.0),
            ("test", 0, 50.0, 300.0, 3.0, 2.0, 90, 100.0),
            ("test", 0, 50.0, 300.0, 3.0, 2.0, 90, 100.0),
        ],
        "split_name string, expertise_match_score int, category_avg_enrollment double,"
        " category_avg_revenue double, course_rating double, course_price double,"
        " enrollment_count bigint, total_revenue double",
    )
    assert_rows(
        evaluation.baseline_metrics(courses_df),
        [
            ("Demand", "Category Average", "train", 2, 3.0, sqrt(10), 1 - 10 / 9),
            ("Demand", "Heuristic", "train", 2, 3.5, sqrt(24.5), 1 - 24.5 / 9),
            ("Revenue", "Category Average", "train", 2, 500.0, 500.0, 0.0),
            (
                "Revenue",
                "Heuristic",
                "train",
                2,
                260.0,
                sqrt(125_200),
                1 - 125_200 / 250_000,
            ),
            ("Demand", "Category Average", "test", 2, 40.0, 40.0, None),
            ("Demand", "Heuristic", "test", 2, 10.0, 10.0, None),
            ("Revenue", "Category Average", "test", 2, 200.0, 200.0, None),
            ("Revenue", "Heuristic", "test", 2, 100.0, 100.0, None),
        ],
    )
