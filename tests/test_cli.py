"""End-to-end tests for the command-line interface."""

import pytest

from coursecast import cli
from coursecast.plans import audit_sql, exploration_sql, preparation_sql, reports_sql
from coursecast.sources.schemas import TRANSACTIONS
from coursecast.sources.store import Store
from coursecast.streaming import sales
from tests.catalogs import MARCH, write_table
from tests.comparison import assert_matches_sql, assert_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"coursecast {command}" in capsys.readouterr().out


def test_missing_table_is_reported_without_traceback(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["train", "--input", str(tmp_path), "--bundle", f"{tmp_path}/bundle"])
    assert "There is no table courses" in capsys.readouterr().err


def test_runs_query_by_name(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "--name",
            "price_bounds",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert "1200.0" in capsys.readouterr().out
    assert_rows(Store(spark, str(tmp_path)).read("price_bounds"), [(-1.0, 1200.0)])


def test_select_applies_filter_options(odd_dir, tmp_path, capsys):
    filter_args = [
        "--categories",
        "Data",
        "Design",
        "--types",
        "Paid",
        "--price-max",
        "300",
    ]
    cli.main(["select", "--input", odd_dir, "--output", str(tmp_path), *filter_args])
    assert "|NULL|200.0|2|200.0|2|" in capsys.readouterr().out.replace(" ", "")


def test_stream_stops_after_processing_available_data(spark, odd_dir, tmp_path):
    write_table(
        tmp_path / "in" / "a.parquet",
        TRANSACTIONS,
        [("X", 1, 1, MARCH, 5.0, "Card", 1)],
    )
    path_args = [
        "--input",
        odd_dir,
        "--inbox",
        f"{tmp_path}/in",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["follow-revenue", *path_args])
    stored = sales.DAILY_REVENUE.read(Store(spark, f"{tmp_path}/out"))
    assert_rows(stored, [(MARCH, "Data", 1, 5.0)])


def test_study_publishes_all_tables_in_one_version(spark, tiny_dir, tmp_path):
    cli.main(["study", "--input", tiny_dir, "--output", str(tmp_path)])
    store = Store(spark, str(tmp_path))
    assert len(store.versions()) == 1
    expected = {
        "quality_summary": audit_sql.QUALITY_SUMMARY_SQL,
        "join_integrity": reports_sql.REPORTING_TABLE_SHAPES_SQL,
        "box_plot_summary": exploration_sql.BOX_PLOT_SUMMARY_SQL,
        "course_features": preparation_sql.COURSE_FEATURES_SQL,
    }
    for table, sql in expected.items():
        assert_matches_sql(store.read(table), sql, tiny_dir)
    overfit_rows = store.read("overfit_report").collect()
    assert len(overfit_rows) == 10
    assert store.read("train_matrix").count() == overfit_rows[0].train_rows

    demand = store.read("demand_coefficients")
    revenue = store.read("revenue_feature_importance")
    weights = {
        "Demand": demand.select("feature", "coefficient"),
        "Revenue": revenue.select("feature", "boosting_importance"),
    }
    top_features = [
        (target, rank, feature, weight, abs(weight))
        for target, df in weights.items()
        for rank, (feature, weight) in enumerate(
            sorted(df.collect(), key=lambda row: (-abs(row[1]), row[0]))[:10], 1
        )
    ]
    assert_rows(store.read("strongest_features"), top_features)
