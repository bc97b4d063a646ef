"""Tests for saving, loading and scoring with the model bundle."""

import shutil
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.ml.linalg import Vectors

from coursecast.models import bundle, diagnostics, scoring
from coursecast.models.dataset import prepare_dataset
from coursecast.models.inputs import DEMAND, REVENUE
from coursecast.models.regressors import FOREST, RIDGE, fit_models, build_model_specs
from coursecast.models.split import TRAIN
from coursecast.plans import launch, launch_sql, preparation, reports_sql, training
from coursecast.plans.inputs import load_courses_with_teachers
from coursecast.session import new_work_path
from coursecast.sources.schemas import PROPOSALS
from coursecast.sources.store import Store
from coursecast.sources.tables import load_table, create_local_df
from tests.catalogs import EDGE_CASE_CATALOG, read_rows, write_tables
from tests.comparison import assert_matches_sql, assert_rows, connect, collect_rows

DEMAND_ORDER = ["Low Demand", "Medium Demand", "High Demand"]


@pytest.fixture(scope="module")
def scored(spark, data_dir, bundle_dir):
    return launch.score_proposals(spark, data_dir, bundle_dir=bundle_dir)


@pytest.fixture(scope="module")
def odd_bundle(spark, odd_dir, few_trees):
    dataset = prepare_dataset(load_courses_with_teachers(spark, odd_dir))
    fitted = fit_models(dataset.side(TRAIN), build_model_specs(settings=few_trees))
    return bundle.build_bundle(dataset, fitted, {DEMAND: RIDGE, REVENUE: FOREST})


def test_leaderboard_marks_preselected_models(spark, bundle_dir):
    leaderboard = bundle.load_bundle_tables(spark, bundle_dir)[
        bundle.LEADERBOARD
    ].collect()
    selected = {row.target: row.model for row in leaderboard if row.selected}
    assert selected == {"Demand": "Lasso", "Revenue": "Gradient Boosting"}
    assert sorted(row.model_rank for row in leaderboard) == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        5,
    ]
    assert all(row.mae <= row.rmse for row in leaderboard)
    assert {
        row.train_rows + row.test_rows + row.dropped_rows for row in leaderboard
    } == {400}


def test_reloaded_bundle_gives_same_predictions(spark, data_dir, trained, bundle_dir):
    before = scoring.rescore_catalog(preparation.model_inputs(spark, data_dir), trained)
    after = training.rescore_catalog(spark, data_dir, bundle_dir)
    assert_rows(after, before)
    row = after.first()
    assert row.demand_gap == row.enrollment_count - row.predicted_demand
    assert row.revenue_gap == row.total_revenue - row.predicted_revenue


def test_saved_metadata_is_read_from_bundle_only(
    spark, data_dir, empty_dir, bundle_dir
):
    metadata = training.saved_model_metadata(spark, empty_dir, bundle_dir)
    counts = dict(
        collect_rows(
            metadata.filter("section != 'benchmark'").groupBy("section").count()
        )
    )
    assert counts == {"Demand": 15, "Revenue": 15, "importance": 24, "scaler": 18}
    expected = f"""
        UNPIVOT (
            SELECT * RENAME (course_category AS item) FROM ({reports_sql.CATEGORY_BENCHMARKS_SQL})
        )
        ON COLUMNS(* EXCLUDE item) INTO NAME measure VALUE stored_value
    """
    assert_matches_sql(
        metadata.filter("section = 'benchmark'").drop("section"), expected, data_dir
    )


def test_special_characters_and_non_default_models_round_trip(
    spark, odd_dir, odd_bundle, tmp_path
):
    bundle.save_bundle(spark, odd_bundle, str(tmp_path))
    loaded = bundle.load_bundle(spark, str(tmp_path))
    assert loaded.encoder == odd_bundle.encoder
    assert "course_category_Épée 'n' `co`." in loaded.encoder.feature_names
    proposals = load_table(spark, odd_dir, PROPOSALS)
    assert_rows(
        *(scoring.score_proposals(proposals, saved) for saved in (loaded, odd_bundle))
    )


def test_ensure_bundle_trains_only_when_incomplete(spark, odd_bundle, tmp_path):
    def ensure_bundle_at(directory):
        return bundle.ensure_bundle(spark, str(directory), lambda: odd_bundle)

    def get_mtimes(directory):
        return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}

    complete_dir = tmp_path / "whole"
    assert ensure_bundle_at(complete_dir)
    original_mtimes = get_mtimes(complete_dir)
    assert not ensure_bundle_at(complete_dir)
    assert get_mtimes(complete_dir) == original_mtimes
    for artifact in (
        "demand_model",
        "revenue_model",
        "metadata",
        bundle.SUCCESS_MARKER,
        "scaler",
    ):
        ignore = shutil.ignore_patterns(artifact)
        incomplete_dir = shutil.copytree(
            complete_dir, tmp_path / f"no {artifact}", ignore=ignore
        )
        with pytest.raises(FileNotFoundError):
            bundle.load_bundle(spark, str(incomplete_dir))
    assert ensure_bundle_at(incomplete_dir)
    assert bundle.is_complete(spark, str(incomplete_dir))


def test_default_bundle_dir_changes_with_input_tables(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    before = training.default_bundle_dir(spark, input_dir)
    assert training.default_bundle_dir(spark, input_dir) == before
    write_tables(tmp_path, **EDGE_CASE_CATALOG)
    assert training.default_bundle_dir(spark, input_dir) != before


def test_scores_match_predictions_on_proposal_matrix(data_dir, trained, scored):
    matrix = defaultdict(dict)
    for key, name, value in (
        connect(data_dir).sql(launch_sql.PROPOSAL_MODEL_MATRIX_SQL).fetchall()
    ):
        matrix[key][name] = value
    feature_names = trained.encoder.feature_names
    weights = diagnostics.linear_weights(trained.models[DEMAND], len(feature_names))
    intercept = trained.models[DEMAND].stages[-1].intercept
    rows = scored.collect()
    assert sorted(row.proposal_id for row in rows) == sorted(matrix)
    for row in rows:
        values = [matrix[row.proposal_id][name] for name in feature_names]
        if None in values:
            assert set(row[2:10]) == {None}
            continue
        assert None not in row[2:10]
        assert row.raw_demand == pytest.approx(weights @ values + intercept)
        assert row.forecast_demand == min(max(round(row.raw_demand), 100), 220)
        revenue = trained.models[REVENUE].stages[-1].predict(Vectors.dense(values))
        assert row.raw_revenue == pytest.approx(revenue)


def test_scores_include_validation_and_pricing_advice(data_dir, scored):
    expected = f"""
        SELECT proposal_id, is_valid, pricing_position, advice
        FROM ({launch_sql.VALIDATE_PROPOSALS_SQL})
        JOIN ({launch_sql.PRICING_ADVICE_SQL}) USING (proposal_id)
    """
    columns = ["proposal_id", "is_valid", "pricing_position", "advice"]
    assert_matches_sql(scored.select(columns), expected, data_dir)


def test_scoring_preserves_edge_case_proposals(
    spark, data_dir, odd_dir, bundle_dir, tmp_path
):
    proposals_path = f"{odd_dir}/proposals.parquet"
    launch.score_proposals(spark, data_dir, str(tmp_path), bundle_dir, proposals_path)
    written = Store(spark, str(tmp_path)).read("scored_proposals")
    rows = {row.proposal_id: row for row in written.collect()}
    assert len(rows) == len(EDGE_CASE_CATALOG["proposals"])
    assert rows[1][1:] == rows[2][1:]
    assert not rows[3].is_valid and rows[3].recommendation is not None
    assert (rows[6].forecast_revenue, rows[6].risk_level) == (0.0, "High Risk")
    for incomplete in (rows[4], rows[7]):
        assert (incomplete.raw_demand, incomplete.forecast_revenue) == (None, None)
        assert (incomplete.risk_level, incomplete.pricing_position) == (None, "aligned")


def test_scoring_plan_has_no_shuffle_or_python_udf(spark, data_dir, bundle_dir, capsys):
    saved = bundle.load_bundle(spark, bundle_dir)
    scoring.score_proposals(load_table(spark, data_dir, PROPOSALS), saved).explain()
    plan = capsys.readouterr().out
    assert "partitioning" not in plan and "EvalPython" not in plan


def test_shortlist_returns_top_ten_per_category(spark, data_dir, bundle_dir, scored):
    category_by_id = {row[0]: row[1] for row in read_rows(data_dir, PROPOSALS)}
    eligible_by_category = defaultdict(list)
    for row in scored.filter("is_valid AND risk_level != 'High Risk'").collect():
        eligible_by_category[category_by_id[row.proposal_id]].append(row)
    eligible_by_category.pop(None, None)

    def sort_key(row):
        return -row.forecast_revenue, -row.forecast_demand, row.proposal_id

    expected = [
        (
            name,
            rank,
            row.proposal_id,
            row.forecast_demand,
            row.forecast_revenue,
            row.recommendation,
        )
        for name, rows in eligible_by_category.items()
        for rank, row in enumerate(sorted(rows, key=sort_key)[:10], 1)
    ]
    assert max(map(len, eligible_by_category.values())) > 10
    assert_rows(launch.launch_shortlist(spark, data_dir, bundle_dir), expected)


@pytest.mark.parametrize("source", ["tiny_dir", "odd_dir"])
def test_best_price_search_matches_brute_force(spark, request, source, bundle_dir):
    input_dir = request.getfixturevalue(source)
    saved = bundle.load_bundle(spark, bundle_dir)
    trials = [
        (row, price)
        for row in read_rows(input_dir, PROPOSALS)
        for price in (row[3], *range(0, 1001, 10))
    ]
    repriced = [
        (n, *row[1:3], price, *row[4:]) for n, (row, price) in enumerate(trials)
    ]
    df = PROPOSALS.conform(create_local_df(spark, repriced, PROPOSALS.ddl))
    outcomes = defaultdict(list)
    for (row, price), score in zip(
        trials, sorted(scoring.score_proposals(df, saved).collect())
    ):
        outcomes[row[0]].append((price, score))

    def to_forecast(price, score):
        return float(price), score.forecast_demand, score.forecast_revenue

    expected = []
    for proposal_id, results in outcomes.items():
        baseline = results[0][1]
        if baseline.is_valid and baseline.demand_level:
            allowed_levels = DEMAND_ORDER[DEMAND_ORDER.index(baseline.demand_level) :]
            candidates = [
                to_forecast(*r) for r in results if r[1].demand_level in allowed_levels
            ]
            best = min(candidates, key=lambda outcome: (-outcome[2], outcome[0]))
            expected.append((proposal_id, *to_forecast(*results[0]), *best))
    assert expected
    assert_rows(launch.best_price_search(spark, input_dir, bundle_dir), expected)


def test_current_benchmarks_give_same_scores_for_unchanged_catalog(
    spark, data_dir, bundle_dir, scored
):
    current = launch.score_with_current_benchmarks(spark, data_dir, bundle_dir)
    common_columns = [name for name in current.columns if name in scored.columns]
    assert_rows(current.select(common_columns), scored.select(common_columns))


def test_advice_reflects_changed_catalog_without_retraining(
    spark, odd_dir, trained, bundle_dir
):
    versions = Store(spark, bundle_dir).versions()
    current = launch.score_with_current_benchmarks(spark, odd_dir, bundle_dir)
    assert Store(spark, bundle_dir).versions() == versions
    mean, scale = trained.encoder.scaling["category_avg_price"]
    expected = [
        (proposal_id, avg_price and (avg_price - mean) / scale, *advice)
        for proposal_id, avg_price, *advice in collect_rows(
            launch.pricing_advice(spark, odd_dir)
        )
    ]
    columns = ["proposal_id", "scaled_avg_price", "pricing_position", "advice"]
    assert_rows(current.select(columns), expected)
    stale = launch.score_proposals(spark, odd_dir, bundle_dir=bundle_dir)
    assert min(current.collect()).raw_demand != min(stale.collect()).raw_demand


def test_backtest_scores_held_out_courses_as_proposals(
    spark, data_dir, trained, bundle_dir
):
    output_dir = new_work_path(spark, "backtest")
    result = launch.launch_advice_backtest(spark, data_dir, output_dir, bundle_dir)
    held_out = preparation.train_test_split(spark, data_dir).filter(
        "split_name = 'test'"
    )
    matches = preparation.course_features(spark, data_dir)[
        ["course_id", "expertise_match_score"]
    ]
    courses = load_courses_with_teachers(spark, data_dir).join(held_out, "course_id")
    courses = courses.join(matches, "course_id")
    renamed = courses.selectExpr(
        "*", "course_id proposal_id", "expertise_match_score domain_match"
    )
    expected = scoring.score_proposals(PROPOSALS.conform(renamed), trained)
    assert_rows(
        result[result.columns[:6]], expected.select("proposal_id", *result.columns[1:6])
    )

    prices = dict(courses.select("course_id", "course_price").collect())
    rows = result.collect()
    for row in rows:
        demand = row.enrollment_count
        revenue = row.total_revenue * (prices[row.course_id] > 0)
        grade = (demand >= 150 and revenue >= 20_000) + (
            demand >= 175 and revenue >= 60_000
        )
        assert row.earned_recommendation.startswith(
            ["Re-evaluate", "Proceed", "Highly"][grade]
        )
        assert row.is_hit == (row.recommendation == row.earned_recommendation)
    outcomes = Counter((row.recommendation, row.earned_recommendation) for row in rows)
    written = Store(spark, output_dir).read("advice_outcomes")
    assert_rows(written, [(*pair, count) for pair, count in outcomes.items()])
    r2 = "1 - avg(pow(raw_revenue - total_revenue, 2)) / var_pop(total_revenue)"
    assert result.selectExpr(r2).first()[0] >= 0.3
