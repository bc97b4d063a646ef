"""End-to-end tests for the model queries, using a synthetic signal mixed with edge-case rows."""

import random

import pytest

from coursecast.models.regressors import Settings
from coursecast.plans import modeling, training
from coursecast.sources.store import Store
from tests import solvers
from tests.catalogs import MARCH, EDGE_CASE_CATALOG, write_tables

# The signal is a step function with a single threshold, so a few trees are enough to fit it.
SETTINGS = Settings(forest_trees=5, boosting_trees=4)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write a catalog where high ratings give 3x enrollments and high prices give 10x revenue."""
    rng = random.Random(5)
    courses = list(EDGE_CASE_CATALOG["courses"])
    transactions = list(EDGE_CASE_CATALOG["course_transactions"])
    for course_id in range(1000, 1300):
        price = rng.choice([110.0, 290.0])
        rating = rng.choice([3.5, 4.4])
        enrollments = 60 if rating > 4 else 20
        revenue = 90_000 if price > 200 else 9_000
        courses.append(
            (course_id, "Planted", "Data", "Paid", "Beginner", price, 20.0, rating)
        )
        transactions += [
            ("X", 1, course_id, MARCH, revenue / enrollments, "Card", 1)
        ] * enrollments
    tables = {
        **EDGE_CASE_CATALOG,
        "courses": courses,
        "course_transactions": transactions,
    }
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


@pytest.mark.parametrize(
    "query", [modeling.forest_predictions, modeling.boosting_predictions]
)
def test_tree_models_generalize_to_held_out_courses(spark, planted_dir, query):
    pdf = query(spark, planted_dir, SETTINGS).toArrow().to_pandas()
    assert len(pdf) == 2 * 306 and pdf.prediction.notna().all()
    held_out = pdf[(pdf.split_name == "test") & pdf.course_id.between(1000, 1299)]
    for _, group in held_out.groupby("target"):
        assert (
            solvers.compute_regression_metrics(
                group.actual.to_numpy(), group.prediction.to_numpy()
            )[2]
            > 0.99
        )


def test_signal_feature_has_highest_importance(spark, planted_dir):
    df = modeling.revenue_feature_importance(spark, planted_dir, SETTINGS)
    assert (
        df.orderBy("forest_importance", ascending=False).first().feature
        == "course_price"
    )
    assert df.where("importance_rank = 1").first().feature == "course_price"


def test_error_curve_has_one_row_per_tree(spark, planted_dir):
    curve = modeling.boosting_error_curve(spark, planted_dir, SETTINGS).collect()
    assert sorted(row.round_no for row in curve) == [1, 2, 3, 4]
    assert {(row.train_rows, row.test_rows) for row in curve} == {(244, 62)}


@pytest.mark.parametrize(
    "query", [modeling.overfit_report, modeling.leak_free_leaderboard]
)
def test_all_five_models_are_ranked_for_both_targets(spark, planted_dir, query):
    rows = query(spark, planted_dir, SETTINGS).collect()
    assert len({(row.target, row.model) for row in rows}) == 10
    ranks = sorted((row.target, row.model_rank) for row in rows)
    assert ranks == [
        (target, rank) for target in ("Demand", "Revenue") for rank in range(1, 6)
    ]


def test_cross_validation_folds_partition_training_set(spark, planted_dir):
    pdf = (
        modeling.cross_validated_leaderboard(spark, planted_dir, SETTINGS)
        .toArrow()
        .to_pandas()
    )
    assert list(pdf.groupby(["target", "model"]).fold_rows.sum()) == [244] * 10
    assert pdf.is_best.sum() == 6


def test_retraining_replaces_bundle(spark, odd_dir, planted_dir, tmp_path):
    for input_dir, train_rows in ((odd_dir, 4), (planted_dir, 244)):
        result = training.train_and_save_models(
            spark, input_dir, str(tmp_path), SETTINGS
        )
        assert {(row.train_rows, row.dropped_rows) for row in result.collect()} == {
            (train_rows, 5)
        }
    assert training.rescore_catalog(spark, planted_dir, str(tmp_path)).count() == 306
    assert len(Store(spark, str(tmp_path)).versions()) == 2
