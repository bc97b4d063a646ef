"""Test linear models against exact solvers, and tree models on holdout accuracy."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, unwrap_udt, when

from coursecast.models import diagnostics, evaluation, penalty_path, split
from coursecast.models.dataset import prepare_dataset
from coursecast.models.inputs import DEMAND, REVENUE, TARGETS
from coursecast.models.regressors import (
    BOOSTING,
    FOREST,
    LASSO,
    LINEAR,
    RIDGE,
    ModelSpec,
    fit_models,
    build_model_specs,
)
from coursecast.models.split import TEST, TRAIN
from coursecast.plans import modeling, preparation
from coursecast.plans.inputs import load_courses_with_teachers
from coursecast.sources.store import Store
from tests import solvers
from tests.comparison import assert_rows, collect_rows
from tests.solvers import DatasetArrays

EXACT_SOLVERS = {
    LINEAR: solvers.least_squares,
    RIDGE: solvers.ridge,
    LASSO: solvers.lasso,
}
GENERATED_FEATURE_RANGES = {
    "course_price": 500,
    "course_duration": 60,
    "course_rating": 6,
    "age": 70,
    "years_of_experience": 30,
    "teacher_rating": 6,
}


@pytest.fixture(scope="module")
def arrays(prepared):
    return DatasetArrays.of(prepared.matrix)


@pytest.fixture(scope="module")
def predicted(prepared, models):
    return group_predictions_by_model(evaluation.predictions(prepared.matrix, models))


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return prepare_dataset(load_courses_with_teachers(spark, odd_dir))


def group_predictions_by_model(predictions_df):
    pdf = predictions_df.toArrow().to_pandas().sort_values("course_id")
    return {
        key: group.prediction.to_numpy()
        for key, group in pdf.groupby(["target", "model"])
    }


@pytest.mark.parametrize("target", TARGETS)
@pytest.mark.parametrize(
    ("regressor", "slack"), [(LINEAR, 1e-5), (RIDGE, 1e-9), (LASSO, 1e-5)]
)
def test_linear_models_match_exact_solvers(arrays, predicted, target, regressor, slack):
    x = arrays.x
    y = arrays.y[target]
    train = arrays.train
    errors = predicted[target, regressor] - EXACT_SOLVERS[regressor](
        x[train], y[train]
    )(x)
    assert (
        np.abs(errors if regressor == RIDGE else errors[train]).max()
        <= slack * y[train].std()
    )


def test_models_fit_with_more_features_than_rows(odd, few_trees):
    arrays = DatasetArrays.of(odd.matrix)
    fitted = fit_models(odd.side(TRAIN), build_model_specs(settings=few_trees))
    for (target, regressor), y_pred in group_predictions_by_model(
        evaluation.predictions(odd.matrix, fitted)
    ).items():
        x = arrays.x[arrays.train]
        y = arrays.y[target][arrays.train]
        assert np.isfinite(y_pred).all()
        if regressor in EXACT_SOLVERS:
            expected = EXACT_SOLVERS[regressor](x, y)(x)
            assert y_pred[arrays.train] == pytest.approx(expected, abs=1e-4 * y.std())


def test_linear_models_fit_single_row_exactly(odd):
    train_df = odd.side(TRAIN).orderBy("course_id").limit(1)
    predictions_df = evaluation.predictions(
        train_df, fit_models(train_df, build_model_specs(list(EXACT_SOLVERS)))
    )
    metrics_df = evaluation.regression_metrics(predictions_df, "target", "model")
    assert_rows(metrics_df.select("mae", "r2"), [(0.0, None)] * 6)


def test_training_on_empty_input_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no complete courses"):
        modeling.ridge_predictions(spark, empty_dir)


def generate_catalog(spark, courses, categories):
    """Generate synthetic courses whose sales depend on category and price."""
    return spark.range(courses).selectExpr(
        "id AS course_id",
        f"'subject ' || id % {categories} AS course_category",
        "if(id % 5 = 0, 'Free', 'Paid') AS course_type",
        "'Beginner' AS course_level",
        "'subject 1' AS expertise",
        *(
            f"double(pmod(xxhash64(id, '{name}'), {upper_bound})) AS {name}"
            for name, upper_bound in GENERATED_FEATURE_RANGES.items()
        ),
        f"pmod(xxhash64(id % {categories}), 90) + pmod(xxhash64(id, 1), 30) AS enrollment_count",
        "enrollment_count * course_price AS total_revenue",
    )


def test_ridge_converges_with_high_cardinality_categories(spark):
    dataset = prepare_dataset(generate_catalog(spark, 10_000, 5000))
    max_stored_values = dataset.matrix.select(
        F.max(size(unwrap_udt("features")["values"]))
    ).first()[0]
    assert len(dataset.encoder.feature_names) > 5000 and max_stored_values <= 19

    fitted = fit_models(dataset.side(TRAIN), build_model_specs([RIDGE], [DEMAND]))
    y_pred = group_predictions_by_model(evaluation.predictions(dataset.matrix, fitted))[
        DEMAND, RIDGE
    ]
    arrays = DatasetArrays.of(dataset.matrix)
    y = arrays.y[DEMAND][arrays.train]
    expected = solvers.ridge(arrays.x[arrays.train], y)(arrays.x)
    assert np.abs(y_pred - expected).max() <= 1e-5 * y.std()


@pytest.mark.parametrize("regressor", [FOREST, BOOSTING])
def test_tree_models_meet_r2_thresholds(arrays, predicted, regressor):
    def r2(target, mask):
        return solvers.compute_regression_metrics(
            arrays.y[target][mask], predicted[target, regressor][mask]
        )[2]

    assert r2(DEMAND, arrays.train) >= 0.3
    assert r2(REVENUE, arrays.train) >= 0.8
    assert r2(REVENUE, ~arrays.train) >= 0.3


def test_forest_is_independent_of_input_partitioning(prepared, few_trees):
    specs = build_model_specs([FOREST], [REVENUE], few_trees)
    fits = (
        fit_models(prepared.side(TRAIN).repartition(num_partitions), specs)
        for num_partitions in (1, 5)
    )
    assert_rows(*(evaluation.predictions(prepared.matrix, fitted) for fitted in fits))


def test_multi_partition_forest_is_independent_of_default_parallelism(spark, few_trees):
    dataset = prepare_dataset(generate_catalog(spark, 25_000, 5))
    predictions = []
    conf = spark.sparkContext._jsc.sc().conf()
    for parallelism in (2, 7):
        conf.set("spark.default.parallelism", str(parallelism))
        try:
            assert spark.sparkContext.defaultParallelism == parallelism
            fitted = fit_models(
                dataset.side(TRAIN), build_model_specs([FOREST], [REVENUE], few_trees)
            )
        finally:
            conf.remove("spark.default.parallelism")
        predictions.append(evaluation.predictions(dataset.side(TEST), fitted))
    assert_rows(*predictions)


def test_model_matrix_report_writes_shape_and_preview(spark, odd_dir, odd, tmp_path):
    preparation.model_matrix_report(spark, odd_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    names = odd.encoder.feature_names
    first_rows = odd.side(TRAIN).orderBy("course_id").take(3)
    assert_rows(store.read("matrix_shape"), [(19, len(names), 4, 2)])
    assert_rows(
        store.read("train_matrix_preview"),
        [
            (row[0], *cell)
            for row in first_rows
            for cell in zip(names, map(float, row.features))
        ],
    )


def test_overfit_report_evaluates_train_and_test_splits(
    prepared, arrays, models, predicted
):
    report = evaluation.overfit_report(prepared.matrix, models).collect()
    assert len(report) == 10
    for row in report:
        y, y_pred = arrays.y[row.target], predicted[row.target, row.model]
        split_masks = (arrays.train, ~arrays.train)
        train_metrics, test_metrics = (
            solvers.compute_regression_metrics(y[mask], y_pred[mask])
            for mask in split_masks
        )
        assert row[2:5] == pytest.approx(
            np.round([train_metrics[0], test_metrics[0], test_metrics[1]], 2)
        )
        assert row[5:7] == pytest.approx(
            np.round([train_metrics[2], test_metrics[2]], 4)
        )
        ranking = sorted(
            (-r.test_r2, r.model) for r in report if r.target == row.target
        )
        assert ranking[row.model_rank - 1][1] == row.model


def test_price_ranks_in_top_three_feature_importances(prepared, models):
    ensembles = (models[ModelSpec(REVENUE, name)] for name in (FOREST, BOOSTING))
    importances = diagnostics.importances(prepared, *ensembles).toArrow().to_pandas()
    assert sorted(importances.feature) == sorted(prepared.encoder.feature_names)
    assert importances.sort_values(
        "importance_rank"
    ).boosting_importance.is_monotonic_decreasing
    for column in ("forest_importance", "boosting_importance"):
        assert importances[column].min() >= 0
        assert importances[column].sum() == pytest.approx(1)
        assert "course_price" in list(importances.nlargest(3, column).feature)


def test_boosting_curve_ends_at_full_model_rmse(prepared, arrays, models, predicted):
    boosting_model = models[ModelSpec(REVENUE, BOOSTING)]
    curve = sorted(collect_rows(diagnostics.boosting_curve(prepared, boosting_model)))
    tree_counts, train_rmse, test_rmse, is_best = map(np.array, zip(*curve))
    y = arrays.y[REVENUE]
    y_pred = predicted[REVENUE, BOOSTING]
    assert list(tree_counts) == list(range(1, 101))
    assert train_rmse[0] <= y[arrays.train].std() and (np.diff(train_rmse) <= 0).all()
    assert list(np.flatnonzero(is_best)) == [test_rmse.argmin()]
    for mask, rmse in ((arrays.train, train_rmse[-1]), (~arrays.train, test_rmse[-1])):
        assert rmse == pytest.approx(
            solvers.compute_regression_metrics(y[mask], y_pred[mask])[1]
        )


def test_coefficients_align_with_feature_names(spark, data_dir, prepared, arrays):
    rows = (
        modeling.demand_coefficients(spark, data_dir).orderBy("driver_rank").collect()
    )
    assert rows == sorted(rows, key=lambda row: (-abs(row.coefficient), row.feature))
    weight_by_feature = {row.feature: row.coefficient for row in rows}
    weights = np.array(
        [weight_by_feature[name] for name in prepared.encoder.feature_names]
    )
    x = arrays.x[arrays.train]
    y = arrays.y[DEMAND][arrays.train]
    assert solvers.fit_intercept(x, y, weights)(x) == pytest.approx(
        solvers.lasso(x, y)(x)
    )


@pytest.mark.parametrize("source", ["data_dir", "tiny_dir"])
def test_penalty_path_converges_at_every_step(spark, request, source):
    input_dir = request.getfixturevalue(source)
    arrays = DatasetArrays.of(
        prepare_dataset(load_courses_with_teachers(spark, input_dir)).matrix
    )
    x = arrays.x[arrays.train]
    y = arrays.y[DEMAND][arrays.train]
    path = modeling.lasso_penalty_path(spark, input_dir).orderBy("step_no").collect()
    assert [step.penalty for step in path] == [0.01, 0.1, 1, 10, 100]
    assert (
        path[0].active_features > path[2].active_features > path[4].active_features == 0
    )
    for step in path:
        exact_model = solvers.lasso(x, y, step.penalty)
        rmse = solvers.compute_regression_metrics(y, exact_model(x))[1]
        objective = rmse**2 / 2 + step.penalty * np.abs(exact_model.weights).sum()
        assert step.objective == pytest.approx(objective, rel=1e-9)
        assert step.train_rmse == pytest.approx(rmse, rel=1e-7)


def test_penalty_path_is_flat_for_single_training_row(spark, odd_dir):
    dataset = prepare_dataset(
        load_courses_with_teachers(spark, odd_dir).where("course_id IN (1, 2)")
    )
    path_df = penalty_path.lasso_path(dataset, penalties=[1.0])
    assert_rows(path_df, [(1, 1.0, 0.0, 0.0, 3.0, 0)])


def test_cross_validation_excludes_validation_fold_from_training(prepared, arrays):
    cv_results = evaluation.cross_validate(
        prepared.side(TRAIN), build_model_specs([RIDGE, LASSO])
    ).collect()
    assert len(cv_results) == 12
    for row in cv_results:
        val_mask = arrays.train & (arrays.ids % 3 == row.fold)
        train_mask = arrays.train & ~val_mask
        y = arrays.y[row.target]
        target_rows = [other for other in cv_results if other.target == row.target]
        assert row.fold_rows == val_mask.sum()
        assert row.mean_r2 == pytest.approx(
            np.mean([r.r2 for r in target_rows if r.model == row.model])
        )
        assert row.is_best == (
            row.mean_r2 == max(other.mean_r2 for other in target_rows)
        )
        if row.model == RIDGE:
            y_pred = solvers.ridge(arrays.x[train_mask], y[train_mask])(
                arrays.x[val_mask]
            )
            assert (row.mae, row.rmse, row.r2) == pytest.approx(
                solvers.compute_regression_metrics(y[val_mask], y_pred)
            )


def test_train_only_benchmarks_do_not_leak_test_revenue(spark, data_dir, arrays):
    courses_df = load_courses_with_teachers(spark, data_dir)
    is_test = col("course_id").isin(arrays.ids[~arrays.train].tolist())
    revenue = when(is_test, 1e9).otherwise(col("total_revenue"))
    inflated_df = courses_df.withColumn("total_revenue", revenue)
    before, after = (
        DatasetArrays.of(prepare_dataset(courses, "train").matrix)
        for courses in (courses_df, inflated_df)
    )
    assert after.x == pytest.approx(before.x)
    assert (after.train == arrays.train).all()
    assert DatasetArrays.of(prepare_dataset(inflated_df).matrix).x != pytest.approx(
        arrays.x
    )


def test_unseen_category_uses_default_benchmarks(spark, odd_dir, odd):
    courses_df = load_courses_with_teachers(spark, odd_dir)
    unique_category_df = courses_df.withColumn(
        "course_category", expr("string(course_id)")
    )
    dataset = prepare_dataset(unique_category_df, "train")
    assert dataset.default_rows == dataset.test_rows > 0
    mean, scale = dataset.encoder.scaling["category_avg_enrollment"]
    feature_index = dataset.encoder.feature_names.index("category_avg_enrollment")
    assert dataset.side(TEST).first().features[feature_index] == pytest.approx(
        (165 - mean) / scale
    )
    assert (odd.train_rows, odd.test_rows, odd.dropped_rows, odd.default_rows) == (
        4,
        2,
        5,
        0,
    )


@pytest.mark.parametrize(
    ("courses", "held_out"), [(1, 1), (5, 1), (6, 2), (15, 3), (1001, 201)]
)
def test_holdout_size_is_one_fifth_rounded_up(spark, courses, held_out):
    split_df = split.exact_split(spark.range(courses).toDF("course_id"))
    assert split_df.where("split_name = 'test'").count() == held_out


def test_holdout_respects_fraction_and_seed(spark):
    courses = spark.range(2000).toDF("course_id")

    def get_holdout_ids(split_fn, **options):
        return {
            course_id
            for course_id, split_name in collect_rows(split_fn(courses, **options))
            if split_name == TEST
        }

    assert len(get_holdout_ids(split.exact_split, share=Fraction(3, 10))) == 600
    assert 900 < len(get_holdout_ids(split.stable_split, share=Fraction(1, 2))) < 1100
    assert get_holdout_ids(split.stable_split, seed=7) != get_holdout_ids(
        split.stable_split
    )
