"""Test the partitioning and ordering of training data."""

from coursecast.models import regressors
from coursecast.models.encoding import FeatureEncoder
from coursecast.models.inputs import (
    NUMERIC_COLUMNS,
    REVENUE,
    TARGETS,
    CATEGORICAL_COLUMNS,
)


def test_training_rows_are_encoded_once_and_ordered_deterministically_for_boosting(
    spark, monkeypatch
):
    plans, checkpoint = [], regressors.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return checkpoint(df)

    def collect_with_partition_ids(df):
        return df.selectExpr("spark_partition_id()", "total_revenue").collect()

    monkeypatch.setattr(regressors, "checkpoint", record_plan_and_checkpoint)
    monkeypatch.setattr(regressors, "_fit", lambda spec, examples: examples.rows)
    monkeypatch.setattr(regressors, "BOOSTING_TASK_ROWS", (10_000, 500_000))
    numeric_exprs = (
        f"double(id) AS {name}" for name in (*NUMERIC_COLUMNS, *TARGETS.values())
    )
    input_df = spark.range(17_000).selectExpr("id AS course_id", *numeric_exprs)
    train_df = FeatureEncoder({}, dict.fromkeys(CATEGORICAL_COLUMNS, ())).encode(
        input_df
    )
    specs = regressors.build_model_specs([regressors.BOOSTING], [REVENUE])
    (boosting_input_df,) = regressors.fit_models(train_df, specs).values()

    assert ["Range" in plan for plan in plans] == [True, False]
    expected_df = train_df.repartition(2, "course_id").sortWithinPartitions("course_id")
    assert collect_with_partition_ids(boosting_input_df) == collect_with_partition_ids(
        expected_df
    )
