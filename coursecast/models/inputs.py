"""Feature and target column definitions for the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from coursecast.functions.numeric import count_nulls
from coursecast.operators.categories import BENCHMARKS
from coursecast.operators.features import BUCKET_COLUMNS

DEMAND, REVENUE = "Demand", "Revenue"
TARGETS = {DEMAND: "enrollment_count", REVENUE: "total_revenue"}

# Features are allow-listed because a course's other sales metrics would cause target leakage.
SCALED_NUMERIC_COLUMNS = (
    "course_price",
    "course_duration",
    "course_rating",
    "years_of_experience",
    "teacher_rating",
    *BENCHMARKS,
    "instructor_quality_score",
)
UNSCALED_NUMERIC_COLUMNS = (
    "age",
    "is_paid",
    "expertise_match_score",
    "course_level_encoded",
)
NUMERIC_COLUMNS = SCALED_NUMERIC_COLUMNS + UNSCALED_NUMERIC_COLUMNS
CATEGORICAL_COLUMNS = ("course_category", *BUCKET_COLUMNS, "course_type")


def is_complete() -> Column:
    """Return whether all numeric features are non-null. Categorical features may be null."""
    return count_nulls(NUMERIC_COLUMNS) == 0


def model_inputs(features: DataFrame) -> DataFrame:
    """Select the allowed features (numerics as doubles) and both targets, and add `is_complete`."""
    cast_exprs = (f"double({name}) AS {name}" for name in NUMERIC_COLUMNS)
    inputs = features.selectExpr(
        "course_id", *cast_exprs, *CATEGORICAL_COLUMNS, *TARGETS.values()
    )
    return inputs.withColumn("is_complete", is_complete())
