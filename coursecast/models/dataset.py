"""Build the split, encoded and scaled feature matrix for model training from the course table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coursecast.models.encoding import (
    SCALER_SCHEMA,
    FeatureEncoder,
    feature_vocabulary,
    fetch_indicators,
    fetch_scaling,
    scaler_statistics,
)
from coursecast.models.inputs import TARGETS, model_inputs
from coursecast.models.split import TEST, TRAIN, exact_split
from coursecast.operators.categories import (
    BENCHMARKS,
    category_benchmarks,
    lookup_benchmarks,
)
from coursecast.operators.features import course_features
from coursecast.operators.sizing import stage
from coursecast.session import run_concurrently_ordered
from coursecast.sources.tables import create_local_df


@dataclass(frozen=True)
class Dataset:
    """The course feature matrix and its fitted preprocessing state.

    `matrix` has `course_id`, `split_name`, `features` and both targets. `dropped_rows` counts
    excluded incomplete courses, and `default_rows` those that fell back to default benchmarks.
    """

    matrix: DataFrame
    encoder: FeatureEncoder
    vocabulary: DataFrame
    benchmarks: DataFrame
    train_rows: int
    test_rows: int
    dropped_rows: int
    default_rows: int

    def side(self, split_name: str) -> DataFrame:
        """Return the train or test split of the matrix."""
        return filter_split(self.matrix, split_name)

    def feature_table(self) -> DataFrame:
        """Return each feature's position in `features`, its name, and whether it is scaled."""
        return self.encoder.feature_table(self.matrix.sparkSession)

    def scaler_table(self) -> DataFrame:
        """Return the statistics used to scale the matrix."""
        rows = (
            (name, self.train_rows, *stats)
            for name, stats in self.encoder.scaling.items()
        )
        return create_local_df(self.matrix.sparkSession, rows, SCALER_SCHEMA)

    def with_counts(self, report: DataFrame, *count_names: str) -> DataFrame:
        """Add the named row counts to a report as columns."""
        return report.withColumns(
            {n: lit(getattr(self, n)).cast("bigint") for n in count_names}
        )


def filter_split(courses: DataFrame, split_name: str) -> DataFrame:
    """Return the courses in the given split."""
    return courses.filter(col("split_name") == split_name)


def materialize_inputs(taught_courses: DataFrame) -> DataFrame:
    """Materialize the model inputs of all courses so that later passes do not rescan the log."""
    return stage(model_inputs(course_features(taught_courses)))


def split_complete_cases(inputs: DataFrame) -> DataFrame:
    """Keep the courses with complete inputs and assign each a `split_name`."""
    return exact_split(inputs.filter("is_complete"))


def prepare_dataset(
    taught_courses: DataFrame, benchmarks_from: Literal["all", "train"] = "all"
) -> Dataset:
    """Derive, split, encode and scale the features. The scaler is fitted on train rows only.

    By default the category benchmarks average all courses, which causes slight target leakage from
    each test course's own sales into its features. `benchmarks_from="train"` gives a clean holdout.
    """
    spark = taught_courses.sparkSession
    inputs = materialize_inputs(taught_courses)
    vocabulary = feature_vocabulary(inputs)
    courses, indicators, dropped_rows = run_concurrently_ordered(
        spark,
        lambda: split_complete_cases(inputs),
        lambda: fetch_indicators(vocabulary),
        inputs.filter("NOT is_complete").count,
    )
    if benchmarks_from == "train":
        benchmarks = stage(category_benchmarks(filter_split(courses, TRAIN)))
        courses = lookup_benchmarks(courses.drop(*BENCHMARKS), benchmarks)
    else:
        categorized = inputs.filter("course_category IS NOT NULL")
        benchmarks = categorized.select("course_category", *BENCHMARKS).distinct()
        courses = courses.withColumn("known_category", lit(True))

    counts_df = courses.selectExpr(
        f"count_if(split_name = '{TRAIN}') AS train_rows",
        f"count_if(split_name = '{TEST}') AS test_rows",
        "count_if(NOT known_category) AS default_rows",
    )
    scaling, row_counts = run_concurrently_ordered(
        spark,
        lambda: fetch_scaling(scaler_statistics(filter_split(courses, TRAIN))),
        counts_df.first,
    )
    encoder = FeatureEncoder(scaling, indicators)
    encoded = encoder.encode(courses)
    return Dataset(
        matrix=encoded.select("course_id", "split_name", "features", *TARGETS.values()),
        encoder=encoder,
        vocabulary=vocabulary,
        benchmarks=benchmarks,
        dropped_rows=dropped_rows,
        **row_counts.asDict(),
    )
