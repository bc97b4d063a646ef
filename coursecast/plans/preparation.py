"""Course feature engineering and training matrix preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.models import encoding, evaluation, inputs, scoring
from coursecast.models.dataset import (
    Dataset,
    filter_split,
    prepare_dataset,
    split_complete_cases,
    materialize_inputs,
)
from coursecast.models.matrix_report import describe_matrices
from coursecast.models.split import TEST, TRAIN, stable_split
from coursecast.operators import features, quality
from coursecast.operators.categories import BENCHMARKS, lookup_benchmarks
from coursecast.plans.inputs import load_courses_with_teachers
from coursecast.sources.schemas import COURSES, PROPOSALS
from coursecast.sources.store import publish
from coursecast.sources.tables import load_table, create_local_df

NUMERIC_FEATURES = (
    *BENCHMARKS,
    "course_level_encoded",
    "is_paid",
    "instructor_quality_score",
    "revenue_per_enrollment",
    "past_enrollment_count",
    "expertise_match_score",
)
PREVIEWED_FEATURES = (
    "course_name",
    "course_category",
    "price_band",
    "instructor_quality_score",
    "expertise_match_score",
    "revenue_per_enrollment",
    "category_avg_revenue",
)


def course_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's price band, duration bucket, rating tier and experience bucket."""
    return _load_courses_with_buckets(spark, data_dir).select(
        "course_id", *features.BUCKET_COLUMNS
    )


def feature_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the courses in each price band, duration bucket, rating tier and match score."""
    courses = features.with_expertise_match(_load_courses_with_buckets(spark, data_dir))
    return quality.value_counts(
        courses.select(
            "price_band", "duration_bucket", "rating_tier", "expertise_match_score"
        )
    )


def course_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived numeric features for each course."""
    return _load_courses_with_features(spark, data_dir).select(
        "course_id", *NUMERIC_FEATURES
    )


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key features of the first five courses for manual inspection."""
    courses = _load_courses_with_features(spark, data_dir).select(
        "course_id", *PREVIEWED_FEATURES
    )
    return quality.preview(courses, rows=5)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's model inputs with a completeness flag."""
    return inputs.model_inputs(_load_courses_with_features(spark, data_dir))


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot vocabulary of the six categorical inputs, fitted on all courses."""
    return encoding.feature_vocabulary(_load_courses_with_buckets(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign courses with complete inputs to train or test, holding out exactly 20%."""
    return _load_split_courses(spark, data_dir).select("course_id", "split_name")


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each course to a split that is stable as the data changes, holding out about 20%."""
    return stable_split(load_table(spark, data_dir, COURSES)).select(
        "course_id", "split_name"
    )


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale of each scaled feature on the training split."""
    return encoding.scaler_statistics(
        filter_split(_load_split_courses(spark, data_dir), TRAIN)
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the baseline predictors that a trained model must outperform."""
    return evaluation.baseline_metrics(_load_split_courses(spark, data_dir))


def build_training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train and test matrices; return them with one row per course and feature."""
    dataset = prepare_dataset(load_courses_with_teachers(spark, data_dir))
    written_tables = publish(spark, output_dir, build_matrix_tables(dataset))
    long_df = dataset.encoder.itemize(
        written_tables["train_matrix"].unionByName(written_tables["test_matrix"])
    )
    return long_df.select(
        "course_id", "feature", "split_name", "feature_value", *inputs.TARGETS.values()
    )


def model_matrix_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each encoded feature of the train, test and proposal matrices.

    Also writes the matrix shape and a preview of the first three training rows with all features.
    """
    proposals = load_table(spark, data_dir, PROPOSALS)
    dataset = prepare_dataset(load_courses_with_teachers(spark, data_dir))
    encoder = dataset.encoder
    proposal_inputs = scoring.proposal_inputs(
        lookup_benchmarks(proposals, dataset.benchmarks)
    )
    matrices = {split_name: dataset.side(split_name) for split_name in (TRAIN, TEST)}
    matrices["proposals"] = encoder.encode(proposal_inputs)
    feature_counts = len(inputs.NUMERIC_COLUMNS + inputs.CATEGORICAL_COLUMNS), len(
        encoder.feature_names
    )
    preview_df = (
        matrices[TRAIN].select("course_id", "features").orderBy("course_id").limit(3)
    )
    tables = {
        "model_matrix_report": describe_matrices(matrices, dataset.feature_table()),
        "train_matrix_preview": encoder.itemize(preview_df),
        "matrix_shape": create_local_df(
            spark,
            [(*feature_counts, dataset.train_rows, dataset.test_rows)],
            "input_features int, encoded_features int, train_rows bigint, test_rows bigint",
        ),
    }
    return publish(spark, output_dir, tables)["model_matrix_report"]


def build_matrix_tables(dataset: Dataset) -> dict[str, DataFrame]:
    """Return the train and test matrices, feature names and train/test/dropped row counts."""
    row_counts = create_local_df(
        dataset.matrix.sparkSession,
        [(dataset.train_rows, dataset.test_rows, dataset.dropped_rows)],
        "train_rows bigint, test_rows bigint, dropped_rows bigint",
    )
    return {
        "train_matrix": dataset.side(TRAIN),
        "test_matrix": dataset.side(TEST),
        "matrix_features": dataset.feature_table(),
        "matrix_row_counts": row_counts,
    }


def _load_courses_with_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_courses_with_teachers(spark, data_dir).withColumns(
        features.bucket_columns()
    )


def _load_courses_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.course_features(load_courses_with_teachers(spark, data_dir))


def _load_split_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_complete_cases(
        materialize_inputs(load_courses_with_teachers(spark, data_dir))
    )
