"""Feature tables for catalog courses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from coursecast.functions import features
from coursecast.operators.categories import with_category_benchmarks

BUCKET_COLUMNS = ("price_band", "duration_bucket", "rating_tier", "experience_bucket")


def bucket_columns() -> dict[str, Column]:
    """Return the four bucket expressions for a course or proposal, keyed by column name."""
    return {
        "price_band": features.price_band(col("course_price")),
        "duration_bucket": features.duration_bucket(col("course_duration")),
        "rating_tier": features.rating_tier(col("course_rating")),
        "experience_bucket": features.experience_bucket(col("years_of_experience")),
    }


def shared_feature_columns() -> dict[str, Column]:
    """Return the feature expressions shared by courses and proposals."""
    return {
        **bucket_columns(),
        "course_level_encoded": features.level_code(col("course_level")),
        "instructor_quality_score": features.instructor_quality(
            col("teacher_rating"), col("years_of_experience")
        ),
    }


def with_expertise_match(courses_with_teachers: DataFrame) -> DataFrame:
    """Add `expertise_match_score`: whether the teacher's expertise matches the course category."""
    match_score = features.expertise_match(col("expertise"), col("course_category"))
    return courses_with_teachers.withColumn("expertise_match_score", match_score)


def course_features(
    courses_with_teachers: DataFrame, benchmarks: DataFrame | None = None
) -> DataFrame:
    """Add category benchmarks and all derived features to each course."""
    enrollments = col("enrollment_count")
    return with_expertise_match(
        with_category_benchmarks(courses_with_teachers, benchmarks)
    ).withColumns(
        {
            **shared_feature_columns(),
            "is_paid": features.is_paid(col("course_type")),
            "revenue_per_enrollment": features.revenue_per_enrollment(
                col("total_revenue"), enrollments
            ),
            "past_enrollment_count": enrollments,
        }
    )
