"""Teacher performance metrics. Each course is attributed entirely to its primary teacher."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from coursecast.functions.features import experience_bucket, rating_tier
from coursecast.operators.catalog import with_sales_and_teacher_id
from coursecast.operators.features import with_expertise_match
from coursecast.operators.joins import lookup_join
from coursecast.operators.ordering import cumulative_distribution, quantile
from coursecast.operators.sizing import stage


def teacher_scorecard(
    courses: DataFrame, transactions: DataFrame, teachers: DataFrame
) -> DataFrame:
    """Compute course count, sales, distinct learners and mean course rating per teacher."""
    course_ratings = courses.select("course_id", "course_rating")
    teacher_courses = stage(
        with_sales_and_teacher_id(course_ratings, transactions).filter(
            "teacher_id IS NOT NULL"
        )
    )
    totals = teacher_courses.groupBy("teacher_id").agg(
        count("*").alias("course_count"),
        F.sum("enrollment_count").alias("enrollments"),
        F.sum("total_revenue").alias("revenue"),
        avg("course_rating").alias("avg_course_rating"),
    )
    purchases = transactions.select("course_id", "user_id").filter(
        "user_id IS NOT NULL"
    )
    teacher_lookup = teacher_courses.select("course_id", "teacher_id")
    learner_counts = (
        lookup_join(
            purchases, teacher_lookup, "course_id", "inner", key_source=purchases
        )
        .groupBy("teacher_id")
        .agg(count_distinct("user_id").alias("unique_users"))
    )
    total_columns = ["course_count", "enrollments", "revenue", "unique_users"]
    return (
        teachers.join(totals, "teacher_id", "left")
        .join(learner_counts, "teacher_id", "left")
        .select("teacher_id", "teacher_name", *total_columns, "avg_course_rating")
        .fillna(0, total_columns)
    )


def instructor_impact(courses_with_teachers: DataFrame) -> DataFrame:
    """Summarize per-course demand and revenue by teacher experience and expertise match."""
    group_keys = ["experience_bucket", "expertise_match_score"]
    courses = stage(
        with_expertise_match(
            courses_with_teachers.filter("years_of_experience IS NOT NULL")
        )
        .withColumn("experience_bucket", experience_bucket(col("years_of_experience")))
        .select(*group_keys, "teacher_id", "enrollment_count", "total_revenue")
    )
    means = courses.groupBy(group_keys).agg(
        count("*").alias("course_count"),
        count_distinct("teacher_id").alias("teacher_count"),
        avg("enrollment_count").alias("avg_enrollment"),
        avg("total_revenue").alias("avg_revenue"),
    )
    medians = (
        cumulative_distribution(
            courses.withColumnRenamed("enrollment_count", "value"), group_keys
        )
        .groupBy(group_keys)
        .agg(quantile(0.5).alias("median_enrollment"))
    )
    return means.join(medians, group_keys).select(
        *group_keys,
        "course_count",
        "teacher_count",
        "avg_enrollment",
        "median_enrollment",
        "avg_revenue",
    )


def expertise_rating_tiers(courses_with_teachers: DataFrame) -> DataFrame:
    """Compute the rating tier distribution for courses with and without an expertise match."""
    complete_courses = courses_with_teachers.dropna(
        subset=["course_rating", "course_category", "expertise"]
    )
    tier = rating_tier(col("course_rating")).alias("rating_tier")
    tier_stats = (
        with_expertise_match(complete_courses)
        .groupBy("expertise_match_score", tier)
        .agg(
            count("*").alias("course_count"),
            avg("enrollment_count").alias("avg_enrollment"),
        )
    )
    group_total = F.sum("course_count").over(
        Window.partitionBy("expertise_match_score")
    )
    return tier_stats.select(
        "expertise_match_score",
        "rating_tier",
        "course_count",
        (col("course_count") / group_total).alias("tier_share"),
        "avg_enrollment",
    )
