"""Reports and benchmarks per course category.

Categories are matched by exact string equality, and null categories are excluded from aggregates.
Averages over courses are unweighted and include free and unsold courses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, isnull, lit, try_divide, when

from coursecast.functions.features import price_band
from coursecast.functions.numeric import to_cents
from coursecast.operators.joins import lookup_join
from coursecast.operators.ordering import with_rank
from coursecast.operators.sales import sales_measures
from coursecast.operators.sizing import stage_if_derived

# Fallback benchmarks for categories that are not in the catalog.
DEFAULT_BENCHMARKS = {
    "category_avg_revenue": 35000.0,
    "category_avg_enrollment": 165.0,
    "category_avg_price": 200.0,
}

# The course column that each benchmark averages.
BENCHMARK_SOURCES = {
    "category_avg_revenue": "total_revenue",
    "category_avg_enrollment": "enrollment_count",
    "category_avg_price": "course_price",
}
BENCHMARKS = tuple(BENCHMARK_SOURCES)


def category_summary(enriched_courses: DataFrame) -> DataFrame:
    """Summarize size, sales, price, rating and teacher experience per category, ranked by revenue."""
    summary = _group_by_category(enriched_courses).agg(
        count("*").alias("total_courses"),
        F.sum("enrollment_count").alias("total_enrollments"),
        F.sum("total_revenue").alias("total_category_revenue"),
        avg("course_price").alias("avg_course_price"),
        avg("course_rating").alias("avg_course_rating"),
        avg("years_of_experience").alias("avg_teacher_experience"),
    )
    sort_keys = [to_cents("total_category_revenue").desc(), "course_category"]
    return with_rank(summary, "revenue_rank", sort_keys)


def category_ranking(course_sales: DataFrame) -> DataFrame:
    """Rank categories by revenue and by enrollments."""
    totals = _group_by_category(course_sales).agg(
        F.sum("total_revenue").alias("revenue"),
        F.sum("enrollment_count").alias("enrollments"),
    )
    ranked_df = with_rank(
        totals, "revenue_rank", [to_cents("revenue").desc(), "course_category"]
    )
    return with_rank(
        ranked_df, "enrollment_rank", [desc("enrollments"), "course_category"]
    )


def category_benchmarks(
    course_sales: DataFrame, names: tuple[str, ...] = BENCHMARKS
) -> DataFrame:
    """Compute average course revenue, enrollment and price per category, or the subset in `names`."""
    return _group_by_category(course_sales).agg(
        *(avg(BENCHMARK_SOURCES[name]).alias(name) for name in names)
    )


def with_category_benchmarks(
    course_sales: DataFrame, benchmarks: DataFrame | None = None
) -> DataFrame:
    """Join category benchmarks to each course, computing them from `course_sales` by default."""
    if benchmarks is None:
        course_sales = stage_if_derived(course_sales)
        benchmarks = category_benchmarks(course_sales)
    return lookup_join(
        course_sales,
        stage_if_derived(benchmarks),
        "course_category",
        key_source=course_sales,
    )


def lookup_benchmarks(df: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Join category benchmarks; unmatched rows get the defaults and `known_category` set to false."""
    lookup_df = stage_if_derived(benchmarks).withColumn("known_category", lit(True))
    is_unmatched = isnull("known_category")
    filled_cols = {
        name: when(is_unmatched, default).otherwise(col(name))
        for name, default in DEFAULT_BENCHMARKS.items()
        if name in benchmarks.columns
    }
    joined_df = lookup_join(df, lookup_df, "course_category", key_source=df)
    return joined_df.withColumns({**filled_cols, "known_category": ~is_unmatched})


def price_band_yield(course_sales: DataFrame) -> DataFrame:
    """Aggregate sales by category and price band, indexing enrollment to the category mean."""
    price = col("course_price")
    banded_df = course_sales.withColumn(
        "price_band", when(price.isNotNull(), price_band(price))
    )
    band_stats = _group_by_category(banded_df, "price_band").agg(
        count("*").alias("course_count"),
        avg(price).alias("avg_price"),
        avg("enrollment_count").alias("avg_enrollment"),
        avg("total_revenue").alias("avg_revenue"),
        F.sum("enrollment_count").alias("enrollments"),
    )
    # Each window partition has at most five rows: one per band, plus one for null prices,
    # which contributes only to the category mean.
    window = Window.partitionBy("course_category")
    category_mean = F.sum("enrollments").over(window) / F.sum("course_count").over(
        window
    )
    return (
        band_stats.withColumn(
            "enrollment_index", try_divide("avg_enrollment", category_mean)
        )
        .filter("price_band IS NOT NULL")
        .drop("enrollments")
    )


def audience_by_category(
    courses: DataFrame, transactions: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate sales, distinct buyers and mean buyer age by category and buyer gender.

    Transactions are pre-aggregated to one row per category and buyer before joining users, so
    neither high-volume buyers nor null `user_id` values can skew that join.
    """
    categories = courses.filter("course_category IS NOT NULL").select(
        "course_id", "course_category"
    )
    purchases = (
        lookup_join(
            transactions, categories, "course_id", "inner", key_source=transactions
        )
        .groupBy("course_category", "user_id")
        .agg(*sales_measures("enrollments", "revenue"))
    )
    demographics = users.select("user_id", "age", "gender").distinct()
    return (
        purchases.join(demographics, "user_id", "left")
        .groupBy("course_category", "gender")
        .agg(
            F.sum("enrollments").alias("enrollments"),
            F.sum("revenue").alias("revenue"),
            count("user_id").alias("unique_users"),
            avg("age").alias("avg_user_age"),
        )
    )


def _group_by_category(courses: DataFrame, *extra_keys: str) -> GroupedData:
    return courses.filter("course_category IS NOT NULL").groupBy(
        "course_category", *extra_keys
    )
