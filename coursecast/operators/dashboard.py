"""Catalog dashboard tables, computed for all saved filter selections at once.

A selection has lists of categories, levels and types, and an inclusive price range. A null list
matches everything and an empty list matches nothing; a null entry matches null; a null bound
leaves that side unbounded. Courses with a null price are always excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    grouping_id,
    isnull,
    lit,
    transform,
)

from coursecast.functions.numeric import to_cents, total
from coursecast.functions.text import format_amount, format_count
from coursecast.operators.joins import lookup_join
from coursecast.operators.ordering import with_rank

FACETS = ("course_category", "course_level", "course_type")

# Wildcard join key for selections with no category filter.
ANY_CATEGORY = "any"


class Selection(NamedTuple):
    """An unsaved filter selection. Omitted fields apply no filter."""

    categories: Sequence[str | None] | None = None
    levels: Sequence[str | None] | None = None
    types: Sequence[str | None] | None = None
    price_min: float | None = None
    price_max: float | None = None


def filter_domains(courses: DataFrame) -> DataFrame:
    """Return the distinct values of each facet, including null if present."""
    return courses.unpivot([], list(FACETS), "column_name", "option_value").distinct()


def price_bounds(courses: DataFrame) -> DataFrame:
    """Return the minimum and maximum course price for the price slider."""
    return courses.agg(
        F.min("course_price").alias("price_min"),
        F.max("course_price").alias("price_max"),
    )


def filter_courses(
    courses: DataFrame,
    categories: Sequence[str | None] | None = None,
    levels: Sequence[str | None] | None = None,
    types: Sequence[str | None] | None = None,
    price_min: float | None = None,
    price_max: float | None = None,
) -> DataFrame:
    """Filter courses by a single unsaved selection. Facet filters are pushed down to the scan."""
    filtered = courses.filter(_in_price_range(lit(price_min), lit(price_max)))
    for facet, options in zip(FACETS, (categories, levels, types)):
        if options is not None:
            matches = col(facet).isin(
                [option for option in options if option is not None]
            )
            filtered = filtered.filter(
                matches | isnull(facet) if None in options else matches
            )
    return filtered


def figures_by_category(selected_courses: DataFrame) -> DataFrame:
    """Compute one selection's KPIs per category, plus a grand total row with a null category."""
    category_totals = selected_courses.groupBy("course_category").agg(
        F.sum("total_revenue").alias("revenue"),
        F.sum("enrollment_count").alias("enrollments"),
        F.sum("course_price").alias("prices"),
        count("*").alias("courses"),
    )
    grand_total = category_totals.agg(
        lit(None), *map(total, category_totals.columns[1:])
    )
    totals = category_totals.filter("course_category IS NOT NULL").union(grand_total)
    return totals.selectExpr(
        "course_category",
        "revenue AS total_revenue",
        "enrollments AS total_enrollments",
        "nvl(try_divide(prices, courses), 0) AS avg_price",
        "courses AS course_count",
    )


def apply_selections(courses: DataFrame, selections: DataFrame) -> DataFrame:
    """Return `filter_id` and the course columns for each saved selection and matching course.

    Each course is joined to the selections that include its category and to all selections with
    no category filter. The cost is therefore at least courses times wildcard selections.
    """
    wildcard = lit(ANY_CATEGORY)
    category_keys = array_distinct(transform("course_categories", _category_join_key))
    keyed_selections = selections.withColumn(
        "category_key", explode(coalesce(category_keys, array(wildcard)))
    )
    keyed_courses = courses.filter("course_price IS NOT NULL").withColumn(
        "category_key",
        explode(array(_category_join_key(col("course_category")), wildcard)),
    )
    return (
        lookup_join(
            keyed_courses,
            keyed_selections.drop("course_categories"),
            "category_key",
            "inner",
            unique=False,
        )
        .filter(
            _in_price_range(col("price_min"), col("price_max"))
            & _matches_facet("course_level", "course_levels")
            & _matches_facet("course_type", "course_types")
        )
        .select("filter_id", *courses.columns)
    )


def executive_kpis(selected_courses: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute KPIs and display text for every selection, with zeros if no course matches."""
    kpis = selected_courses.groupBy("filter_id").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("enrollment_count").alias("total_enrollments"),
        avg("course_price").alias("avg_price"),
        count("*").alias("course_count"),
    )
    all_kpis = selections.select("filter_id").join(kpis, "filter_id", "left").fillna(0)
    return all_kpis.withColumns(
        {
            "revenue_text": format_amount(col("total_revenue")),
            "enrollments_text": format_count(col("total_enrollments"), "students"),
            "price_text": format_amount(col("avg_price")),
        }
    )


def category_performance(selected_courses: DataFrame) -> DataFrame:
    """Aggregate revenue and enrollments per selection and category, ranked by revenue."""
    totals = (
        selected_courses.filter("course_category IS NOT NULL")
        .groupBy("filter_id", "course_category")
        .agg(
            F.sum("total_revenue").alias("total_rev"),
            F.sum("enrollment_count").alias("total_enr"),
        )
    )
    order_by = [to_cents("total_rev").desc(), "course_category"]
    return with_rank(totals, "revenue_rank", order_by, within=["filter_id"])


def instructor_performance(selected_courses: DataFrame) -> DataFrame:
    """Return the sales and teacher experience of each selected course."""
    return selected_courses.select(
        "filter_id",
        "course_id",
        "course_name",
        "course_category",
        "teacher_name",
        "years_of_experience",
        "enrollment_count",
        "total_revenue",
    )


def kpi_cube(course_sales: DataFrame) -> DataFrame:
    """Compute KPIs with subtotals for every facet combination, excluding null prices.

    `rolled_up` is a bitmask of the facets a row aggregates over: 4 category, 2 level, 1 type.
    Courses are pre-aggregated so that the cube's 8x expansion applies only to the grouped rows.
    """
    facet_totals = (
        course_sales.filter("course_price IS NOT NULL")
        .groupBy(*FACETS)
        .agg(
            count("*").alias("courses"),
            F.sum("total_revenue").alias("earned"),
            F.sum("enrollment_count").alias("enrolled"),
            F.sum("course_price").alias("prices"),
        )
    )
    aggregates = [
        total("courses").alias("course_count"),
        total("earned").alias("revenue"),
        total("enrolled").alias("enrollments"),
        coalesce(F.sum("prices") / F.sum("courses"), lit(0.0)).alias("avg_price"),
    ]
    grand_total_id = 2 ** len(FACETS) - 1
    subtotals = (
        facet_totals.cube(*FACETS)
        .agg(grouping_id().cast("int").alias("rolled_up"), *aggregates)
        .filter(col("rolled_up") != grand_total_id)
    )
    # A cube over empty input has no grand total, whereas a global aggregate always returns a row.
    grand_total = facet_totals.agg(lit(grand_total_id).alias("rolled_up"), *aggregates)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "rolled_up", *FACETS, "course_count", "revenue", "enrollments", "avg_price"
    )


def _category_join_key(category: Column) -> Column:
    """Build a non-null category join key that cannot collide with `ANY_CATEGORY`."""
    return coalesce(concat(lit("="), category), lit("none"))


def _matches_facet(facet: str, options_col: str) -> Column:
    return isnull(options_col) | exists(
        options_col, lambda option: option.eqNullSafe(col(facet))
    )


def _in_price_range(low: Column, high: Column) -> Column:
    price = col("course_price")
    return (
        price.isNotNull()
        & (low.isNull() | (price >= low))
        & (high.isNull() | (price <= high))
    )
