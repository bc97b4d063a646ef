"""Approximate statistics from fixed-size sketches, for tables too costly to profile exactly.

Every row is scanned, but only sketches are shuffled. They are merged in two stages so that no
single task receives a sketch from every input partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from coursecast.functions.names import with_positional_names
from coursecast.operators.joins import union_all
from coursecast.operators.ordering import QUARTILES
from coursecast.operators.quality import (
    Tables,
    with_column_metadata,
    unpivot_numeric_columns,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
MERGE_GROUPS = 256


def approx_column_profile(tables: Tables) -> DataFrame:
    """Return each column's exact row and null counts and approximate distinct count."""
    column_offsets = accumulate(
        (len(table.columns) for table in tables.values()), initial=0
    )
    sketches = union_all(map(_build_column_sketches, tables.values(), column_offsets))
    profile = sketches.groupBy("column_no").agg(
        F.sum("cells").alias("row_count"),
        (F.sum("cells") - F.sum("filled")).alias("missing_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )
    return with_column_metadata(profile, tables, *profile.columns[1:]).drop("data_type")


def approx_quartiles(tables: Tables) -> DataFrame:
    """Return approximate quartiles and exact count, min and max per column of all-numeric tables."""
    sketches = (
        unpivot_numeric_columns(tables)
        .filter("value IS NOT NULL")
        .groupBy("column_no", _merge_group())
        .agg(
            count("*").alias("values"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = call_function(
        "kll_merge_agg_double", col("sketch"), lit(QUANTILE_SKETCH_SIZE)
    )
    statistics = sketches.groupBy("column_no").agg(
        F.sum("values").alias("value_count"),
        F.min("low").alias("min_value"),
        *(
            kll_sketch_get_quantile_double(merged_sketch, lit(probability)).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max("high").alias("max_value"),
    )
    return with_column_metadata(statistics, tables, "value_count").drop("data_type")


def approx_unique_users(courses: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimate the distinct buyer count per course, per category and for the whole catalog.

    Sketches are built once at course grain, then unioned to roll up to the coarser grains.
    """
    per_course = (
        transactions.filter("user_id IS NOT NULL")
        .groupBy("course_id")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("user_id"), DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .join(courses.select("course_id", "course_category"), "course_id")
    )
    merge_exprs = [
        F.sum("row_count").alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    rollup_sketches = (
        per_course.selectExpr("*", "course_category AS category", "'all' AS catalog")
        .unpivot(["row_count", "sketch"], ["category", "catalog"], "grain", "member")
        .filter("member IS NOT NULL")
        .groupBy("grain", "member", _merge_group())
        .agg(*merge_exprs)
        .groupBy("grain", "member")
        .agg(*merge_exprs)
    )
    course_sketches = per_course.selectExpr(
        "'course' AS grain", "string(course_id) AS member", "row_count", "sketch"
    )
    estimate = hll_sketch_estimate("sketch").alias("approx_users")
    return course_sketches.unionByName(rollup_sketches).select(
        "grain", "member", "row_count", estimate
    )


def _build_column_sketches(table: DataFrame, first_number: int) -> DataFrame:
    """Build partial counts and HLL sketches per column, numbering columns from `first_number`."""
    # Hash values first: the sketch does not support dates or doubles and ignores empty strings.
    table = with_positional_names(table)
    value_exprs = {
        name: f"string({name})" if "map<" in dtype else name
        for name, dtype in table.dtypes
    }
    hash_exprs = (
        f"if({name} IS NULL, NULL, xxhash64({value_exprs[name]})) AS {name}"
        for name in value_exprs
    )
    column_structs = ", ".join(
        f"""struct({number} AS column_no, count(*) AS cells, count({name}) AS filled,
            hll_sketch_agg({name}, {DISTINCT_SKETCH_BITS}) AS sketch)"""
        for number, name in enumerate(table.columns, first_number)
    )
    grouped = table.selectExpr(*hash_exprs).groupBy(_merge_group())
    return grouped.agg(expr(f"array({column_structs}) AS columns")).select(
        inline("columns")
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("merge_group")
