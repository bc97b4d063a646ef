"""Summary statistics for feature matrices, with counts of values outside the training range.

Only non-zero entries are kept after exploding the vectors. Each feature's zeros are counted
separately and merged into its statistics afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    unwrap_udt,
    var_pop,
    when,
    zeroifnull,
)

from coursecast.models.split import TRAIN
from coursecast.operators.joins import union_all
from coursecast.operators.sizing import stage

# Differences within this tolerance are treated as floating-point error.
RANGE_TOLERANCE = 1e-9


def describe_matrices(
    matrices: Mapping[str, DataFrame], feature_lookup: DataFrame
) -> DataFrame:
    """Compute missing count, mean, population stddev and range per non-empty matrix and feature.

    `feature_lookup` maps each `position` to a feature name. `outside_count` counts values outside
    the feature's range in the `TRAIN` matrix. If that matrix is empty, the result is empty.
    """
    vectors = stage(
        union_all(
            m.select(lit(n).alias("matrix_name"), "features")
            for n, m in matrices.items()
        )
    )
    join_keys = ["matrix_name", "position"]
    entries = _non_zero_cells(vectors)
    stats = stage(
        _compute_feature_stats(vectors, entries, feature_lookup, list(matrices))
    )
    # Small enough to broadcast: one range per model coefficient.
    ranges = stats.filter(col("matrix_name") == TRAIN)
    ranges = broadcast(
        ranges.selectExpr("position", "min_value AS low", "max_value AS high")
    )
    out_of_range_counts = (
        entries.join(ranges, "position")
        .filter(_is_out_of_range(col("value")))
        .groupBy(join_keys)
        .count()
    )
    out_of_range_zeros = when(_is_out_of_range(lit(0)), col("zeros")).otherwise(0)
    stat_cols = ("mean_value", "std_value", "min_value", "max_value")
    report = stats.join(ranges, "position").join(out_of_range_counts, join_keys, "left")
    return report.select(
        "matrix_name",
        "feature",
        "row_count",
        "missing_count",
        *(
            when(F.abs(name) < RANGE_TOLERANCE, 0.0).otherwise(col(name)).alias(name)
            for name in stat_cols
        ),
        (zeroifnull("count") + out_of_range_zeros).alias("outside_count"),
    )


def _non_zero_cells(vectors: DataFrame) -> DataFrame:
    """Explode vectors into non-zero (`position`, `value`) rows, converting NaN to null."""
    unwrapped_df = vectors.select("matrix_name", unwrap_udt("features").alias("vector"))
    entries_sql = "transform(vector.values, (x, i) -> (nvl(vector.indices[i], i), nanvl(x, NULL)))"
    entries = unwrapped_df.selectExpr(
        "matrix_name", f"inline({entries_sql}) AS (position, value)"
    )
    return entries.filter("NOT value <=> 0")


def _compute_feature_stats(
    vectors: DataFrame, entries: DataFrame, feature_lookup: DataFrame, names: list[str]
) -> DataFrame:
    row_counts = vectors.groupBy("matrix_name").agg(count("*").alias("row_count"))
    matrix_features = feature_lookup.withColumn(
        "matrix_name", explode(lit(names))
    ).join(row_counts, "matrix_name")
    non_zero_stats = entries.groupBy("matrix_name", "position").agg(
        count("value").alias("n"),
        count_if(isnull("value")).alias("missing_count"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    return (
        matrix_features.join(non_zero_stats, ["matrix_name", "position"], "left")
        .fillna(0, ["n", "missing_count", "mean", "variance"])
        .selectExpr(
            "matrix_name",
            "position",
            "feature",
            "row_count",
            "missing_count",
            "row_count - missing_count - n AS zeros",
            "try_divide(n, n + zeros) AS share",
            "share * mean AS mean_value",
            "sqrt(share * variance + share * (1 - share) * mean * mean) AS std_value",
            "least(least, if(zeros > 0, 0D, NULL)) AS min_value",
            "greatest(most, if(zeros > 0, 0D, NULL)) AS max_value",
        )
    )


def _is_out_of_range(value: Column) -> Column:
    return (value < col("low") - RANGE_TOLERANCE) | (
        value > col("high") + RANGE_TOLERANCE
    )
