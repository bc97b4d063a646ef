"""Statistics for histograms, density curves, correlation heatmaps and box plots.

Measures are unpivoted to one row per course and measure. Their statistics have one row per
measure, so they are safe to broadcast regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    covar_pop,
    exp,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    rint,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from coursecast.functions.numeric import grid_value, explode_range, is_non_constant
from coursecast.operators.ordering import cumulative_distribution, quartile_aggregates
from coursecast.operators.sizing import stage

TARGET_MEASURES = ("enrollment_count", "total_revenue")
COURSE_MEASURES = (
    "course_price",
    "course_duration",
    "course_rating",
    "years_of_experience",
    "teacher_rating",
    *TARGET_MEASURES,
)

# Beyond this many bandwidths, a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39
MIN_CURVE_HEIGHT = 1e-12

# Tukey fences are this many IQRs beyond Q1 and Q3. The tolerance absorbs floating-point error.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def histograms(
    courses: DataFrame, measures: Sequence[str] = TARGET_MEASURES, bins: int = 15
) -> DataFrame:
    """Count courses per equal-width bin of each measure, including empty bins.

    Only the last bin includes its upper edge. A constant measure is given a range of 1.
    """
    value_counts = _stage_distinct_values(courses, measures)
    padding = when(is_non_constant("value"), 0.0).otherwise(0.5)
    ranges = value_counts.groupBy("measure").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = col("low")
    high = col("high")
    bin_no = col("bin_no")
    bin_edges = ranges.withColumn("bin_no", explode_range(1, bins)).select(
        "measure",
        bin_no,
        grid_value(low, high, bin_no, bins + 1).alias("bin_low"),
        grid_value(low, high, bin_no + 1, bins + 1).alias("bin_high"),
    )
    bin_counts = (
        value_counts.join(broadcast(bin_edges), "measure")
        .filter(f"value >= bin_low AND (value < bin_high OR bin_no = {bins})")
        .groupBy("measure", "bin_no")
        .agg(F.sum("copies").alias("course_count"))
    )
    return bin_edges.join(bin_counts, ["measure", "bin_no"], "left").fillna(
        {"course_count": 0}
    )


def density_curves(
    courses: DataFrame,
    measures: Sequence[str] = TARGET_MEASURES,
    points: int = 200,
    bins: int = 15,
) -> DataFrame:
    """Estimate each measure's Gaussian kernel density, scaled to a histogram of `bins` bins.

    The bandwidth follows Scott's rule. Each distinct value is evaluated only at the grid points
    within its kernel cutoff, which covers fewer points as the catalog grows.
    """
    value_counts = _stage_distinct_values(courses, measures)
    value = col("value")
    frequency = col("copies")
    count = F.sum("copies")
    means = value_counts.groupBy("measure").agg(
        (F.sum(value * frequency) / count).alias("mean")
    )
    variance = try_divide(F.sum(frequency * F.pow(value - col("mean"), 2)), count - 1)
    kernel_params = (
        value_counts.join(broadcast(means), "measure")
        .groupBy("measure")
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            (sqrt(variance) * F.pow(count, -0.2)).alias("bandwidth"),
        )
        .filter("low < high")
    )
    low = col("low")
    high = col("high")
    bandwidth = col("bandwidth")
    grid = grid_value(low, high, col("point_no"), points)

    def to_grid_index(position: Column) -> Column:
        fraction = (least(greatest(position, low), high) - low) / (high - low)
        return rint(1 + fraction * (points - 1)).cast("int")

    radius = bandwidth * KERNEL_CUTOFF
    grid_indices = sequence(
        to_grid_index(value - radius), to_grid_index(value + radius)
    )
    kernel_sums = (
        value_counts.join(broadcast(kernel_params), "measure")
        .withColumn("point_no", explode(grid_indices))
        .groupBy("measure", "point_no")
        .agg(
            F.sum(frequency * exp(-0.5 * F.pow((grid - value) / bandwidth, 2))).alias(
                "mass"
            )
        )
    )
    height = col("mass") / (bandwidth * math.sqrt(math.tau)) * (high - low) / bins
    return (
        kernel_params.withColumn("point_no", explode_range(1, points))
        .join(kernel_sums, ["measure", "point_no"], "left")
        .select(
            "measure",
            "point_no",
            grid.alias("grid_value"),
            when(height >= MIN_CURVE_HEIGHT, height).otherwise(0.0).alias("height"),
        )
    )


def correlation_matrix(
    courses: DataFrame, measures: Sequence[str] = COURSE_MEASURES
) -> DataFrame:
    """Compute pairwise Pearson correlations over courses where both measures are non-null.

    The correlation is null if either measure is constant. The upper triangle is computed in one
    pass and then mirrored.
    """
    upper_triangle_sql = ", ".join(
        f"struct('{a}' AS name_x, '{b}' AS name_y, double(`{a}`) AS x, double(`{b}`) AS y)"
        for i, a in enumerate(measures)
        for b in measures[i:]
    )
    both_non_null = isnotnull("x") & isnotnull("y")
    x = when(both_non_null, col("x"))
    y = when(both_non_null, col("y"))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    correlations = (
        courses.selectExpr(f"inline(array({upper_triangle_sql}))")
        .groupBy("name_x", "name_y")
        .agg(
            F.count(x).alias("pair_count"),
            when(is_non_constant(x) & is_non_constant(y), pearson).alias("correlation"),
        )
    )
    full_matrix_sql = ", ".join(
        f"struct('{a}' AS measure_a, '{b}' AS measure_b,"
        f" '{measures[min(i, j)]}' AS name_x, '{measures[max(i, j)]}' AS name_y)"
        for i, a in enumerate(measures)
        for j, b in enumerate(measures)
    )
    return (
        courses.sparkSession.tvf.inline(expr(f"array({full_matrix_sql})"))
        .join(correlations, ["name_x", "name_y"], "left")
        .drop("name_x", "name_y")
        .fillna({"pair_count": 0})
    )


def z_scores(
    courses: DataFrame, measures: Sequence[str] = COURSE_MEASURES
) -> DataFrame:
    """Compute a z-score per course and measure, using the population standard deviation.

    The score is null for a missing value and for a constant measure.
    """
    values = _unpivot_measures(stage(courses.select("course_id", *measures)), measures)
    stats = values.groupBy("measure").agg(
        avg("value").alias("mean"),
        when(is_non_constant("value"), stddev_pop("value")).alias("deviation"),
    )
    return values.join(broadcast(stats), "measure").selectExpr(
        "course_id",
        "measure",
        "value AS raw_value",
        "try_divide(value - mean, deviation) AS z_score",
    )


def with_outlier_flags(scores: DataFrame) -> DataFrame:
    """Add per-measure quartiles and an outlier flag to `z_scores` output, dropping null scores.

    `direction` is "low" below the lower Tukey fence, "high" above the upper one, otherwise null.
    """
    values = scores.selectExpr("measure", "z_score AS value")
    quartiles = (
        cumulative_distribution(values, ["measure"])
        .groupBy("measure")
        .agg(*quartile_aggregates())
    )
    score = col("z_score")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = (q3 - q1) * IQR_MULTIPLIER + FENCE_TOLERANCE
    direction = when(score < q1 - fence_offset, "low").when(
        score > q3 + fence_offset, "high"
    )
    scores_with_quartiles = scores.filter(score.isNotNull()).join(
        broadcast(quartiles), "measure"
    )
    return scores_with_quartiles.withColumn("direction", direction)


def summarize_box_plots(flagged_scores: DataFrame) -> DataFrame:
    """Return quartiles, whiskers and outlier counts per measure from `with_outlier_flags`."""
    inlier_score = when(isnull("direction"), col("z_score"))
    return flagged_scores.groupBy("measure").agg(
        F.count("*").alias("value_count"),
        *(first(name).alias(name) for name in ("q1", "median", "q3")),
        F.min(inlier_score).alias("whisker_low"),
        F.max(inlier_score).alias("whisker_high"),
        F.count("direction").alias("outlier_count"),
    )


def filter_outliers(flagged_scores: DataFrame) -> DataFrame:
    """Return the course and measure pairs marked as outliers by `with_outlier_flags`."""
    outliers = flagged_scores.filter("direction IS NOT NULL")
    return outliers.select("course_id", "measure", "raw_value", "z_score", "direction")


def _unpivot_measures(courses: DataFrame, measures: Sequence[str]) -> DataFrame:
    doubles = courses.selectExpr(
        "course_id", *(f"double(`{m}`) AS `{m}`" for m in measures)
    )
    return doubles.unpivot("course_id", list(measures), "measure", "value")


def _stage_distinct_values(courses: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count each distinct non-null value per measure and stage the result.

    Staging ensures that ranges are computed from the same floating-point sums that get binned.
    """
    values = _unpivot_measures(courses, measures).filter("value IS NOT NULL")
    return stage(values.groupBy("measure", "value").agg(F.count("*").alias("copies")))
