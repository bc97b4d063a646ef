"""Least-squares trend lines with 95% confidence bands.

A fit requires at least three rows with non-null x and y, and at least two distinct x values.
Otherwise the result is empty.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lit,
    percentile,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from coursecast.functions.numeric import grid_value, explode_range, is_non_constant
from coursecast.operators.sizing import repartition_evenly, stage

Z_95 = 1.96
BAND_PERCENTILES = {"band_low": 0.025, "band_high": 0.975}

# The Poisson(1) CDF at 0, 1, 2, ..., to double precision.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))


def trend_line(table: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """Regress `y` on `x` and return evenly spaced fitted values with a confidence band.

    The band assumes normally distributed errors.
    """
    line = _evaluate_trend_line(_select_observations(table, x, y), points)
    count = col("observations")
    centered_x = col("x") - col("mean_x")
    error_variance = col("residual_squares") / (count - 2)
    leverage = 1 / count + F.pow(centered_x, 2) / col("squares_x")
    half_width = sqrt(error_variance * leverage) * Z_95
    fitted = col("fitted")
    return line.select(
        "point_no",
        "x",
        fitted,
        (fitted - half_width).alias("band_low"),
        (fitted + half_width).alias("band_high"),
        "slope",
        "intercept",
        "observations",
    )


def bootstrap_trend(
    table: DataFrame,
    key: str,
    x: str,
    y: str,
    points: int = 100,
    resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Fit the same line as `trend_line`, with a nonparametric percentile bootstrap band.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight per resample, derived from a
    hash of its `key`. All resamples are fitted in a single pass that shuffles only their sums,
    and the weights are deterministic regardless of partitioning or task retries.
    """
    observations = stage(_select_observations(table, x, y, key))
    line = _evaluate_trend_line(observations, points)
    x_stats = observations.agg(struct(*_x_range_aggregates())).scalar()
    centered = repartition_evenly(observations, key).withColumn(
        "x", col("x") - x_stats["mean_x"]
    )
    bootstrap_fits = _fit_bootstrap_lines(centered, key, resamples, seed).withColumn(
        "span", x_stats
    )
    grid_x = grid_value(col("span.low"), col("span.high"), col("point_no"), points)
    fitted = col("intercept") + col("slope") * (grid_x - col("span.mean_x"))
    band = (
        bootstrap_fits.withColumn("point_no", explode_range(1, points))
        .groupBy("point_no")
        .agg(
            *(
                percentile(fitted, probability).alias(name)
                for name, probability in BAND_PERCENTILES.items()
            )
        )
    )
    return line.select("point_no", "x", "fitted").join(band, "point_no", "left")


def _select_observations(
    table: DataFrame, x: str, y: str, *extra_columns: str
) -> DataFrame:
    pairs = table.selectExpr(
        *extra_columns, f"double(`{x}`) AS x", f"double(`{y}`) AS y"
    )
    return pairs.filter("x IS NOT NULL AND y IS NOT NULL")


def _x_range_aggregates() -> list[Column]:
    return [F.min("x").alias("low"), F.max("x").alias("high"), avg("x").alias("mean_x")]


def _evaluate_trend_line(observations: DataFrame, points: int) -> DataFrame:
    """Return one row per grid point with its `x`, `fitted` value and the regression statistics."""
    sxy = regr_sxy("y", "x")
    sxx = regr_sxx("y", "x")
    slope = try_divide(sxy, sxx)
    fit = observations.agg(
        *_x_range_aggregates(),
        F.count("*").alias("observations"),
        sxx.alias("squares_x"),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        greatest(regr_syy("y", "x") - slope * sxy, lit(0.0)).alias("residual_squares"),
    )
    return (
        fit.filter("observations >= 3 AND low < high")
        .withColumn("point_no", explode_range(1, points))
        .withColumn("x", grid_value(col("low"), col("high"), col("point_no"), points))
        .withColumn("fitted", expr("intercept + slope * x"))
    )


def _fit_bootstrap_lines(
    observations: DataFrame, key: str, resamples: int, seed: int
) -> DataFrame:
    """Fit a slope and intercept per resample, dropping resamples where x is constant."""
    weighted = (
        observations.withColumn("resample", explode_range(1, resamples))
        .withColumn("draw", xxhash64(lit(seed), key, "resample") / 2.0**64 + 0.5)
        .filter(col("draw") >= POISSON_CDF[0])
        .withColumn("weight", _positive_poisson(col("draw")))
    )
    x = col("x")
    y = col("y")
    weight = col("weight")

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = try_divide(mean(x * y) - mean(x) * mean(y), mean(x * x) - mean(x) * mean(x))
    fits = weighted.groupBy("resample").agg(
        slope.alias("slope"),
        (mean(y) - slope * mean(x)).alias("intercept"),
        is_non_constant(x).alias("has_slope"),
    )
    return fits.filter("has_slope")


def _positive_poisson(draw: Column) -> Column:
    """Map a uniform draw to a Poisson(1) count by inverse CDF, assuming the count is at least 1."""
    count = when(draw < POISSON_CDF[1], 1)
    for value in range(2, len(POISSON_CDF)):
        count = count.when(draw < POISSON_CDF[value], value)
    return count.otherwise(len(POISSON_CDF))
