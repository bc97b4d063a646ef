"""Numeric column expressions shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    sequence,
    when,
)

from coursecast.functions.names import quote_identifier


def round_even(value: Column, digits: int) -> Column:
    """Round like NumPy: scale the double, round half to even, then scale back.

    Spark's `round` and `bround` use the decimal representation instead and round 1.015 to 1.02.
    """
    scale = 10.0**digits
    return rint(value * scale) / scale


def to_cents(column: str) -> Column:
    """Convert an amount to whole cents so that summation order cannot affect rankings."""
    return rint(col(column) * 100)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [`low`, `high`], preserving nulls."""
    return when(isnotnull(value), least(greatest(value, lit(low)), lit(high)))


def is_non_constant(value: Column | str) -> Column:
    """Check whether a group's values differ, avoiding the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(
        " + ".join(f"int({quote_identifier(name)} IS NULL)" for name in columns)
    )


def grid_value(low: Column, high: Column, point_no: Column, num_points: int) -> Column:
    """Return the value at 1-based `point_no` on an evenly spaced grid from `low` to `high`."""
    return low + (point_no - 1) * (high - low) / (num_points - 1)


def explode_range(start: int, stop: int, step: int = 1) -> Column:
    """Generate one row per integer from `start` to `stop` inclusive, in increments of `step`."""
    return explode(sequence(lit(start), lit(stop), lit(step)))
