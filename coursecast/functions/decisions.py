"""Business rules that turn predictions into forecasts, launch decisions and pricing advice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    replace,
    rint,
    when,
)

from coursecast.functions.numeric import clamp
from coursecast.functions.text import format_amount

# Forecast grades and their labels in the four output columns.
LOW, MEDIUM, HIGH = 0, 1, 2
DEMAND_LEVELS = ("Low Demand", "Medium Demand", "High Demand")
REVENUE_YIELDS = ("Low Yield", "Medium Yield", "High Yield")
RECOMMENDATIONS = (
    "Re-evaluate Strategy",
    "Proceed with Caution",
    "Highly Recommended Launch",
)
RISK_LEVELS = ("High Risk", "Moderate Risk", "Low Risk")


@dataclass(frozen=True)
class LaunchPolicy:
    """Thresholds for grading proposals. Each grade's lower bound is inclusive."""

    demand_range: tuple[int, int] = (100, 220)
    medium_demand: int = 150
    high_demand: int = 175
    medium_yield: float = 20_000
    high_yield: float = 60_000
    # Bounds of the aligned price range, as multiples of the category's average price.
    low_price_ratio: float = 0.7
    high_price_ratio: float = 1.3
    # Heuristic forecast: extra enrollments per rating point and for matching teacher expertise.
    neutral_rating: float = 3.0
    rating_boost: float = 1.5
    match_boost: float = 2.0


DEFAULT_POLICY = LaunchPolicy()


def forecast_demand(
    raw_demand: Column, policy: LaunchPolicy = DEFAULT_POLICY
) -> Column:
    """Round predicted demand to an integer and clamp it to the policy's demand range."""
    return clamp(rint(raw_demand), *policy.demand_range).cast("int")


def forecast_revenue(raw_revenue: Column, price: Column) -> Column:
    """Floor predicted revenue at 0, and set it to 0 for courses without a positive price."""
    revenue = when(price > 0, greatest(raw_revenue, lit(0.0))).otherwise(0.0)
    return when(isnotnull(raw_revenue), revenue)


def heuristic_demand(
    average: Column,
    rating: Column,
    matches: Column,
    policy: LaunchPolicy = DEFAULT_POLICY,
) -> Column:
    """Estimate demand as the category `average`, adjusted for rating and expertise match."""
    rating_boost = (rating - policy.neutral_rating) * policy.rating_boost
    match_boost = when(matches, policy.match_boost).otherwise(0.0)
    return floor(
        clamp(average + rating_boost + match_boost, *policy.demand_range)
    ).cast("int")


def heuristic_revenue(demand: Column, price: Column) -> Column:
    """Estimate revenue assuming every forecast enrollment is at full price."""
    return when(price > 0, price * demand).otherwise(0.0)


def demand_grade(demand: Column, policy: LaunchPolicy = DEFAULT_POLICY) -> Column:
    """Grade a demand forecast as `LOW`, `MEDIUM` or `HIGH`, preserving nulls."""
    return _grade(demand, policy.medium_demand, policy.high_demand)


def yield_grade(revenue: Column, policy: LaunchPolicy = DEFAULT_POLICY) -> Column:
    """Grade a revenue forecast as `LOW`, `MEDIUM` or `HIGH`, preserving nulls."""
    return _grade(revenue, policy.medium_yield, policy.high_yield)


def launch_grade(demand: Column, revenue: Column) -> Column:
    """Return the lower of the demand and revenue grades, or null if either is null."""
    return when(isnotnull(demand + revenue), least(demand, revenue))


def grade_label(grade: Column, labels: tuple[str, str, str]) -> Column:
    """Look up the label for a grade."""
    return get(lit(list(labels)), grade)


def pricing_position(
    price: Column, average: Column, policy: LaunchPolicy = DEFAULT_POLICY
) -> Column:
    """Classify a price as `above`, `below` or `aligned` with the average. Zero is `aligned`."""
    return (
        when(price > average * policy.high_price_ratio, "above")
        .when((price > 0) & (price < average * policy.low_price_ratio), "below")
        .otherwise("aligned")
    )


def advice_text(position: Column, average: Column) -> Column:
    """Build the pricing advice message with the average price, or null if the average is null."""
    template = (
        when(
            position == "above",
            "Above category average ({}). Consider bundling premium 1-on-1 mentorship.",
        )
        .when(
            position == "below",
            "Below category average ({}). You have margin to increase price to {}.",
        )
        .otherwise("Optimal pricing aligned with category benchmark ({}).")
    )
    return replace(template, lit("{}"), format_amount(average, grouping=False))


def _grade(value: Column, medium: float, high: float) -> Column:
    return (
        when(value >= high, HIGH)
        .when(value >= medium, MEDIUM)
        .when(value < medium, LOW)
    )
