"""Course-level feature expressions shared by training and scoring.

In the four bucketing functions, a null matches no condition and falls through to the last label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, log1p, when

from coursecast.functions.numeric import round_even
from coursecast.functions.text import fold

# Course levels in ascending order of difficulty, and the two course types.
LEVELS = ("Beginner", "Intermediate", "Advanced")
PAID, FREE = "Paid", "Free"

# Added to the enrollment count to avoid division by zero for courses with no enrollments.
ENROLLMENT_EPSILON = 0.00001


def price_band(price: Column) -> Column:
    """Bucket a price into a band. Upper bounds are inclusive."""
    return (
        when(price == 0, "Free")
        .when(price <= 100, "Budget")
        .when(price <= 300, "Mid-Tier")
        .otherwise("Premium")
    )


def duration_bucket(hours: Column) -> Column:
    """Bucket a course duration. Upper bounds are exclusive."""
    return (
        when(hours < 15, "Short (<15h)")
        .when(hours < 30, "Medium (15-30h)")
        .when(hours < 45, "Long (30-45h)")
        .otherwise("Extensive (45h+)")
    )


def rating_tier(rating: Column) -> Column:
    """Bucket a course rating into a tier. Upper bounds are exclusive."""
    return (
        when(rating < 2.5, "Below Average")
        .when(rating < 3.5, "Average")
        .when(rating < 4.5, "Good")
        .otherwise("Top Rated")
    )


def experience_bucket(years: Column) -> Column:
    """Bucket a teacher's years of experience. Upper bounds are inclusive."""
    return (
        when(years <= 4, "Junior (1-4y)")
        .when(years <= 8, "Mid-Level (5-8y)")
        .otherwise("Senior (9y+)")
    )


def level_code(level: Column, default: int | None = 1) -> Column:
    """Encode a level as its 1-based position in `LEVELS`, or `default` if it is unknown."""
    position = array_position(lit(list(LEVELS)), level)
    return when(position > 0, position).otherwise(default).cast("int")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_paid(course_type: Column) -> Column:
    """Return 1 if the course type is exactly `Paid`, otherwise 0."""
    return flag(course_type == PAID)


def instructor_quality(rating: Column, years: Column) -> Column:
    """Weight a teacher's rating by log-scaled experience, giving diminishing returns."""
    return when(years >= 0, round_even(rating * log1p(years), 2))


def expertise_match(expertise: Column, category: Column) -> Column:
    """Return 1 if the expertise matches the category, ignoring case and surrounding whitespace."""
    return flag(fold(expertise) == fold(category))


def revenue_per_enrollment(revenue: Column, enrollments: Column) -> Column:
    """Compute average revenue per enrollment, rounded to two decimals."""
    return round_even(revenue / (enrollments + ENROLLMENT_EPSILON), 2)
