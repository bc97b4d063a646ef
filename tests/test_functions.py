"""Boundary-value tests for the column functions."""

import pytest
from pyspark.sql.functions import col, lit

from coursecast.functions import decisions, features, numeric, text
from coursecast.operators import proposals
from coursecast.sources.tables import create_local_df
from tests.comparison import collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_cases(func, dtypes, cases):
        rows = [args if isinstance(args, tuple) else (args,) for args in cases]
        ddl = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(dtypes.split())
        )
        df = create_local_df(spark, rows, ddl)
        results = df.select(func(*map(col, df.columns)))
        assert dict(zip(cases, (value for (value,) in collect_rows(results)))) == cases

    return assert_cases


def test_price_band_includes_upper_bound(check):
    cases = {
        -1: "Budget",
        0: "Free",
        100: "Budget",
        100.01: "Mid-Tier",
        300: "Mid-Tier",
    }
    check(features.price_band, "double", {**cases, 300.01: "Premium", None: "Premium"})


def test_duration_bucket_excludes_upper_bound(check):
    cases = {14.99: "Short (<15h)", 15: "Medium (15-30h)", 30: "Long (30-45h)"}
    last_bucket = "Extensive (45h+)"
    check(
        features.duration_bucket,
        "double",
        {**cases, 45: last_bucket, None: last_bucket},
    )


def test_rating_tier_excludes_upper_bound(check):
    cases = {2.49: "Below Average", 2.5: "Average", 3.5: "Good", 4.5: "Top Rated"}
    check(features.rating_tier, "double", {**cases, None: "Top Rated"})


def test_experience_bucket_includes_upper_bound(check):
    junior = "Junior (1-4y)"
    mid_level = "Mid-Level (5-8y)"
    senior = "Senior (9y+)"
    cases = {0: junior, 4: junior, 5: mid_level, 8: mid_level, 9: senior, None: senior}
    check(features.experience_bucket, "bigint", cases)


def test_level_code_falls_back_to_default(check):
    known = {"Beginner": 1, "Intermediate": 2, "Advanced": 3}
    check(features.level_code, "string", {**known, "advanced": 1, None: 1})
    check(
        lambda level: features.level_code(level, None),
        "string",
        {**known, "Expert": None},
    )


def test_is_paid_requires_exact_match(check):
    check(features.is_paid, "string", {"Paid": 1, "paid": 0, "Free": 0, None: 0})


def test_instructor_quality_requires_rating_and_valid_experience(check):
    cases = {
        (4.5, 8): 9.89,
        (3.0, 0): 0.0,
        (3.0, -1): None,
        (None, 3): None,
        (3.0, None): None,
    }
    check(features.instructor_quality, "double bigint", cases)


def test_expertise_match_ignores_only_case_and_surrounding_whitespace(check):
    cases = {
        ("\t ÉPÉE\xa0\n", "épée\u3000"): 1,
        ("Epee", "Épée"): 0,
        ("Web  Craft", "Web Craft"): 0,
        (" ", ""): 1,
        (None, None): 0,
    }
    check(features.expertise_match, "string string", cases)


def test_revenue_per_enrollment_adds_epsilon_to_denominator(check):
    check(
        features.revenue_per_enrollment,
        "double bigint",
        {(1000, 1): 999.99, (0, 0): 0.0},
    )


def test_round_even_rounds_scaled_double(check):
    cases = {0.125: 0.12, 1.015: 1.01, 2.675: 2.68, None: None}
    check(lambda value: numeric.round_even(value, 2), "double", cases)


def test_amount_formatting_matches_python(check):
    amounts = [0.0, 0.125, 92.245, -1234.5, 1234567.499, 1e15]
    cases = {amount: f"₹{amount:,.2f}" for amount in amounts}
    check(text.format_amount, "double", {**cases, -1e-13: "₹0.00", None: None})
    check(
        lambda amount: text.format_amount(amount, "$", False),
        "double",
        {1234.5: "$1234.50"},
    )
    check(
        lambda count: text.format_count(count, "students"),
        "bigint",
        {12345: "12,345 students"},
    )


def test_forecast_demand_rounds_half_even_then_clamps(check):
    cases = {12: 100, 149.5: 150, 174.5: 174, 1e300: 220, None: None}
    check(decisions.forecast_demand, "double", cases)


def test_forecast_revenue_requires_price_and_is_non_negative(check):
    cases = {
        (-5, 10): 0.0,
        (7e4, 0): 0.0,
        (7e4, None): 0.0,
        (7e4, 10): 7e4,
        (None, 0): None,
    }
    check(decisions.forecast_revenue, "double double", cases)


def test_heuristic_demand_is_truncated_not_rounded(check):
    cases = {
        (165, 4.2, True): 168,
        (165, 3, None): 165,
        (9, 1, False): 100,
        (9, None, True): None,
    }
    check(decisions.heuristic_demand, "double double boolean", cases)


def test_pricing_position_thresholds_are_exclusive(check):
    cases = {
        260.01: "above",
        260: "aligned",
        140: "aligned",
        139.99: "below",
        0: "aligned",
    }
    check(lambda price: decisions.pricing_position(price, lit(200.0)), "double", cases)


def test_launch_decision_uses_lower_of_demand_and_revenue_grades(spark):
    low_risk = ("Highly Recommended Launch", "Low Risk")
    moderate_risk = ("Proceed with Caution", "Moderate Risk")
    high_risk = ("Re-evaluate Strategy", "High Risk")
    expected = [
        (175, 60000.0, "High Demand", "High Yield", *low_risk),
        (175, 59999.99, "High Demand", "Medium Yield", *moderate_risk),
        (220, 19999.99, "High Demand", "Low Yield", *high_risk),
        (174, 60000.0, "Medium Demand", "High Yield", *moderate_risk),
        (150, 20000.0, "Medium Demand", "Medium Yield", *moderate_risk),
        (150, 0.0, "Medium Demand", "Low Yield", *high_risk),
        (149, 60000.0, "Low Demand", "High Yield", *high_risk),
        (149, 20000.0, "Low Demand", "Medium Yield", *high_risk),
        (100, 0.0, "Low Demand", "Low Yield", *high_risk),
        (None, 60000.0, None, "High Yield", None, None),
    ]
    ddl = "forecast_demand int, forecast_revenue double"
    forecasts = create_local_df(spark, [row[:2] for row in expected], ddl)
    assert collect_rows(proposals.with_launch_decisions(forecasts)) == expected


def test_custom_policy_overrides_thresholds(check):
    policy = decisions.LaunchPolicy(demand_range=(0, 1000), high_demand=500)
    check(
        lambda raw: decisions.forecast_demand(raw, policy),
        "double",
        {12: 12, 5000: 1000},
    )
    cases = {499: decisions.MEDIUM, 500: decisions.HIGH}
    check(lambda demand: decisions.demand_grade(demand, policy), "int", cases)
