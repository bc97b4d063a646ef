"""Validation, features, forecasts and launch decisions for proposed courses.

Each proposal is evaluated on its own values and its category's benchmarks. Invalid proposals are
flagged, never dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    row_number,
    when,
)

from coursecast.functions import decisions, features
from coursecast.functions.decisions import DEFAULT_POLICY, LaunchPolicy
from coursecast.operators.features import shared_feature_columns
from coursecast.sources.tables import create_local_df

# Inclusive (min, max) bounds for proposal columns.
ALLOWED_RANGES = {
    "course_price": (0, 1000),
    "course_duration": (1, 100),
    "course_rating": (1, 5),
    "years_of_experience": (1, 30),
    "teacher_rating": (1, 5),
}

FORECAST_COLUMNS = ("forecast_demand", "forecast_revenue")
DECISION_COLUMNS = ("demand_level", "revenue_yield", "recommendation", "risk_level")


def validate_proposals(proposals: DataFrame) -> DataFrame:
    """Add `is_valid` and `failed_checks`, which lists the columns with null or invalid values."""
    checks = {
        "course_level": col("course_level").isin(*features.LEVELS),
        **{name: col(name).between(*bounds) for name, bounds in ALLOWED_RANGES.items()},
    }
    failures = (when(passed, None).otherwise(name) for name, passed in checks.items())
    validated = proposals.withColumn("failed_checks", concat_ws(",", *failures))
    return validated.withColumn("is_valid", col("failed_checks") == "")


def with_proposal_features(proposals: DataFrame) -> DataFrame:
    """Add the catalog course features to proposals.

    Proposals have no course type, so a positive price marks them as paid. The expertise match
    is taken directly from `domain_match`.
    """
    is_paid = col("course_price") > 0
    return proposals.withColumns(
        {
            **shared_feature_columns(),
            "course_type": when(is_paid, features.PAID).otherwise(features.FREE),
            "is_paid": features.flag(is_paid),
            "expertise_match_score": features.flag(col("domain_match")),
        }
    )


def group_equivalent_prices(
    spark: SparkSession, prices: Iterable[float]
) -> list[list[float]]:
    """Group prices for which `with_proposal_features` derives identical features."""
    prices_df = create_local_df(
        spark, ((float(price),) for price in prices), "price double"
    )
    price = col("price")
    grouped = prices_df.coalesce(1).groupBy(features.price_band(price), price > 0)
    return sorted(
        row.prices for row in grouped.agg(array_agg(price).alias("prices")).collect()
    )


def with_heuristic_forecast(
    proposals: DataFrame, policy: LaunchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add `FORECAST_COLUMNS` without a model, using the `category_avg_enrollment` benchmark."""
    demand = decisions.heuristic_demand(
        col("category_avg_enrollment"),
        col("course_rating"),
        col("domain_match"),
        policy,
    )
    revenue = decisions.heuristic_revenue(demand, col("course_price"))
    return proposals.withColumns(
        {"forecast_demand": demand, "forecast_revenue": revenue}
    )


def clip_predictions(
    predictions: DataFrame, policy: LaunchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add `FORECAST_COLUMNS` by clipping the `raw_demand` and `raw_revenue` predictions."""
    demand = decisions.forecast_demand(col("raw_demand"), policy)
    revenue = decisions.forecast_revenue(col("raw_revenue"), col("course_price"))
    return predictions.withColumns(
        {"forecast_demand": demand, "forecast_revenue": revenue}
    )


def with_launch_decisions(
    forecasts: DataFrame, policy: LaunchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add `DECISION_COLUMNS`, derived from `FORECAST_COLUMNS`."""
    demand_grade = decisions.demand_grade(col("forecast_demand"), policy)
    yield_grade = decisions.yield_grade(col("forecast_revenue"), policy)
    launch_grade = decisions.launch_grade(demand_grade, yield_grade)
    return forecasts.withColumns(
        {
            "demand_level": decisions.grade_label(
                demand_grade, decisions.DEMAND_LEVELS
            ),
            "revenue_yield": decisions.grade_label(
                yield_grade, decisions.REVENUE_YIELDS
            ),
            "recommendation": decisions.grade_label(
                launch_grade, decisions.RECOMMENDATIONS
            ),
            "risk_level": decisions.grade_label(launch_grade, decisions.RISK_LEVELS),
        }
    )


def with_pricing_advice(
    proposals: DataFrame, policy: LaunchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add `pricing_position` and `advice`, using the `category_avg_price` benchmark."""
    avg_price = col("category_avg_price")
    position = decisions.pricing_position(col("course_price"), avg_price, policy)
    advice = decisions.advice_text(position, avg_price)
    return proposals.withColumns({"pricing_position": position, "advice": advice})


def launch_portfolio(launch_decisions: DataFrame) -> DataFrame:
    """Summarize the launch plan by aggregating valid proposals by category and recommendation."""
    position = col("pricing_position")
    return (
        launch_decisions.filter("is_valid")
        .groupBy("course_category", "recommendation")
        .agg(
            count("*").alias("proposal_count"),
            F.sum("forecast_demand").alias("total_demand"),
            F.sum("forecast_revenue").alias("total_revenue"),
            count_if(position == "above").alias("priced_above"),
            count_if(position == "below").alias("priced_below"),
        )
    )


def launch_shortlist(launch_decisions: DataFrame, per_category: int = 10) -> DataFrame:
    """Return each category's top valid, acceptable-risk proposals by forecast revenue.

    Spark applies the rank limit to each input partition before the shuffle, so no single task
    has to process all rows of a large category.
    """
    is_acceptable_risk = col("risk_level") != decisions.RISK_LEVELS[decisions.LOW]
    rank_window = Window.partitionBy("course_category").orderBy(
        desc("forecast_revenue"), desc("forecast_demand"), "proposal_id"
    )
    return (
        launch_decisions.filter("is_valid AND course_category IS NOT NULL")
        .filter(is_acceptable_risk)
        .withColumn("shortlist_rank", row_number().over(rank_window))
        .filter(col("shortlist_rank") <= per_category)
        .select(
            "course_category",
            "shortlist_rank",
            "proposal_id",
            *FORECAST_COLUMNS,
            "recommendation",
        )
    )
