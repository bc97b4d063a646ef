"""Batch scoring of course proposals and the catalog with a model bundle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit, struct, when

from coursecast.functions import decisions
from coursecast.functions.decisions import DEFAULT_POLICY, LaunchPolicy
from coursecast.functions.numeric import round_even
from coursecast.models.bundle import CATEGORY_BENCHMARKS, Bundle
from coursecast.models.inputs import DEMAND, REVENUE, TARGETS, is_complete
from coursecast.models.regressors import predict
from coursecast.operators import proposals as rules
from coursecast.operators.categories import lookup_benchmarks
from coursecast.operators.features import with_expertise_match
from coursecast.operators.sizing import repartition_evenly

RAW_PREDICTIONS = {DEMAND: "raw_demand", REVENUE: "raw_revenue"}
PRICE_GRID = range(0, 1001, 10)


def score_proposals(
    proposals: DataFrame,
    bundle: Bundle,
    policy: LaunchPolicy = DEFAULT_POLICY,
    benchmarks: DataFrame | None = None,
) -> DataFrame:
    """Return forecasts, a launch decision and pricing advice per proposal, without a shuffle.

    Invalid proposals are flagged but still scored. Proposals missing a numeric feature are retained
    with pricing advice, but have null forecasts and decisions. Category `benchmarks`, if given,
    override those saved in the bundle.
    """
    return assess_proposals(proposals, bundle, policy, benchmarks).select(
        "proposal_id",
        "course_category",
        "is_valid",
        *RAW_PREDICTIONS.values(),
        *rules.FORECAST_COLUMNS,
        *rules.DECISION_COLUMNS,
        "pricing_position",
        "advice",
    )


def assess_proposals(
    proposals: DataFrame,
    bundle: Bundle,
    policy: LaunchPolicy = DEFAULT_POLICY,
    benchmarks: DataFrame | None = None,
) -> DataFrame:
    """Score as in `score_proposals`, keeping the validation, benchmark and feature columns."""
    enriched_df = _with_benchmarks(
        rules.validate_proposals(proposals), bundle, benchmarks
    )
    decisions_df = rules.with_launch_decisions(
        _with_forecasts(enriched_df, bundle, policy), policy
    )
    return rules.with_pricing_advice(decisions_df, policy)


def best_prices(
    proposals: DataFrame,
    bundle: Bundle,
    policy: LaunchPolicy = DEFAULT_POLICY,
    prices: Sequence[float] = PRICE_GRID,
) -> DataFrame:
    """Find each valid proposal's revenue-maximizing price that does not lower its demand level.

    Each proposal is scored at its proposed price and at all `prices`; the lowest price breaks ties.
    A proposal's candidates stay in one partition, where a single aggregation finds the best at or
    above each demand level and selects the one for the proposed price's level.
    """
    valid_df = _with_benchmarks(
        rules.validate_proposals(proposals).filter("is_valid"), bundle
    )
    proposed_price = col("own_price")
    price_groups = rules.group_equivalent_prices(proposals.sparkSession, prices)
    candidates = (
        repartition_evenly(valid_df, "proposal_id")
        .withColumnRenamed("course_price", "own_price")
        .withColumn(
            "prices", explode(array(array(proposed_price), *map(lit, price_groups)))
        )
        .withColumn("course_price", col("prices")[0])
    )
    price = col("course_price")
    grade = decisions.demand_grade(col("forecast_demand"), policy)
    ranking_struct = struct(
        "forecast_revenue", (-price).alias("cheapness"), "forecast_demand", price
    )
    grades = (decisions.LOW, decisions.MEDIUM, decisions.HIGH)
    best_by_min_grade = array(
        [F.max(when(grade >= min_grade, ranking_struct)) for min_grade in grades]
    )
    search_results = (
        _with_forecasts(candidates, bundle, policy, prices="prices")
        .groupBy("proposal_id")
        .agg(
            F.max(when(price == proposed_price, ranking_struct)).alias("own"),
            get(best_by_min_grade, F.max(when(price == proposed_price, grade))).alias(
                "best"
            ),
        )
    )
    return search_results.filter("best IS NOT NULL").selectExpr(
        "proposal_id",
        "own.course_price",
        "own.forecast_demand AS own_demand",
        "own.forecast_revenue AS own_revenue",
        "best.course_price AS best_price",
        "best.forecast_demand AS best_demand",
        "best.forecast_revenue AS best_revenue",
    )


def rescore_catalog(inputs: DataFrame, bundle: Bundle) -> DataFrame:
    """Return predictions and residuals (actual minus predicted) for each complete course."""
    encoded_df = bundle.encoder.encode(inputs.filter("is_complete"))
    models = {
        "predicted_demand": bundle.models[DEMAND],
        "predicted_revenue": bundle.models[REVENUE],
    }
    return predict(encoded_df, models).selectExpr(
        "course_id",
        "enrollment_count",
        "total_revenue",
        *models,
        "enrollment_count - predicted_demand AS demand_gap",
        "total_revenue - predicted_revenue AS revenue_gap",
    )


def backtest_advice(
    enriched_courses: DataFrame, bundle: Bundle, policy: LaunchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Score existing courses as proposals and compare with recommendations based on actual sales."""
    proposals = with_expertise_match(enriched_courses).selectExpr(
        "course_id",
        "course_category",
        "course_level",
        *rules.ALLOWED_RANGES,
        "expertise_match_score = 1 AS domain_match",
        *TARGETS.values(),
    )
    actuals = proposals.withColumns(
        {
            "raw_demand": col("enrollment_count").cast("double"),
            "raw_revenue": round_even(col("total_revenue"), 2),
        }
    )
    labeled_df = rules.with_launch_decisions(
        rules.clip_predictions(actuals, policy), policy
    )
    labeled_df = labeled_df.selectExpr(
        *proposals.columns, "recommendation AS earned_recommendation"
    )
    forecast_df = _with_forecasts(_with_benchmarks(labeled_df, bundle), bundle, policy)
    return rules.with_launch_decisions(forecast_df, policy).selectExpr(
        "course_id",
        *RAW_PREDICTIONS.values(),
        *rules.FORECAST_COLUMNS,
        "recommendation",
        *TARGETS.values(),
        "earned_recommendation",
        "recommendation = earned_recommendation AS is_hit",
    )


def proposal_inputs(enriched_df: DataFrame) -> DataFrame:
    """Build model inputs from proposals with benchmarks; teacher `age` is 0 if the column is absent."""
    features = rules.with_proposal_features(enriched_df)
    return (
        features if "age" in features.columns else features.withColumn("age", lit(0.0))
    )


def _with_benchmarks(
    df: DataFrame, bundle: Bundle, benchmarks: DataFrame | None = None
) -> DataFrame:
    return lookup_benchmarks(
        df, bundle.tables[CATEGORY_BENCHMARKS] if benchmarks is None else benchmarks
    )


def _with_forecasts(
    enriched_df: DataFrame,
    bundle: Bundle,
    policy: LaunchPolicy,
    prices: str | None = None,
) -> DataFrame:
    """Forecast each row at its price, or at each equivalent price in the array column `prices`."""
    inputs = proposal_inputs(enriched_df)
    # MLlib rejects missing numeric values, so impute zeros and null out those rows' predictions.
    if prices is None:
        encoded_df = bundle.encoder.encode(inputs, missing=0.0)
    else:
        encoded_df = bundle.encoder.encode_each(
            inputs, "course_price", prices, missing=0.0
        )
    encoded_df = encoded_df.withColumn("is_complete", is_complete())
    is_complete_row = col("is_complete")
    models = {name: bundle.models[target] for target, name in RAW_PREDICTIONS.items()}
    scored_df = predict(encoded_df, models).withColumns(
        {name: when(is_complete_row, col(name)) for name in models}
    )
    return rules.clip_predictions(scored_df, policy)
