"""DuckDB SQL equivalents of the launch planning queries that do not require a fitted model."""

from coursecast.plans.inputs_sql import COURSE_TABLES, SHARED_FEATURES
from coursecast.plans.preparation_sql import (
    DOUBLE_CASTS,
    CATEGORICAL_COLUMNS,
    TRAINING_MATRIX_SQL,
    TRAINING_TABLES,
    encoded_cells_sql,
)

# Requires a `benchmarks` relation in scope.
PROPOSAL_TABLES = f"""
benchmarked AS (
    SELECT p.* REPLACE (
            if(isfinite(course_price), course_price, NULL) AS course_price,
            if(isfinite(course_duration), course_duration, NULL) AS course_duration,
            if(isfinite(course_rating), course_rating, NULL) AS course_rating,
            if(isfinite(teacher_rating), teacher_rating, NULL) AS teacher_rating),
        b.course_category IS NOT NULL AS known_category,
        if(known_category, b.category_avg_revenue, 35000) AS category_avg_revenue,
        if(known_category, b.category_avg_enrollment, 165) AS category_avg_enrollment,
        if(known_category, b.category_avg_price, 200) AS category_avg_price
    FROM proposals p LEFT JOIN benchmarks b ON b.course_category = p.course_category
),
assessed AS (
    SELECT *, {SHARED_FEATURES},
        if(course_price > 0, 'Paid', 'Free') AS course_type,
        if(course_price > 0, 1, 0) AS is_paid,
        if(domain_match, 1, 0) AS expertise_match_score,
        0 AS age,
        concat_ws(',',
            if(course_level IN ('Beginner', 'Intermediate', 'Advanced'), NULL, 'course_level'),
            if(course_price BETWEEN 0 AND 1000, NULL, 'course_price'),
            if(course_duration BETWEEN 1 AND 100, NULL, 'course_duration'),
            if(course_rating BETWEEN 1 AND 5, NULL, 'course_rating'),
            if(years_of_experience BETWEEN 1 AND 30, NULL, 'years_of_experience'),
            if(teacher_rating BETWEEN 1 AND 5, NULL, 'teacher_rating')) AS failed_checks,
        CASE WHEN course_price > 1.3::DOUBLE * category_avg_price THEN 'above'
            WHEN course_price > 0 AND course_price < 0.7::DOUBLE * category_avg_price THEN 'below'
            ELSE 'aligned' END AS pricing_position,
        if(course_rating IS NULL, NULL, floor(least(greatest(
            category_avg_enrollment + (course_rating - 3) * 1.5 + 2 * expertise_match_score,
            100), 220)))::INT AS forecast_demand,
        if(course_price > 0, course_price * forecast_demand, 0) AS forecast_revenue
    FROM benchmarked
)"""

VALIDATE_PROPOSALS_SQL = f"""
WITH {COURSE_TABLES}, {PROPOSAL_TABLES}
SELECT proposal_id, failed_checks = '' AS is_valid, failed_checks FROM assessed
"""

PROPOSAL_FEATURES_SQL = f"""
WITH {COURSE_TABLES}, {PROPOSAL_TABLES}
SELECT proposal_id, known_category, category_avg_revenue, category_avg_enrollment,
    category_avg_price, price_band, duration_bucket, rating_tier, experience_bucket, course_type,
    course_level_encoded, is_paid, expertise_match_score, instructor_quality_score
FROM assessed
"""

PROPOSAL_MODEL_MATRIX_SQL = f"""
WITH {TRAINING_TABLES}, {PROPOSAL_TABLES},
proposal_inputs AS (SELECT proposal_id, {DOUBLE_CASTS}, {CATEGORICAL_COLUMNS} FROM assessed)
{encoded_cells_sql("proposal_inputs", "proposal_id")}
"""

PRICING_ADVICE_SQL = f"""
WITH {COURSE_TABLES}, {PROPOSAL_TABLES}
SELECT proposal_id, category_avg_price, pricing_position,
    CASE pricing_position
        WHEN 'above' THEN 'Above category average (' || shown
            || '). Consider bundling premium 1-on-1 mentorship.'
        WHEN 'below' THEN 'Below category average (' || shown
            || '). You have margin to increase price to ' || shown || '.'
        ELSE 'Optimal pricing aligned with category benchmark (' || shown || ').' END AS advice
FROM (SELECT *, printf('₹%.2f', category_avg_price) AS shown FROM assessed)
"""

HEURISTIC_FORECAST_SQL = f"""
WITH {COURSE_TABLES}, {PROPOSAL_TABLES}
SELECT proposal_id, category_avg_enrollment, forecast_demand, forecast_revenue FROM assessed
"""

HEURISTIC_LAUNCH_PORTFOLIO_SQL = f"""
WITH {COURSE_TABLES}, {PROPOSAL_TABLES}
SELECT course_category,
    CASE WHEN forecast_demand >= 175 AND forecast_revenue >= 60000 THEN 'Highly Recommended Launch'
        WHEN forecast_demand < 150 OR forecast_revenue < 20000 THEN 'Re-evaluate Strategy'
        ELSE 'Proceed with Caution' END AS recommendation,
    count(*) AS proposal_count,
    sum(forecast_demand)::BIGINT AS total_demand,
    sum(forecast_revenue) AS total_revenue,
    count(*) FILTER (pricing_position = 'above') AS priced_above,
    count(*) FILTER (pricing_position = 'below') AS priced_below
FROM assessed WHERE failed_checks = '' GROUP BY ALL
"""

MODEL_MATRIX_REPORT_SQL = f"""
WITH cells AS (
    SELECT split_name AS matrix_name, feature, feature_value AS x FROM ({TRAINING_MATRIX_SQL})
    UNION ALL SELECT 'proposals', feature, feature_value FROM ({PROPOSAL_MODEL_MATRIX_SQL})
), ranges AS (
    SELECT feature, min(x) AS low, max(x) AS high
    FROM cells WHERE matrix_name = 'train' GROUP BY ALL
), spreads AS (
    SELECT matrix_name, feature, count(*) AS row_count, count(*) - count(x) AS missing_count,
        avg(x) AS mean_value, stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value,
        count(*) FILTER (x < low - 1e-9 OR x > high + 1e-9) AS outside_count
    FROM cells JOIN ranges USING (feature) GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(mean_value) < 1e-9, 0, mean_value) AS mean_value,
    if(abs(std_value) < 1e-9, 0, std_value) AS std_value,
    if(abs(min_value) < 1e-9, 0, min_value) AS min_value,
    if(abs(max_value) < 1e-9, 0, max_value) AS max_value
) FROM spreads
"""
