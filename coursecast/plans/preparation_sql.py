"""DuckDB SQL queries for course features and the training matrix."""

from coursecast.plans.audit_sql import RANKED_FREQUENCIES
from coursecast.plans.inputs_sql import FEATURE_TABLES

SCALED_COLUMNS = """course_price, course_duration, course_rating, years_of_experience, teacher_rating,
    category_avg_revenue, category_avg_enrollment, category_avg_price, instructor_quality_score"""
NUMERIC_COLUMNS = (
    f"{SCALED_COLUMNS}, age, is_paid, expertise_match_score, course_level_encoded"
)
CATEGORICAL_COLUMNS = "course_category, price_band, duration_bucket, rating_tier, experience_bucket, course_type"
DOUBLE_CASTS = ", ".join(
    f"{name}::DOUBLE AS {name}" for name in NUMERIC_COLUMNS.replace(",", " ").split()
)

TRAINING_TABLES = f"""{FEATURE_TABLES},
inputs AS MATERIALIZED (
    SELECT course_id, {DOUBLE_CASTS}, {CATEGORICAL_COLUMNS}, enrollment_count, total_revenue,
        list_count([{NUMERIC_COLUMNS}]) = 13 AS is_complete
    FROM features
),
vocabulary AS (
    SELECT column_name, column_value, column_name || '_' || column_value AS feature,
        column_value = min(column_value) OVER (PARTITION BY column_name) AS is_dropped,
        count(*) AS course_count
    FROM inputs UNPIVOT (column_value FOR column_name IN ({CATEGORICAL_COLUMNS}))
    GROUP BY column_name, column_value
),
split AS (
    SELECT *, if(row_number() OVER (ORDER BY md5('42:' || course_id), course_id)
        <= (count(*) OVER () + 4) // 5, 'test', 'train') AS split_name
    FROM inputs WHERE is_complete
),
scaler AS (
    SELECT feature, count(x) AS train_rows, avg(x) AS train_mean,
        if(min(x) = max(x), 1, stddev_pop(x)) AS train_scale
    FROM (SELECT unnest(regexp_extract_all('{SCALED_COLUMNS}', '[a-z_]+')) AS feature)
    LEFT JOIN (FROM split UNPIVOT (x FOR feature IN ({SCALED_COLUMNS})) WHERE split_name = 'train')
        USING (feature)
    GROUP BY feature
)"""


def encoded_cells_sql(relation: str, key: str) -> str:
    """Build SQL that encodes a relation's model inputs as (`feature`, `feature_value`) rows."""
    active_indicators = ", ".join(
        f"'{name}_' || {name}" for name in CATEGORICAL_COLUMNS.split(", ")
    )
    return f"""
    SELECT {key}, feature,
        if(train_rows IS NULL, x, (x - train_mean) / train_scale) AS feature_value
    FROM (FROM {relation} UNPIVOT INCLUDE NULLS (x FOR feature IN ({NUMERIC_COLUMNS})))
    LEFT JOIN scaler USING (feature)
    UNION ALL
    SELECT {key}, feature, list_contains(own, feature)::DOUBLE FROM (
        SELECT {key}, [{active_indicators}] AS own,
            unnest((SELECT list(feature) FROM vocabulary WHERE NOT is_dropped)) AS feature
        FROM {relation}
    )"""


COURSE_BUCKETS_SQL = f"""
WITH {FEATURE_TABLES}
SELECT course_id, price_band, duration_bucket, rating_tier, experience_bucket FROM features
"""

FEATURE_BUCKET_COUNTS_SQL = f"""
WITH {FEATURE_TABLES},
cells AS (
    SELECT 'price_band' AS column_name, price_band AS column_value FROM features
    UNION ALL SELECT 'duration_bucket', duration_bucket FROM features
    UNION ALL SELECT 'rating_tier', rating_tier FROM features
    UNION ALL SELECT 'expertise_match_score', expertise_match_score::VARCHAR FROM features
)
{RANKED_FREQUENCIES}
"""

COURSE_FEATURES_SQL = f"""
WITH {FEATURE_TABLES}
SELECT course_id, category_avg_revenue, category_avg_enrollment, category_avg_price,
    course_level_encoded, is_paid, instructor_quality_score, revenue_per_enrollment,
    past_enrollment_count, expertise_match_score
FROM features
"""

FEATURE_PREVIEW_SQL = f"""
WITH {FEATURE_TABLES}
SELECT course_id, course_name, course_category, price_band, instructor_quality_score,
    expertise_match_score, revenue_per_enrollment, category_avg_revenue
FROM features ORDER BY course_id LIMIT 5
"""

MODEL_INPUTS_SQL = f"WITH {TRAINING_TABLES} SELECT * FROM inputs"

FEATURE_VOCABULARY_SQL = f"WITH {TRAINING_TABLES} SELECT * FROM vocabulary"

TRAIN_TEST_SPLIT_SQL = f"WITH {TRAINING_TABLES} SELECT course_id, split_name FROM split"

STABLE_HOLDOUT_SPLIT_SQL = """
SELECT course_id, if(md5('42:' || course_id) < '33333333', 'test', 'train') AS split_name
FROM courses
"""

SCALER_STATISTICS_SQL = f"WITH {TRAINING_TABLES} SELECT * FROM scaler"

BASELINE_METRICS_SQL = f"""
WITH {TRAINING_TABLES},
forecasts AS (
    SELECT *, floor(least(greatest(
        category_avg_enrollment + (course_rating - 3) * 1.5 + 2 * expertise_match_score, 100), 220))
        AS demand
    FROM split
),
predicted AS (
    SELECT split_name,
        unnest(['Demand', 'Revenue', 'Demand', 'Revenue']) AS target,
        unnest(['Category Average', 'Category Average', 'Heuristic', 'Heuristic']) AS predictor,
        unnest([enrollment_count, total_revenue, enrollment_count, total_revenue]) AS actual,
        unnest([category_avg_enrollment, category_avg_revenue, demand,
            if(course_price > 0, course_price * demand, 0)]) AS guess
    FROM forecasts
)
SELECT target, predictor, split_name, count(*) AS course_count, avg(abs(actual - guess)) AS mae,
    sqrt(avg(pow(actual - guess, 2))) AS rmse,
    if(min(actual) < max(actual), 1 - avg(pow(actual - guess, 2)) / var_pop(actual), NULL) AS r2
FROM predicted GROUP BY ALL
"""

TRAINING_MATRIX_SQL = f"""
WITH {TRAINING_TABLES}
SELECT course_id, feature, split_name, feature_value, enrollment_count, total_revenue
FROM ({encoded_cells_sql("split", "course_id")}) JOIN split USING (course_id)
"""
