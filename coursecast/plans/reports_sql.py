"""DuckDB SQL queries for the sales reports."""

from coursecast.plans.inputs_sql import CLEAN_TABLES, COURSE_TABLES, FEATURE_TABLES

MASTER_TRANSACTIONS_SQL = f"""
WITH {CLEAN_TABLES}
SELECT x.*, c.* EXCLUDE (course_id),
    t.teacher_name, t.age AS age_trans, t.gender AS gender_trans, t.expertise,
    t.years_of_experience, t.teacher_rating, u.age AS age_user, u.gender AS gender_user, u.email
FROM clean_course_transactions x
LEFT JOIN clean_courses c ON c.course_id = x.course_id
LEFT JOIN clean_teachers t ON t.teacher_id = x.teacher_id
LEFT JOIN users u ON u.user_id = x.user_id
"""

COURSE_METRICS_SQL = f"WITH {COURSE_TABLES} SELECT * FROM metrics"

PRIMARY_TEACHER_SQL = f"""
WITH {COURSE_TABLES}
SELECT course_id, teacher_id, coalesce(teacher_rows, 0) AS teacher_rows
FROM metrics LEFT JOIN main_teachers USING (course_id)
"""

COURSE_SUMMARY_SQL = f"WITH {COURSE_TABLES} SELECT * FROM summary"

TOP_COURSES_SQL = f"""
WITH {COURSE_TABLES}
SELECT row_number() OVER (ORDER BY round(total_revenue, 2) DESC, course_id)::INT AS revenue_rank,
    course_id, course_name, course_category, course_type, course_price, teacher_name,
    enrollment_count, total_revenue
FROM summary QUALIFY revenue_rank <= 5
"""

CATEGORY_SUMMARY_SQL = f"""
WITH {COURSE_TABLES}
SELECT course_category,
    count(*) AS total_courses,
    sum(enrollment_count)::BIGINT AS total_enrollments,
    sum(total_revenue) AS total_category_revenue,
    avg(course_price) AS avg_course_price,
    avg(course_rating) AS avg_course_rating,
    avg(years_of_experience) AS avg_teacher_experience,
    row_number() OVER (ORDER BY round(sum(total_revenue), 2) DESC, course_category)::INT
        AS revenue_rank
FROM summary WHERE course_category IS NOT NULL GROUP BY course_category
"""

CATEGORY_BENCHMARKS_SQL = f"WITH {COURSE_TABLES} SELECT * FROM benchmarks"

CATEGORY_RANKING_SQL = f"""
WITH {COURSE_TABLES}
SELECT course_category, sum(total_revenue) AS revenue, sum(enrollment_count)::BIGINT AS enrollments,
    row_number() OVER (ORDER BY round(revenue, 2) DESC, course_category)::INT AS revenue_rank,
    row_number() OVER (ORDER BY enrollments DESC, course_category)::INT AS enrollment_rank
FROM summary WHERE course_category IS NOT NULL GROUP BY course_category
"""

PRICE_BAND_YIELD_SQL = f"""
WITH {FEATURE_TABLES}
SELECT course_category, price_band, count(*) AS course_count, avg(course_price) AS avg_price,
    avg(enrollment_count) AS avg_enrollment, avg(total_revenue) AS avg_revenue,
    avg_enrollment / nullif(any_value(category_avg_enrollment), 0) AS enrollment_index
FROM features WHERE course_category IS NOT NULL AND course_price IS NOT NULL
GROUP BY course_category, price_band
"""

AUDIENCE_BY_CATEGORY_SQL = f"""
WITH {CLEAN_TABLES},
purchases AS (
    SELECT course_category, gender, age, user_id, transaction_id, amount,
        row_number() OVER (PARTITION BY course_category, user_id) AS purchase_no
    FROM clean_course_transactions JOIN courses USING (course_id)
    LEFT JOIN (SELECT DISTINCT * FROM users) USING (user_id)
    WHERE course_category IS NOT NULL
)
SELECT course_category, gender, count(transaction_id) AS enrollments,
    coalesce(sum(amount), 0) AS revenue, count(DISTINCT user_id) AS unique_users,
    avg(age) FILTER (purchase_no = 1) AS avg_user_age
FROM purchases GROUP BY course_category, gender
"""

TEACHER_SCORECARD_SQL = f"""
WITH {COURSE_TABLES},
learners AS (
    SELECT s.teacher_id, count(DISTINCT user_id) AS learners
    FROM summary s JOIN course_transactions USING (course_id) GROUP BY s.teacher_id
)
SELECT t.teacher_id, t.teacher_name, count(course_id) AS course_count,
    coalesce(sum(enrollment_count), 0)::BIGINT AS enrollments,
    coalesce(sum(total_revenue), 0) AS revenue,
    coalesce(any_value(l.learners), 0) AS unique_users,
    avg(course_rating) AS avg_course_rating
FROM teachers t
LEFT JOIN summary s ON s.teacher_id = t.teacher_id
LEFT JOIN learners l ON l.teacher_id = t.teacher_id
GROUP BY t.teacher_id, t.teacher_name
"""

INSTRUCTOR_IMPACT_SQL = f"""
WITH {FEATURE_TABLES}
SELECT experience_bucket, expertise_match_score, count(*) AS course_count,
    count(DISTINCT teacher_id) AS teacher_count, avg(enrollment_count) AS avg_enrollment,
    median(enrollment_count::DOUBLE) AS median_enrollment, avg(total_revenue) AS avg_revenue
FROM features WHERE years_of_experience IS NOT NULL GROUP BY ALL
"""

EXPERTISE_RATING_TIERS_SQL = f"""
WITH {FEATURE_TABLES}
SELECT expertise_match_score, rating_tier, count(*) AS course_count,
    count(*) / sum(count(*)) OVER (PARTITION BY expertise_match_score) AS tier_share,
    avg(enrollment_count) AS avg_enrollment
FROM features
WHERE course_rating IS NOT NULL AND course_category IS NOT NULL AND expertise IS NOT NULL
GROUP BY expertise_match_score, rating_tier
"""


def shape_sql(table_name: str, query: str) -> str:
    """Build SQL that counts the rows, columns and null values in a query's result."""
    return f"""
    SELECT '{table_name}' AS table_name, row_count, len(filled)::INT AS column_count,
        (row_count * len(filled) - list_sum(filled))::BIGINT AS missing_cells
    FROM (
        SELECT n AS row_count, list_value(*COLUMNS(* EXCLUDE (n))) AS filled
        FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ({query}))
    )"""


REPORTING_TABLE_SHAPES_SQL = f"""
{shape_sql("master_transactions", MASTER_TRANSACTIONS_SQL)} UNION ALL
{shape_sql("course_summary", COURSE_SUMMARY_SQL)} UNION ALL
{shape_sql("category_summary", CATEGORY_SUMMARY_SQL)}
"""
