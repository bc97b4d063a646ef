"""Common table expressions shared by the DuckDB SQL queries."""

# DuckDB evaluates `isnan` from Parquet statistics, which exclude NaN; `isfinite` scans the rows.
CLEAN_TABLES = """
clean_courses AS (
    SELECT * REPLACE (
        if(isfinite(course_price), course_price, NULL) AS course_price,
        if(isfinite(course_duration), course_duration, NULL) AS course_duration,
        if(isfinite(course_rating), course_rating, NULL) AS course_rating)
    FROM courses
),
clean_teachers AS (
    SELECT * REPLACE (if(isfinite(teacher_rating), teacher_rating, NULL) AS teacher_rating)
    FROM teachers
),
clean_users AS (SELECT * FROM users),
clean_course_transactions AS (
    SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM course_transactions
)"""

COURSE_TABLES = f"""{CLEAN_TABLES},
metrics AS (
    SELECT course_id,
        count(transaction_id) AS enrollment_count,
        coalesce(sum(amount), 0) AS total_revenue,
        avg(amount) AS avg_transaction_amount,
        count(DISTINCT user_id) AS unique_users
    FROM clean_course_transactions WHERE course_id IS NOT NULL GROUP BY course_id
),
main_teachers AS (
    SELECT course_id, teacher_id, count(*) AS teacher_rows
    FROM course_transactions WHERE teacher_id IS NOT NULL GROUP BY course_id, teacher_id
    QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY count(*) DESC, teacher_id) = 1
),
summary AS (
    SELECT c.*,
        coalesce(enrollment_count, 0) AS enrollment_count,
        coalesce(total_revenue, 0) AS total_revenue,
        avg_transaction_amount, unique_users, p.teacher_id, t.* EXCLUDE (teacher_id)
    FROM clean_courses c
    LEFT JOIN metrics m ON m.course_id = c.course_id
    LEFT JOIN main_teachers p ON p.course_id = c.course_id
    LEFT JOIN clean_teachers t ON t.teacher_id = p.teacher_id
),
benchmarks AS (
    SELECT course_category,
        avg(total_revenue) AS category_avg_revenue,
        avg(enrollment_count) AS category_avg_enrollment,
        avg(course_price) AS category_avg_price
    FROM summary WHERE course_category IS NOT NULL GROUP BY course_category
)"""

# SELECT expressions for the derived features shared by courses and proposals.
SHARED_FEATURES = """
    CASE WHEN course_price = 0 THEN 'Free' WHEN course_price <= 100 THEN 'Budget'
        WHEN course_price <= 300 THEN 'Mid-Tier' ELSE 'Premium' END AS price_band,
    CASE WHEN course_duration < 15 THEN 'Short (<15h)'
        WHEN course_duration < 30 THEN 'Medium (15-30h)'
        WHEN course_duration < 45 THEN 'Long (30-45h)'
        ELSE 'Extensive (45h+)' END AS duration_bucket,
    CASE WHEN course_rating < 2.5 THEN 'Below Average' WHEN course_rating < 3.5 THEN 'Average'
        WHEN course_rating < 4.5 THEN 'Good' ELSE 'Top Rated' END AS rating_tier,
    CASE WHEN years_of_experience <= 4 THEN 'Junior (1-4y)'
        WHEN years_of_experience <= 8 THEN 'Mid-Level (5-8y)'
        ELSE 'Senior (9y+)' END AS experience_bucket,
    CASE course_level WHEN 'Intermediate' THEN 2 WHEN 'Advanced' THEN 3 ELSE 1 END
        AS course_level_encoded,
    round_even(teacher_rating * ln(1 + if(years_of_experience >= 0, years_of_experience, NULL))
        * 100, 0) / 100 AS instructor_quality_score"""

TRIM_PATTERN = r"^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$"

FEATURE_TABLES = f"""{COURSE_TABLES},
features AS (
    SELECT *, {SHARED_FEATURES},
        if(course_type = 'Paid', 1, 0) AS is_paid,
        round_even(total_revenue / (enrollment_count + 1e-5) * 100, 0) / 100
            AS revenue_per_enrollment,
        enrollment_count AS past_enrollment_count,
        if(lower(regexp_replace(expertise, '{TRIM_PATTERN}', '', 'g'))
            = lower(regexp_replace(course_category, '{TRIM_PATTERN}', '', 'g')), 1, 0)
            AS expertise_match_score
    FROM summary LEFT JOIN benchmarks USING (course_category)
)"""
