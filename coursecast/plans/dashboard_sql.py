"""DuckDB SQL equivalents of the dashboard queries."""

from coursecast.plans.inputs_sql import CLEAN_TABLES, COURSE_TABLES

SELECTED_COURSES = f"""{COURSE_TABLES},
selections AS (
    SELECT * REPLACE (
        if(isfinite(price_min), price_min, NULL) AS price_min,
        if(isfinite(price_max), price_max, NULL) AS price_max)
    FROM dashboard_filters
),
selected AS (
    SELECT filter_id, s.*
    FROM summary s JOIN selections
        ON course_price BETWEEN coalesce(price_min, '-inf'::DOUBLE)
            AND coalesce(price_max, 'inf'::DOUBLE)
    WHERE (course_categories IS NULL OR list_position(course_categories, course_category) > 0)
        AND (course_levels IS NULL OR list_position(course_levels, course_level) > 0)
        AND (course_types IS NULL OR list_position(course_types, course_type) > 0)
)"""

FILTER_DOMAINS_SQL = """
SELECT 'course_category' AS column_name, course_category AS option_value FROM courses
UNION SELECT 'course_level', course_level FROM courses
UNION SELECT 'course_type', course_type FROM courses
"""

PRICE_BOUNDS_SQL = f"""
WITH {CLEAN_TABLES}
SELECT min(course_price) AS price_min, max(course_price) AS price_max FROM clean_courses
"""

FILTER_COURSES_SQL = f"""
WITH {SELECTED_COURSES}
SELECT filter_id, course_id, enrollment_count, total_revenue,
    category_avg_revenue, category_avg_enrollment, category_avg_price
FROM selected LEFT JOIN benchmarks USING (course_category)
"""

EXECUTIVE_KPIS_SQL = f"""
WITH {SELECTED_COURSES},
figures AS (
    SELECT filter_id,
        coalesce(sum(total_revenue), 0) AS total_revenue,
        coalesce(sum(enrollment_count), 0)::BIGINT AS total_enrollments,
        coalesce(avg(course_price), 0) AS avg_price,
        count(course_id) AS course_count
    FROM dashboard_filters LEFT JOIN selected USING (filter_id) GROUP BY filter_id
)
SELECT *, format('₹{{:,.2f}}', total_revenue) AS revenue_text,
    format('{{:,}} students', total_enrollments) AS enrollments_text,
    format('₹{{:,.2f}}', avg_price) AS price_text
FROM figures
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {SELECTED_COURSES}
SELECT filter_id, course_category, sum(total_revenue) AS total_rev,
    sum(enrollment_count)::BIGINT AS total_enr,
    row_number() OVER (PARTITION BY filter_id ORDER BY round(total_rev, 2) DESC, course_category)
        ::INT AS revenue_rank
FROM selected WHERE course_category IS NOT NULL GROUP BY filter_id, course_category
"""

INSTRUCTOR_PERFORMANCE_SQL = f"""
WITH {SELECTED_COURSES}
SELECT filter_id, course_id, course_name, course_category, teacher_name, years_of_experience,
    enrollment_count, total_revenue
FROM selected
"""

KPI_CUBE_SQL = f"""
WITH {COURSE_TABLES}
SELECT grouping(course_category, course_level, course_type)::INT AS rolled_up,
    course_category, course_level, course_type, count(*) AS course_count,
    coalesce(sum(total_revenue), 0) AS revenue,
    coalesce(sum(enrollment_count), 0)::BIGINT AS enrollments,
    coalesce(avg(course_price), 0) AS avg_price
FROM summary WHERE course_price IS NOT NULL
GROUP BY CUBE (course_category, course_level, course_type)
"""
