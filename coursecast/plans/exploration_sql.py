"""DuckDB SQL equivalents of the exploratory analysis queries."""

from coursecast.plans.inputs_sql import COURSE_TABLES
from coursecast.plans.reports_sql import CATEGORY_RANKING_SQL, shape_sql

MEASURE_NAMES = """['course_price', 'course_duration', 'course_rating', 'years_of_experience',
    'teacher_rating', 'enrollment_count', 'total_revenue']"""

MEASURE_TABLES = f"""{COURSE_TABLES},
measures AS (
    SELECT course_id, unnest({MEASURE_NAMES}) AS measure,
        unnest([course_price, course_duration, course_rating, years_of_experience,
            teacher_rating, enrollment_count, total_revenue]::DOUBLE[]) AS x
    FROM summary
),
targets AS MATERIALIZED (FROM measures WHERE measure IN ('enrollment_count', 'total_revenue')),
scores AS (
    SELECT course_id, measure, x AS raw_value,
        if(min(x) OVER w < max(x) OVER w, (x - avg(x) OVER w) / stddev_pop(x) OVER w, NULL)
            AS z_score
    FROM measures WINDOW w AS (PARTITION BY measure)
),
fenced AS (
    SELECT *, CASE WHEN z_score < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN z_score > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS direction
    FROM scores JOIN (
        SELECT measure, quantile_cont(z_score, 0.25) AS q1, quantile_cont(z_score, 0.5) AS median,
            quantile_cont(z_score, 0.75) AS q3
        FROM scores GROUP BY measure
    ) USING (measure)
    WHERE z_score IS NOT NULL
)"""

TARGET_HISTOGRAMS_SQL = f"""
WITH {MEASURE_TABLES},
ranges AS (
    SELECT measure, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo,
        max(x) + margin AS hi, unnest(range(1, 16))::INT AS bin_no
    FROM targets GROUP BY measure
),
bins AS (
    SELECT measure, bin_no, lo + (bin_no - 1) * (hi - lo) / 15 AS bin_low,
        lo + bin_no * (hi - lo) / 15 AS bin_high
    FROM ranges
)
SELECT measure, bin_no, bin_low, bin_high,
    count(*) FILTER (x >= bin_low AND (x < bin_high OR bin_no = 15)) AS course_count
FROM bins JOIN targets USING (measure) GROUP BY ALL
"""

TARGET_DENSITY_CURVES_SQL = f"""
WITH {MEASURE_TABLES},
kernels AS (
    SELECT measure, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h,
        unnest(range(1, 201))::INT AS point_no
    FROM targets GROUP BY measure HAVING min(x) < max(x)
),
curves AS (
    SELECT measure, point_no, lo + (point_no - 1) * (hi - lo) / 199 AS grid_value,
        sum(exp(-pow((lo + (point_no - 1) * (hi - lo) / 199 - x) / h, 2) / 2))
            / (h * sqrt(2 * pi())) * (hi - lo) / 15 AS height
    FROM kernels JOIN targets USING (measure) GROUP BY measure, point_no, lo, hi, h
)
SELECT * REPLACE (if(height < 1e-12, 0, height) AS height) FROM curves
"""

COURSE_RELATIONSHIPS_SQL = f"""
WITH {COURSE_TABLES}
SELECT course_id, course_type, course_level, course_price, course_rating, years_of_experience,
    enrollment_count, total_revenue
FROM summary
"""

DURATION_TREND_LINE_SQL = f"""
WITH {COURSE_TABLES},
points AS (
    SELECT course_duration AS x, enrollment_count AS y,
        regr_slope(enrollment_count, course_duration) OVER () AS slope,
        regr_intercept(enrollment_count, course_duration) OVER () AS intercept
    FROM summary WHERE course_duration IS NOT NULL
),
fit AS (
    SELECT slope, intercept, count(*) AS n, min(x) AS lo, max(x) AS hi, avg(x) AS m,
        var_pop(x) * n AS squares, sum(pow(y - intercept - slope * x, 2)) / (n - 2) AS s2,
        unnest(range(1, 101))::INT AS point_no
    FROM points GROUP BY slope, intercept HAVING count(*) >= 3 AND min(x) < max(x)
),
line AS (
    SELECT *, lo + (point_no - 1) * (hi - lo) / 99 AS duration,
        intercept + slope * duration AS fitted,
        1.96 * sqrt(s2 * (1 / n + pow(duration - m, 2) / squares)) AS half
    FROM fit
)
SELECT point_no, duration, fitted, fitted - half AS band_low, fitted + half AS band_high,
    slope, intercept, n AS course_count
FROM line
"""

CORRELATION_MATRIX_SQL = f"""
WITH {MEASURE_TABLES},
pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b,
        if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
    FROM measures a JOIN measures b USING (course_id)
)
SELECT measure_a, measure_b, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (
    SELECT *, unnest({MEASURE_NAMES}) AS measure_b
    FROM (SELECT unnest({MEASURE_NAMES}) AS measure_a)
) LEFT JOIN pairs USING (measure_a, measure_b) GROUP BY ALL
"""

COURSE_Z_SCORES_SQL = f"WITH {MEASURE_TABLES} SELECT * FROM scores"

BOX_PLOT_SUMMARY_SQL = f"""
WITH {MEASURE_TABLES}
SELECT measure, count(*) AS value_count, q1, median, q3,
    min(z_score) FILTER (direction IS NULL) AS whisker_low,
    max(z_score) FILTER (direction IS NULL) AS whisker_high,
    count(direction) AS outlier_count
FROM fenced GROUP BY ALL
"""

OUTLIER_COURSES_SQL = f"""
WITH {MEASURE_TABLES}
SELECT course_id, measure, raw_value, z_score, direction FROM fenced WHERE direction IS NOT NULL
"""

EXPLORATION_TABLE_SHAPES_SQL = f"""
SELECT table_name AS report_name, row_count, missing_cells FROM (
    {shape_sql("target_histograms", TARGET_HISTOGRAMS_SQL)} UNION ALL
    {shape_sql("target_density_curves", TARGET_DENSITY_CURVES_SQL)} UNION ALL
    {shape_sql("category_ranking", CATEGORY_RANKING_SQL)} UNION ALL
    {shape_sql("course_relationships", COURSE_RELATIONSHIPS_SQL)} UNION ALL
    {shape_sql("duration_trend_line", DURATION_TREND_LINE_SQL)} UNION ALL
    {shape_sql("correlation_matrix", CORRELATION_MATRIX_SQL)} UNION ALL
    {shape_sql("box_plot_summary", BOX_PLOT_SUMMARY_SQL)} UNION ALL
    {shape_sql("outlier_courses", OUTLIER_COURSES_SQL)}
)
"""
