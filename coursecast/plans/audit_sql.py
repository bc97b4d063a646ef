"""DuckDB reference queries for the audit reports."""

from coursecast.plans.inputs_sql import CLEAN_TABLES
from coursecast.plans.reports_sql import shape_sql
from coursecast.sources.schemas import CATALOG_TABLES

_SHAPES = " UNION ALL ".join(
    shape_sql(table.name, f"FROM clean_{table.name}") for table in CATALOG_TABLES
)
_DISTINCT_ROWS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM clean_{table.name})""" for table in CATALOG_TABLES
)

TABLE_SHAPES_SQL = f"WITH {CLEAN_TABLES} {_SHAPES}"

QUALITY_SUMMARY_SQL = f"""
WITH {CLEAN_TABLES}
SELECT * EXCLUDE (distinct_rows), row_count - distinct_rows AS duplicate_rows
FROM ({_SHAPES}) JOIN ({_DISTINCT_ROWS}) USING (table_name)
"""

COLUMN_PROFILE_SQL = f"WITH {CLEAN_TABLES} " + " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{dtype}' AS data_type,
        count(*) - count({column}) AS missing_count,
        round_even(missing_count / nullif(count(*), 0) * 100 * 100, 0) / 100 AS missing_pct,
        count(DISTINCT {column}) AS distinct_count
    FROM clean_{table.name}"""
    for table in CATALOG_TABLES
    for column, dtype in table.columns.items()
)

DESCRIBE_NUMERIC_SQL = f"WITH {CLEAN_TABLES} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS value_count,
        avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM clean_{table})"""
    for table, columns in {
        "courses": ("course_price", "course_duration", "course_rating"),
        "teachers": ("years_of_experience", "teacher_rating", "age"),
        "course_transactions": ("amount",),
    }.items()
    for column in columns
)

# Counts and ranks value frequencies. The enclosing query must define a `cells` relation.
RANKED_FREQUENCIES = """
SELECT column_name, column_value, count(*) AS frequency,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value)::INT
        AS frequency_rank
FROM cells WHERE column_value IS NOT NULL GROUP BY column_name, column_value
"""

VALUE_COUNTS_SQL = f"""
WITH cells AS (
    SELECT 'course_category' AS column_name, course_category AS column_value FROM courses
    UNION ALL SELECT 'course_type', course_type FROM courses
    UNION ALL SELECT 'course_level', course_level FROM courses
    UNION ALL SELECT 'payment_method', payment_method FROM course_transactions
)
{RANKED_FREQUENCIES}
"""

UNMATCHED_IDS_SQL = f"WITH {CLEAN_TABLES} " + " UNION ALL ".join(
    f"""SELECT '{key}' AS column_name, {key} AS missing_id, count(*) AS row_count,
        coalesce(sum(amount), 0) AS total_amount
    FROM clean_course_transactions ANTI JOIN {dimension} USING ({key}) GROUP BY {key}"""
    for key, dimension in {
        "user_id": "users",
        "course_id": "courses",
        "teacher_id": "teachers",
    }.items()
)

DUPLICATE_TRANSACTIONS_SQL = f"""
WITH {CLEAN_TABLES}
SELECT transaction_id, count(*) AS row_count, count(DISTINCT x) AS version_count,
    row_count - version_count AS duplicate_rows, coalesce(sum(amount), 0) AS total_amount
FROM clean_course_transactions x WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""
