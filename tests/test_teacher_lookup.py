"""Test the strategy used to join teachers to courses."""

import pytest

from coursecast.operators import catalog
from tests.comparison import assert_rows


@pytest.mark.parametrize(("count", "is_shuffled"), [(100, False), (400_000, True)])
def test_large_teacher_table_is_not_broadcast(spark, count, is_shuffled):
    teachers_df = spark.range(count).selectExpr("id AS teacher_id", "2 * id AS age")
    courses_df = spark.range(4).selectExpr(
        "id AS course_id", "nullif(id - 1, 1) AS teacher_id"
    )
    joined_df = catalog.with_teacher(courses_df, teachers_df)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("SortMergeJoin" in plan) == is_shuffled
    assert_rows(joined_df, [(0, -1, None), (1, 0, 0), (2, None, None), (3, 2, 4)])
