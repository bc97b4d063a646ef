"""Tests that sketch and bootstrap estimates are within tolerance of exact results."""

import numpy as np
import pandas as pd
import pytest

from coursecast.operators import trends
from coursecast.plans import audit, audit_sql, exploration
from coursecast.plans.inputs import load_courses_with_sales
from coursecast.sources.tables import create_local_df
from tests.comparison import assert_rows, connect, collect_rows


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_profile_estimates_distinct_values_and_counts_missing_values(spark, folder):
    exact = {
        row[:2]: row
        for row in connect(folder).sql(audit_sql.COLUMN_PROFILE_SQL).fetchall()
    }
    profile = collect_rows(audit.approx_column_profile(spark, folder))
    assert sorted(row[:2] for row in profile) == sorted(exact)
    for table, column, row_count, missing_count, distinct_count in profile:
        assert [(row_count,)] == connect(folder).sql(
            f"SELECT count(*) FROM {table}"
        ).fetchall()
        assert missing_count == exact[table, column][3]
        assert is_close(distinct_count, exact[table, column][5])


def test_approx_quartiles_are_within_rank_error(spark, folder):
    estimates = collect_rows(audit.approx_quartiles(spark, folder))
    assert len(estimates) == 7
    for table, column, count, min_value, *quartiles, max_value in estimates:
        values = pd.read_parquet(f"{folder}/{table}.parquet")[column].dropna()
        assert count == len(values)
        if count == 0:
            assert {min_value, *quartiles, max_value} == {None}
            continue
        assert (min_value, max_value) == (values.min(), values.max())
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (probability + 0.002) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.002) * count - 1


def test_approx_unique_users_deduplicates_at_every_grain(spark, folder):
    exact_counts = connect(folder).sql("""
        SELECT grain, member, count(*), count(DISTINCT user_id) FROM (
            SELECT user_id, unnest(['course', 'category', 'catalog']) AS grain,
                unnest([course_id::VARCHAR, course_category, 'all']) AS member
            FROM course_transactions JOIN courses USING (course_id)
        ) WHERE user_id IS NOT NULL AND member IS NOT NULL GROUP BY ALL
        """)
    exact = {row[:3]: row[3] for row in exact_counts.fetchall()}
    estimates = collect_rows(audit.approx_unique_users(spark, folder))
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    assert all(is_close(row[3], exact[row[:3]]) for row in estimates)


def test_bootstrap_confidence_band_matches_numpy_resampling(spark, data_dir):
    points = load_courses_with_sales(spark, data_dir).select(
        "course_duration", "enrollment_count"
    )
    x, y = np.array(collect_rows(points.dropna())).T
    sample_indices = np.random.default_rng(3).integers(len(x), size=(20_000, len(x)))
    xs, ys = x[sample_indices], y[sample_indices]
    slopes = ((xs * ys).mean(1) - xs.mean(1) * ys.mean(1)) / xs.var(1)
    intercepts = ys.mean(1) - slopes * xs.mean(1)

    band = sorted(collect_rows(exploration.duration_trend_bootstrap(spark, data_dir)))
    assert [row[1] for row in band] == pytest.approx(np.linspace(x.min(), x.max(), 100))
    for _, duration, fitted, lower, upper in band:
        resampled = intercepts + slopes * duration
        assert fitted == pytest.approx(np.polyval(np.polyfit(x, y, 1), duration))
        assert 0.005 <= np.mean(resampled < lower) <= 0.06
        assert 0.94 <= np.mean(resampled < upper) <= 0.995


def test_bootstrap_skips_resamples_with_undefined_slope(spark):
    collinear_points = [(1, 0.1, 1.2), (2, 0.1, 1.2), (3, 0.7, 2.4), (4, None, 9.0)]
    df = create_local_df(spark, collinear_points, "id int, a double, b double")
    expected = [(1, 0.1, 1.2, 1.2, 1.2), (2, 0.7, 2.4, 2.4, 2.4)]
    assert_rows(trends.bootstrap_trend(df, "id", "a", "b", points=2), expected)


def test_bootstrap_does_not_depend_on_partitioning(spark):
    df = spark.range(50).selectExpr("id", "id % 7 AS a", "id * id % 11 AS b")
    bands = [
        trends.bootstrap_trend(df.repartition(n), "id", "a", "b", points=3)
        for n in (1, 5)
    ]
    assert_rows(*bands)
