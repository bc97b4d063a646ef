"""Test top-k vector search against a brute-force ranking of all dot products."""

import math
import random

import pytest
from pyspark.sql.functions import col

from coursecast.llm import vector_search
from coursecast.llm.vector_search import SearchLayout, quantize, top_k
from coursecast.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows, element_type="bigint"):
    df = create_local_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    return with_conflicting_columns(df)


def brute_force(queries, candidates, k, exclude_self):
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
                if not (exclude_self and vec_id == query_id)
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(
    "layout", [SearchLayout(), SearchLayout(block_values=400, fan_in=2)]
)
def test_tie_breaking_across_tiles_shards_and_merges(spark, monkeypatch, layout):
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 7)
    monkeypatch.setattr(vector_search, "TILE_CANDIDATES", 16)
    rng = random.Random(1)
    rows = [
        (n, rng.choices(range(-2, 3), k=3)) for n in rng.sample(range(-999, 999), 600)
    ]
    result_df = top_k(
        make_vectors_df(spark, rows[:60]), make_vectors_df(spark, rows), 5, True, layout
    )
    assert_rows(result_df, brute_force(rows[:60], rows, 5, True))


def test_double_precision_results_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(n, [rng.gauss(0, 1) for _ in range(20)]) for n in range(100)]
    vectors_df = make_vectors_df(spark, rows, "double")
    assert_rows(
        top_k(vectors_df.filter("vec_id < 9"), vectors_df, 3),
        brute_force(rows[:9], rows, 3, False),
    )


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**40, 0])]
    result_df = top_k(make_vectors_df(spark, rows[:1]), make_vectors_df(spark, rows), 3)
    assert_rows(
        result_df, [(1, 1, 3, 2**63 - 1), (1, 2, 2, 2**62 + 2), (1, 3, 1, 2**62 + 1)]
    )


def test_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.25, 9.0]),
        (2, []),
    ]
    rows += [
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [9.0]),
    ]
    rows += [(7, [0.0, 1.0] + [1.0] * 20_000)]
    vectors_df = make_vectors_df(spark, rows, "float").withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    result_df = top_k(
        vectors_df.filter("vec_id IN (0, 3, 4, 5, 6)"), vectors_df, 5, exclude_self=True
    )
    assert_rows(result_df, [(0, 1, 1, 256 * 128), (0, 2, 2, 0), (0, 3, 7, -256)])


def test_empty_queries_or_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(single_row_df, empty_df, 5).isEmpty()
        and top_k(empty_df, single_row_df, 5).isEmpty()
    )
    assert top_k(single_row_df, single_row_df, 5, exclude_self=True).isEmpty()
