"""Test near-duplicate connected components against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from coursecast.llm import near_dedup
from coursecast.llm.components import connected_components
from coursecast.llm.near_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_components,
)
from coursecast.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    random_words,
)


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
    pairs = combinations(shingles.items(), 2)
    roots = smallest_reachable(
        shingles,
        ((a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 80 * len(x | y)),
    )
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def generate_clusters_and_chains(seed):
    rng, texts = random.Random(seed), []
    for length in (3, 12, 60, 200, 1500):
        base = chain_tail = random_words(rng, length)
        for _ in range(35):
            texts.append(apply_random_edits(rng, base, rng.randrange(2 + length // 18)))
            texts.append(
                chain_tail := apply_random_edits(rng, chain_tail, 1 + length // 70)
            )
    texts = [words for words in texts if words]
    return list(zip(rng.sample(range(-9999, 9999), len(texts)), map(" ".join, texts)))


def test_components_match_brute_force(spark):
    rows = generate_clusters_and_chains(1)
    assert_rows(
        near_duplicate_components(make_documents_df(spark, rows)), brute_force(rows, 5)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_small_block_size_preserves_components(spark):
    rows = generate_clusters_and_chains(2)
    settings = MinHashSettings(shingle_words=4, block_size=4)
    assert_rows(
        near_duplicate_components(make_documents_df(spark, rows), settings),
        brute_force(rows, 4),
    )


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, monkeypatch):
    base = " ".join(f"w{n}" for n in range(80))
    pair_counts = []
    original_confirm = near_dedup._confirmed

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirm_spy)
    cluster_rows = [(n, f"{base} own{n % 2000}") for n in range(1000, 4000)]
    docs_df = make_documents_df(spark, cluster_rows + EDGE_CASE_ROWS[:8])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.select("doc_id"),
        [(n,) for n in (900, 901, 902, 903, 904, 1000, None, None)],
    )
    assert sum(pair_counts) < 3 * 2000


def test_edge_case_rows_and_threshold_boundary(spark):
    nine_words = "a b c d e f g h i"
    extra_rows = [
        (1, nine_words),
        (2, nine_words[:-2].upper()),
        (3, "x y z w v u t"),
        (4, "x y z w v u t s"),
    ]
    extra_rows += [
        (5, "É"),
        (6, "é"),
        (7, ""),
        (8, f"{LONG_TEXT} tail"),
        (9, "a row that has no id"),
    ]
    shingle_counts = {1: 5, 3: 3, 4: 4, 8: 50_022, 9: 2, 904: 3}
    assert_rows(
        near_duplicate_components(
            make_documents_df(spark, EDGE_CASE_ROWS + extra_rows)
        ),
        [
            (2, 4, 1, False),
            (2**63 - 1, 50_021, 8, False),
            (None, 2, None, True),
            (None, 0, None, True),
            *((n, 0, n, True) for n in (7, 900, 901, 902)),
            *((n, 1, n, True) for n in (5, 6, 903, -(2**63))),
            *((n, count, n, True) for n, count in shingle_counts.items()),
        ],
    )


def test_empty_input(spark):
    assert near_duplicate_components(make_documents_df(spark, [])).isEmpty()


def test_min_collisions_is_derived_from_false_negative_probability():
    assert MinHashSettings().min_collisions == 79
    assert MinHashSettings(threshold=1.0).min_collisions == 128
    with pytest.raises(ValueError, match="more coordinates"):
        MinHashSettings(coordinates=4)


def test_components_are_merged_across_tasks(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 600)),
        (700, 700),
        (801, 800),
    ]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), links_per_task=80
    )
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
