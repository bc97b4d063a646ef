"""Tests that skew-safe operators match brute-force results and spread rows across partitions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, length, spark_partition_id, udf

from coursecast.operators.joins import HotKeys, lookup_join, find_new_rows
from coursecast.operators.ordering import cumulative_distribution, quantile, with_rank
from coursecast.operators.sizing import can_broadcast, is_small, stage, stage_if_large
from coursecast.sources.tables import create_local_df
from tests.comparison import assert_rows, collect_rows

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def many_tasks(spark, nothing_is_small):
    """Disable AQE partition coalescing, since these tests depend on the partition count."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("many_tasks")


def skewed_rows(spark):
    """Return a DataFrame where a third of the rows are identical and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(0, 30_000, numPartitions=60).selectExpr(
        key_expr, "'same' AS note"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.usefixtures("either_size")
def test_lookup_join_matches_plain_join(spark, how):
    df = skewed_rows(spark)
    entries = [(key, f"v{key}") for key in range(400)] + [(7, "again"), (None, "never")]
    lookup_df = create_local_df(spark, entries, "key bigint, value string")
    expected = Counter(collect_rows(df.join(lookup_df, "key", how)))
    assert (
        Counter(collect_rows(lookup_join(df, lookup_df, "key", how, key_source=df)))
        == expected
    )
    assert (
        Counter(collect_rows(lookup_join(df, lookup_df, "key", how, unique=False)))
        == expected
    )


@pytest.mark.usefixtures("many_tasks")
def test_lookup_join_spreads_hot_and_null_keys_across_partitions(spark):
    df = skewed_rows(spark)
    lookup_df = spark.range(400).selectExpr("id AS key", "id AS value")
    joined = lookup_join(df, lookup_df, "key", key_source=df)
    partition_stats = joined.groupBy(spark_partition_id()).agg(
        F.count("*"), F.max("value")
    )
    assert max(count for _, count, _ in collect_rows(partition_stats)) < 30_000 / 4


@pytest.mark.usefixtures("many_tasks")
def test_lookup_join_spreads_duplicate_lookup_keys_across_partitions(spark):
    # Rows with key 8 occupy only two partitions, which leaves some of its salt buckets empty.
    clustered = spark.range(0, 6000, numPartitions=2).selectExpr(
        "8L AS key", "'other' AS note"
    )
    lookup_df = skewed_rows(spark).union(clustered)
    df = spark.range(600).selectExpr("nullif(id, 0) AS key", "id AS value")
    joined = lookup_join(df, lookup_df, "key", key_source=df, unique=False)
    assert Counter(collect_rows(joined)) == Counter(
        collect_rows(df.join(lookup_df, "key", "left"))
    )
    joined_rows = collect_rows(joined.withColumn("task", spark_partition_id()))
    assert (
        max(Counter(row[-1] for row in joined_rows if row[0] == 7).values())
        < 10_000 / 2
    )


def test_find_new_rows_deduplicates_and_is_null_safe(spark):
    records = [(1, None), (1, None), (2, None), (2, "a"), (2, "a")]
    batch = create_local_df(spark, records, "a int, b string")
    history = create_local_df(spark, [(2, None), (3, "c")], "a int, b string")
    assert_rows(find_new_rows(batch, history), [(1, None), (2, "a")])


@pytest.mark.usefixtures("either_size")
def test_ranks_match_python_sort(spark):
    rng = random.Random(1)
    records = [(rng.choice("aaab"), rng.randrange(20), f"item {n}") for n in range(600)]
    df = create_local_df(spark, records, "team string, score int, name string")
    order = [desc("score"), "name"]

    def rank_records(group):
        ordered = sorted(group, key=lambda record: (-record[1], record[2]))
        return [(*record, rank) for rank, record in enumerate(ordered, 1)]

    assert_rows(with_rank(df, "place", order), rank_records(records))
    by_team = [
        row for team in "ab" for row in rank_records(r for r in records if r[0] == team)
    ]
    assert_rows(with_rank(df, "place", order, within=["team"]), by_team)


@pytest.mark.usefixtures("either_size")
def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {
        "distinct": rng.normal(size=1000).tolist(),
        "mostly zero": [0.0] * 500 + rng.integers(-3, 9, 301).astype(float).tolist(),
        "single": [4.0],
        "pair": [1.0, 2.0],
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_local_df(spark, records, "name string, value double")
    probs = [0, 0.1, 0.25, 0.5, 0.75, 1]
    actual = (
        cumulative_distribution(df, ["name"]).groupBy("name").agg(*map(quantile, probs))
    )
    assert_rows(
        actual, [(name, *np.quantile(v, probs).tolist()) for name, v in groups.items()]
    )


def test_staging_replaces_plan_estimate_with_actual_size(spark):
    large_df = spark.range(5_000_000)
    aggregated_df = large_df.groupBy(expr("id % 3 AS key")).count()
    assert not is_small(large_df)
    assert not is_small(aggregated_df)
    assert is_small(stage(aggregated_df))


def test_find_new_rows_compares_small_batch_with_entire_large_history(spark):
    batch = create_local_df(
        spark, [(5, None), (5, 5), (None, 5), (-1, None)], "a bigint, b bigint"
    )
    history = spark.range(2_000_000).selectExpr("id AS a", "if(id < 9, NULL, id) AS b")
    assert is_small(batch) and not is_small(history)
    assert_rows(find_new_rows(batch, history), [(5, 5), (None, 5), (-1, None)])


def test_can_broadcast_measures_tables_above_size_threshold(spark):
    keys = spark.range(1_500_000)
    assert not is_small(keys)
    assert can_broadcast(keys.selectExpr("id", "'short' AS name"))
    assert not can_broadcast(keys.selectExpr("id", "repeat('long', 100) AS name"))
    assert not can_broadcast(spark.range(10**15))


def test_small_file_is_not_broadcast_when_uncompressed_size_exceeds_limit(spark):
    lookup_df = stage(
        spark.range(6000).selectExpr("id AS key", "repeat('long', 10000) AS name")
    )
    df = spark.range(100).toDF("key")
    joined = lookup_join(df, lookup_df, "key", key_source=df).select(length("name"))
    assert is_small(lookup_df) and not can_broadcast(lookup_df)
    assert joined.collect() == [(40_000,)] * 100
    final_plan = (
        joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert "SortMergeJoin" in final_plan


def test_hot_keys_scans_multiple_columns_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("bigint", useArrow=False)
    def count_reads(key):
        rows_read.add(1)
        return key

    df = skewed_rows(spark).coalesce(4).withColumn("key", count_reads("key"))
    hot_keys = HotKeys(df, "key", "note")
    assert_rows(hot_keys.pieces("key"), [(7, 11)])
    assert_rows(hot_keys.pieces("note"), [("same", 32)])
    assert rows_read.value == 30_000


def test_cluster_requires_checkpoint_dir_even_for_small_tables(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        stage_if_large(spark.range(1))
