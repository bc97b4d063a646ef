"""Aggregation on high-cardinality keys, where there are nearly as many groups as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, when, xxhash64

from coursecast.operators.sizing import is_small, compute_partition_count

# Number of groups a task can hold without spilling.
GROUPS_PER_TASK = 500_000

# A key is hot once its estimated row count reaches this fraction of `GROUPS_PER_TASK`.
FREQUENT_KEY_FRACTION = 0.25

# Fraction of rows sampled to choose the partitioning. It does not affect results.
SAMPLE_FRACTION = 0.001


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `df.groupBy(keys).agg(*aggregates)` on materialized input with bounded task sizes.

    Spark's map-side partial aggregation buffers or spills a whole input split and saves nothing
    when keys rarely repeat. Here only hot keys are partially aggregated; all other rows are
    repartitioned across enough tasks before they are grouped.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*keys).agg(*aggregates)

    partition_keys = hashable_columns(df.select(*keys))
    if is_small(df) or not partition_keys:
        return aggregate(df)
    key_hash = xxhash64(*partition_keys)
    sample_counts = (
        df.sample(SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("hash")).count()
    )
    estimated_rows = col("count") / SAMPLE_FRACTION
    hot_hashes_agg = collect_list(
        when(estimated_rows >= FREQUENT_KEY_FRACTION * GROUPS_PER_TASK, col("hash"))
    )
    row_count, hot_hashes = sample_counts.agg(
        F.sum(estimated_rows), hot_hashes_agg
    ).first()
    if (row_count or 0) <= GROUPS_PER_TASK:
        return aggregate(df)
    is_hot = key_hash.isin(hot_hashes) if hot_hashes else lit(False)
    non_hot_rows = df.filter(~is_hot).repartition(
        compute_partition_count(df, row_count / GROUPS_PER_TASK), *partition_keys
    )
    return aggregate(non_hot_rows).union(aggregate(df.filter(is_hot)))


def hashable_columns(table: DataFrame) -> list[str]:
    """Return the columns Spark can hash: those whose type contains no map."""
    return [name for name, dtype in table.dtypes if "map<" not in dtype]
