"""Size estimation, materialization and partitioning helpers.

No table is assumed to be small based on its contents: even the number of categories is checked.
Setting `spark.sql.autoBroadcastJoinThreshold` to -1 makes every table count as large.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coursecast.functions.names import with_positional_names
from coursecast.session import run_concurrently, ensure_checkpoint_dir, new_work_path

# Limits on a broadcast table's uncompressed size: a fraction of the smallest heap and a hard cap.
BROADCAST_HEAP_FRACTION = 1 / 32
MAX_BROADCAST_BYTES = 512 * 2**20


def input_bytes(table: DataFrame) -> int:
    """Return the total stored size of all inputs to a table's query plan."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def is_small(table: DataFrame) -> bool:
    """Return whether a table is within Spark's auto-broadcast threshold, without running a job."""
    threshold = _broadcast_threshold(table.sparkSession)
    return _is_estimated_within(table, threshold)


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table fits in the broadcast memory budget.

    Avoiding a shuffle of the transaction log justifies exceeding Spark's threshold, but a size
    estimate is not reliable enough for that. A megabyte of Parquet can decompress to gigabytes,
    so every table that might fit is measured.
    """
    budget = _broadcast_budget(table.sparkSession)
    return _is_estimated_within(table, budget) and _uncompressed_bytes(table) <= budget


def get_non_broadcast_sizes(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Return the uncompressed sizes of the materialized join inputs that should not be broadcast.

    A broadcast is built on the driver and held by every executor, so the largest table must also
    be within Spark's auto-broadcast threshold.
    """
    size_tasks = {
        name: partial(_uncompressed_bytes, table) for name, table in tables.items()
    }
    sizes = run_concurrently(spark, size_tasks)
    budget = _broadcast_budget(spark)
    max_size = max(sizes.values())
    return {
        name: size
        for name, size in sizes.items()
        if size > budget or (size == max_size and size > _broadcast_threshold(spark))
    }


def stage(table: DataFrame) -> DataFrame:
    """Materialize a table as Parquet in the shared work directory and read it back.

    Unlike a cache, the staged copy survives executor loss, has an exact size, and yields
    identical floating-point sums on every later pass.
    """
    path = new_work_path(table.sparkSession, "staged")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stage_if_large(table: DataFrame) -> DataFrame:
    """Stage a table unless it is small enough that recomputing it is cheaper."""
    ensure_checkpoint_dir(table.sparkSession)
    return table if is_small(table) else stage(table)


def stage_if_derived(table: DataFrame) -> DataFrame:
    """Stage a table if its query plan contains an aggregation or a join."""
    plan = table._jdf.queryExecution().analyzed().toString()
    return (
        stage(table)
        if re.search(r"^\W*(Aggregate|Join) ", plan, re.MULTILINE)
        else table
    )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a table within a `with` block. Unlike `stage`, this leaves no files behind."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint a table. Unlike `stage`, this preserves partitioning and row order."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def repartition_evenly(table: DataFrame, unique_key: str) -> DataFrame:
    """Repartition evenly, into at least one partition per core, before exploding rows.

    Spark sizes tasks by input bytes, which does not account for the fan-out.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores if is_small(table) else max(cores, shuffle_partitions(table))
    return table.repartition(num_partitions, unique_key)


def ensure_min_parallelism(table: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a table with fewer partitions than cores, before expensive per-row work.

    A table that already has enough partitions is not shuffled.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table
        if table.rdd.getNumPartitions() >= cores
        else table.repartition(cores, unique_key)
    )


def shuffle_partitions(table: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the table's session."""
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(table: DataFrame, estimated_partitions: float) -> int:
    """Round up `estimated_partitions`, with a minimum of two partitions per core."""
    return max(
        2 * table.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimated_partitions),
    )


def _is_estimated_within(table: DataFrame, max_bytes: float) -> bool:
    """Return whether a table's input size or Spark's size estimate is at most `max_bytes`.

    Spark estimates a join's size as the product of its sides. This library joins on keys, so the
    output exceeds the input size by at most a small factor.
    """
    if input_bytes(table) <= max_bytes:
        return True
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes
    )


def _uncompressed_bytes(table: DataFrame) -> int:
    """Measure a table's size as 16 bytes per cell plus the length of variable-width values."""
    table = with_positional_names(table)
    length_exprs = (
        f"coalesce(octet_length(string({name})), 0)"
        for name, dtype in table.dtypes
        if dtype not in ("bigint", "int", "double", "date", "boolean")
    )
    row_bytes = " + ".join([f"{16 * len(table.columns)}L", *length_exprs])
    # Sum a small table in a single task to avoid the overhead of a shuffle.
    table = table.coalesce(1) if is_small(table) else table
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _broadcast_budget(spark: SparkSession) -> float:
    if _broadcast_threshold(spark) < 0:
        return -1
    context = spark.sparkContext._jsc.sc()
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if not context.isLocal():
        heap_bytes = min(heap_bytes, context.executorMemory() * 2**20)
    return min(heap_bytes * BROADCAST_HEAP_FRACTION, MAX_BROADCAST_BYTES)
