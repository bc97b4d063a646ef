"""Joins and set operations that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping
from functools import cached_property, reduce
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from coursecast.operators.grouping import aggregate_high_cardinality
from coursecast.operators.sizing import (
    can_broadcast,
    input_bytes,
    shuffle_partitions,
    get_non_broadcast_sizes,
    stage,
    compute_partition_count,
)
from coursecast.session import ensure_checkpoint_dir
from coursecast.sources.tables import create_local_df

# Maximum size of a hot key's salt bucket, as a fraction of an average shuffle partition.
SALT_BUCKET_FRACTION = 0.25

# The frequent-items sketch tracks this many keys per salt bucket, up to Spark's limit.
TRACKED_KEYS_PER_BUCKET = 32
MAX_TRACKED_KEYS = 1_000_000

# Broadcasting a batch to prefilter the history pays off above this history-to-batch size ratio.
PREFILTER_RATIO = 8

# Number of rows a task can sort for its joins without spilling.
ROWS_PER_TASK = 1_500_000

# Approximate uncompressed size of a row after one join.
JOINED_ROW_BYTES = 200


class HotKeys:
    """Lazily detects the hot values of the given key columns in a single pass."""

    def __init__(self, rows: DataFrame, *keys: str, tasks: int | None = None) -> None:
        self._rows, self._keys = rows, keys
        tasks = tasks or shuffle_partitions(rows)
        self._all_pieces = min(
            math.ceil(tasks / SALT_BUCKET_FRACTION), MAX_TRACKED_KEYS
        )

    def pieces(self, key: str) -> DataFrame:
        """Return the hot keys, with the number of salt buckets each needs in `pieces`.

        Relative frequencies sum to 1, so there are fewer hot keys than shuffle partitions /
        `SALT_BUCKET_FRACTION`. Counts are approximate, which can slightly unbalance the buckets
        but cannot change a join result.
        """
        rows_per_bucket = max(self._summary["row_count"] / self._all_pieces, 1.0)
        salt_counts = [
            (value, math.ceil(count / rows_per_bucket))
            for value, count in self._summary[key]
            if value is not None and count > rows_per_bucket
        ]
        schema = f"{key} {dict(self._rows.dtypes)[key]}, pieces int"
        return broadcast(create_local_df(self._rows.sparkSession, salt_counts, schema))

    @cached_property
    def _summary(self) -> Row:
        max_tracked = min(TRACKED_KEYS_PER_BUCKET * self._all_pieces, MAX_TRACKED_KEYS)
        top_k_exprs = (
            f"approx_top_k({key}, {self._all_pieces}, {max_tracked}) {key}"
            for key in self._keys
        )
        return self._rows.selectExpr("count(*) AS row_count", *top_k_exprs).first()


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: Literal["left", "inner"] = "left",
    key_source: DataFrame | HotKeys | None = None,
    unique: bool = True,
    many_rows: bool = True,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed or null, to a materialized lookup `table`.

    The table is broadcast only if its measured size fits in memory. Otherwise hot keys in `rows`
    are salted across several tasks, and the matching table rows are replicated for each salt.
    Unless the table's keys are `unique`, its own hot keys are salted in the same way.

    Set `many_rows` when `rows` is large, such as the transaction log. Only then does avoiding
    the shuffle justify a broadcast above Spark's own threshold.

    Hot keys are detected from `key_source`, a materialized table with the same keys as `rows`,
    or its `HotKeys`. If omitted, `rows` is staged so that it is computed only once.
    """
    spark = rows.sparkSession
    if key_source is None:
        ensure_checkpoint_dir(spark)
    use_broadcast = (
        can_broadcast(table)
        if many_rows
        else not get_non_broadcast_sizes(spark, {key: table})
    )
    if use_broadcast:
        return rows.join(broadcast(table), key, how)
    if key_source is None:
        rows = key_source = stage(rows)
    columns = [key, *(name for name in (*rows.columns, *table.columns) if name != key)]

    salt_counts = (
        key_source if isinstance(key_source, HotKeys) else HotKeys(key_source, key)
    ).pieces(key)
    left = _salt_keys(rows, salt_counts, "piece")
    right = _replicate_for_salts(table, salt_counts, "piece")
    if unique:
        return left.join(right.hint("merge"), [key, "piece"], how).select(columns)

    salt_counts = HotKeys(table, key).pieces(key)
    left = _replicate_for_salts(left, salt_counts, "table_piece").join(
        salt_counts, key, "left"
    )
    right = _salt_keys(right, salt_counts, "table_piece").withColumn(
        "matched", lit(True)
    )
    joined = left.join(right.hint("merge"), [key, "piece", "table_piece"], how)
    # A replicated row always matches in some salt bucket, so drop null rows from empty buckets.
    return joined.filter("matched OR pieces IS NULL").select(columns)


def lookup_join_all(
    rows: DataFrame, tables: Mapping[str, DataFrame], repeated: Collection[str] = ()
) -> DataFrame:
    """Left-join materialized `rows` to one lookup table per key. `repeated` keys are not unique.

    Large tables are joined first and share one shuffle of `rows` while it is still narrow. The
    partition count is derived from the row count so that the sorts do not spill.
    """

    def can_join_on_grid(key: str) -> bool:
        key_types_match = dict(rows.dtypes)[key] == dict(tables[key].dtypes)[key]
        is_balanced = (
            key not in repeated or HotKeys(tables[key], key).pieces(key).isEmpty()
        )
        return key_types_match and is_balanced

    sizes = get_non_broadcast_sizes(rows.sparkSession, tables)
    sizes = {key: size for key, size in sizes.items() if can_join_on_grid(key)}
    joined = rows
    if sizes:
        row_count = rows.count()
        tasks = compute_partition_count(rows, row_count / ROWS_PER_TASK)
        hot_keys = HotKeys(rows, *sizes, tasks=tasks)
        for grid_shape in _plan_join_grids(sizes, tasks, row_count):
            joined = _join_on_grid(joined, tables, grid_shape, hot_keys)
    remaining_keys = [key for key in tables if key not in sizes]
    hot_keys = HotKeys(rows, *remaining_keys)
    for key in remaining_keys:
        joined = lookup_join(
            joined, tables[key], key, key_source=hot_keys, unique=key not in repeated
        )
    return joined


def find_new_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in `existing`, using null-safe equality.

    One aggregation both deduplicates and excludes existing rows, so no row is shuffled twice.
    If the hashes of `rows` fit in memory, a much larger `existing` is prefiltered with a
    broadcast semi join, which scans it without shuffling it.
    """
    row_hash = xxhash64(*rows.columns)
    batch_hashes = rows.select(row_hash.alias("wanted_hash"))
    if input_bytes(existing) > PREFILTER_RATIO * input_bytes(rows) and can_broadcast(
        batch_hashes
    ):
        existing = existing.join(
            broadcast(batch_hashes), row_hash == col("wanted_hash"), "left_semi"
        )
    flagged = rows.withColumn("seen", lit(False)).unionByName(
        existing.withColumn("seen", lit(True))
    )
    deduplicated = aggregate_high_cardinality(
        flagged, rows.columns, bool_or("seen").alias("seen")
    )
    return deduplicated.filter("NOT seen").drop("seen")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def _plan_join_grids(
    sizes: Mapping[str, int], tasks: int, row_count: int
) -> list[dict[str, int]]:
    """Return one grid shape per shuffle, mapping each table's join key to its hash bucket count.

    Each table gets its own shuffle if replication would cost more than a shared shuffle saves.
    """
    grid_shape = dict.fromkeys(sizes, 1)
    while (cell_count := math.prod(grid_shape.values())) < tasks:
        grid_shape[max(sizes, key=lambda key: sizes[key] / grid_shape[key])] += 1
    replicated_bytes = sum(
        size * (cell_count // grid_shape[key] - 1) for key, size in sizes.items()
    )
    if replicated_bytes <= (len(sizes) - 1) * row_count * JOINED_ROW_BYTES:
        return [grid_shape]
    return [{key: tasks} for key in sizes]


def _join_on_grid(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    grid_shape: Mapping[str, int],
    hot_keys: HotKeys,
) -> DataFrame:
    """Left-join several tables in one shuffle using a hypercube join.

    Each `cell` is a partition for one combination of the tables' hash buckets. A row goes to the
    single cell that matches all of its keys, and each table bucket is replicated to every cell
    that uses it. The salts of a hot key map to consecutive hash buckets.
    """
    bucket_counts = list(grid_shape.values())
    cell_count = math.prod(bucket_counts)
    strides = {
        key: math.prod(bucket_counts[:axis]) for axis, key in enumerate(grid_shape)
    }
    offsets = {
        key: pmod(F.hash(key).cast("long") + col("piece"), grid_shape[key]).cast("int")
        * stride
        for key, stride in strides.items()
    }
    rows = rows.withColumn("cell", lit(0))
    for key, offset in offsets.items():
        rows = _salt_keys(rows, hot_keys.pieces(key), "piece").withColumn(
            "cell", col("cell") + offset
        )
    rows = rows.drop("piece").repartitionById(cell_count, "cell")

    for key, stride in strides.items():
        table = _replicate_for_salts(tables[key], hot_keys.pieces(key), "piece").filter(
            col("piece") < grid_shape[key]
        )
        base_cells = [
            cell for cell in range(cell_count) if cell // stride % grid_shape[key] == 0
        ]
        table = table.withColumn("cell", explode(lit(base_cells)))
        table = table.withColumn("cell", col("cell") + offsets[key]).drop("piece")
        rows = rows.join(
            table.repartitionById(cell_count, "cell").hint("merge"),
            [key, "cell"],
            "left",
        )
    return rows.drop("cell")


def _salt_keys(rows: DataFrame, salt_counts: DataFrame, salt_col: str) -> DataFrame:
    """Assign each row a salt for its key. Null keys never match, so they can take any salt.

    The salt is derived from the input partition id. Unlike a hash, it separates identical rows;
    unlike a random number, it is deterministic across task retries.
    """
    key = salt_counts.columns[0]
    partition_id = spark_partition_id()
    salt = when(isnull(key), partition_id).otherwise(
        partition_id % coalesce("pieces", lit(1))
    )
    return rows.join(salt_counts, key, "left").withColumn(salt_col, salt).drop("pieces")


def _replicate_for_salts(
    rows: DataFrame, salt_counts: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt of its key."""
    salts = explode(sequence(lit(0), coalesce("pieces", lit(1)) - 1))
    return (
        rows.join(salt_counts, salt_counts.columns[0], "left")
        .withColumn(salt_col, salts)
        .drop("pieces")
    )
