"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards, both of bounded size, and nothing
is broadcast. A task multiplies one block by one shard, tile by tile, and keeps the top k of each
tile by partial selection. Each query's per-shard results are then merged by tree reduction.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType

from coursecast.llm import arrays

TILE_QUERIES, TILE_CANDIDATES = 256, 4096
MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings: the target value count per block or shard, and the merge fan-in."""

    block_values: int = 2**21
    fan_in: int = 16


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Non-finite components become null."""
    return transform(
        vector, lambda x: when(_is_finite(x), floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties go to the smaller
    `vec_id`. With `exclude_self`, a query never matches its own id. If both inputs hold integers,
    scores are exact longs, clamped on overflow; otherwise they are doubles.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter or
    empty vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. A query gets fewer than `k` rows if there are fewer candidates.
    """
    if k < 1 or layout.fan_in < 2:
        raise ValueError("k must be at least 1, and the fan-in at least 2.")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    kind = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _prepare_vectors(queries, kind), _prepare_vectors(
        candidates, kind
    )

    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_blocks = _estimate_num_partitions(queries, layout.block_values, 2 * k)
    n_shards = max(
        _estimate_num_partitions(candidates, layout.block_values),
        math.ceil(parallelism / n_blocks),
    )

    def group_by_cell(
        df: DataFrame, n_buckets: int, n_replicas: int, cell_expr: str
    ) -> GroupedData:
        bucket_expr = f"pmod(xxhash64(vec_id), {n_buckets})"
        replicas_expr = f"sequence(0L, {n_replicas - 1}L)"
        df = df.selectExpr(
            "*", f"{bucket_expr} AS own", f"explode({replicas_expr}) AS other"
        )
        df = df.selectExpr("vec_id", "embedding", f"{cell_expr} AS cell")
        return df.repartition(2 * n_blocks * n_shards, "cell").groupBy("cell")

    left = group_by_cell(queries, n_blocks, n_shards, f"own * {n_shards} + other")
    right = group_by_cell(candidates, n_shards, n_blocks, f"other * {n_shards} + own")
    shard_hits = left.cogroup(right).applyInArrow(
        lambda block, shard: _search_cell(block, shard, k + exclude_self),
        f"query_id long, cell long, vec_ids array<long>, scores array<{kind}>",
    )
    hits = zip_with(
        "scores", "vec_ids", lambda s, i: struct((-s).alias("cost"), i.alias("id"))
    )
    if exclude_self:
        hits = F.filter(hits, lambda hit: hit["id"] != col("query_id"))
    shard_hits = shard_hits.select(
        "query_id", (col("cell") % n_shards).alias("branch"), hits.alias("hits")
    )
    top_hits = _merge_top_k(shard_hits, n_shards, k, layout.fan_in).select(
        "query_id", posexplode("hits")
    )
    return top_hits.selectExpr(
        "query_id", "pos + 1 AS rank", "col.id AS vec_id", "-col.cost AS score"
    )


def _is_finite(x: Column) -> Column:
    return coalesce(F.abs(x.cast("double")) < math.inf, lit(False))


def _prepare_vectors(rows: DataFrame, kind: str) -> DataFrame:
    rows = rows.filter(isnotnull("vec_id") & forall("embedding", _is_finite))
    return rows.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{kind}>")
    )


def _estimate_num_partitions(
    rows: DataFrame, block_values: int, results_per_row: int = 0
) -> int:
    """Estimate the partition count that gives about `block_values` values per partition."""
    n_rows, dim = rows.agg(count("*"), F.max(size("embedding"))).first()
    return max(1, math.ceil(n_rows * ((dim or 1) + results_per_row) / block_values))


def _merge_top_k(
    partial_hits: DataFrame, n_branches: int, k: int, fan_in: int
) -> DataFrame:
    """Tree-reduce each query's partial top-k lists into one, merging `fan_in` at a time."""
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    merged = partial_hits.groupBy(
        "query_id", expr(f"branch div {fan_in} AS branch")
    ).agg(top_hits)
    return (
        merged
        if n_branches <= fan_in
        else _merge_top_k(merged, math.ceil(n_branches / fan_in), k, fan_in)
    )


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find the top `k` candidates in one shard for every query in one block."""
    query_ids, left = _to_matrix(queries)
    candidate_ids, right = _to_matrix(candidates)
    dtype = left.dtype
    dim = min(left.shape[1], right.shape[1])
    k = min(k, len(candidate_ids))
    left, right = _cast_for_exact_matmul(left[:, :dim], right[:, :dim])

    top_ids = np.empty((len(left), k), np.int64)
    top_scores = np.empty((len(left), k), dtype)
    for query_start in range(0, len(left), TILE_QUERIES):
        rows = slice(query_start, query_start + TILE_QUERIES)
        hit_ids = top_ids[rows, :0]
        hit_scores = top_scores[rows, :0]
        for candidate_start in range(0, len(right), TILE_CANDIDATES):
            tile = (
                left[rows]
                @ right[candidate_start : candidate_start + TILE_CANDIDATES].T
            )
            if tile.dtype == object:
                tile = tile.clip(-MAX_LONG, MAX_LONG).astype(np.int64)
            indices, tile_scores = _select_top_k(tile, k)
            hit_ids = np.hstack([hit_ids, candidate_ids[candidate_start + indices]])
            indices, hit_scores = _select_top_k(
                np.hstack([hit_scores, tile_scores.astype(dtype)]), k
            )
            hit_ids = np.take_along_axis(hit_ids, indices, axis=1)
        top_ids[rows], top_scores[rows] = hit_ids, hit_scores
    return pa.table(
        {
            "query_id": query_ids,
            "cell": queries["cell"][: len(query_ids)],
            "vec_ids": arrays.matrix_to_list_array(top_ids),
            "scores": arrays.matrix_to_list_array(top_scores),
        }
    )


def _to_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct ids and each id's lexicographically greatest zero-padded vector."""
    ids = rows["vec_id"].to_numpy()
    vectors = rows["embedding"].combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(ids), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort([*matrix.T[::-1], ids]) if has_duplicates else np.argsort(ids)
    order = order[arrays.run_bounds(ids[order])[1:] - 1]
    return ids[order], matrix[order]


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to doubles, or to Python ints if integer scores could lose precision.

    Doubles multiply fastest, and are exact on integers as long as no sum can reach 2^53.
    """
    doubles = left.astype(np.float64), right.astype(np.float64)
    score_bound = left.shape[1] * math.prod(
        np.abs(matrix).max(initial=0) for matrix in doubles
    )
    if left.dtype == np.float64 or score_bound < 2**53:
        return doubles
    return left.astype(object), right.astype(object)


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top `k` indices and scores in column order; ties go to the lower index."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    mask = scores >= cutoff
    for row in np.flatnonzero(mask.sum(axis=1) > k):
        tied = np.flatnonzero(scores[row] == cutoff[row])
        mask[row, tied[k - mask[row].sum() :]] = False
    return np.nonzero(mask)[1].reshape(-1, k), scores[mask].reshape(-1, k)
