"""Distributed connected components over an edge list of id pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.frames import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest id in its connected component.

    `input_edges` is a materialized DataFrame with two id columns. Each task contracts a partition
    of about `links_per_task` edges into star graphs, which are then merged across partitions. No
    task holds more edges than that in memory, regardless of component size.
    """
    num_partitions = max(1, math.ceil(input_edges.count() / links_per_task))
    partitioned = input_edges.toDF("node", "root").repartition(num_partitions)
    edges = materialize(
        partitioned.mapInArrow(_contract_local_edges, "node long, root long")
    )
    converged = num_partitions == 1
    while not converged:
        edges = materialize(_hook_and_jump(edges))
        converged = edges.filter("moved").isEmpty()
    return edges.select("node", "root")


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each non-root id to the smallest id in its partition-local component."""
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    ids, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = ids != ids[roots]
    yield pa.record_batch({"node": ids[non_root], "root": ids[roots][non_root]})


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Hook each node's other roots onto its minimum root, then apply one pointer-jumping step."""
    min_roots = materialize(edges.groupBy("node").agg(F.min("root").alias("smallest")))
    hooks = edges.join(min_roots, "node").filter("root != smallest")
    hooks = hooks.selectExpr(
        "root AS node", "smallest AS root", "true AS moved"
    ).distinct()
    jumps = min_roots.join(min_roots.toDF("smallest", "above"), "smallest", "left")
    return hooks.union(
        jumps.selectExpr("node", "nvl(above, smallest)", "above IS NOT NULL")
    )
