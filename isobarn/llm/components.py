"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from isobarn.functions import exprs
from isobarn.llm.scratch import ScratchDir

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, scratch: ScratchDir, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return doc_id and component_id (the smallest reachable id) for every node except the component roots.

    `edges` has two columns of node ids. In each iteration, every task contracts its local edges into stars. Until they
    converge, the large-star and small-star steps of Kiveris et al. (2014) are applied, shortening cross-partition paths
    geometrically. Each step is an aggregation and a join, so no task has to hold all edges of a high-degree node.
    """
    edges = edges.toDF("child", "parent")
    while True:
        edges = scratch.keep(edges)
        coalesced = edges.coalesce(edges.count() // links_per_task + 1)
        stars = scratch.keep(
            coalesced.mapInArrow(
                partial(_contract_partition, links_per_task),
                "child BIGINT, parent BIGINT",
            )
        )
        if _has_converged(stars):
            return stars.toDF("doc_id", "component_id")
        edges = _small_star(_large_star(stars))


def _has_converged(stars: DataFrame) -> bool:
    endpoints = stars.selectExpr("stack(2, child, 1, parent, 0) AS (id, is_child)")
    node_stats = endpoints.groupBy("id").agg(
        *exprs("max(is_child) AS is_child", "count(*) AS ends")
    )
    return node_stats.filter("is_child = 1 AND ends > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood, including its own."""
    min_parents = edges.groupBy("child").min("parent").toDF("parent", "lowest")
    return edges.join(min_parents, "parent", "left").selectExpr(
        "child", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_parents = edges.groupBy("child").min("parent").toDF("child", "lowest")
    reparented = edges.join(min_parents, "child").selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )
    return reparented.distinct()


def _contract_partition(
    most_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["child"].to_numpy(), batch["parent"].to_numpy()]))
        if sum(edges.shape[1] for edges in buffer) >= most_links:
            yield _build_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    node_ids, node_indices = np.unique(edges, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    children = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        {"child": node_ids[children], "parent": node_ids[roots[children]]}
    )
