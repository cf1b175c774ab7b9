"""Connected components of a large undirected graph."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from varitide.functions.hashing import splitmix64
from varitide.operators.joins import lookup_join
from varitide.runtime import materialize, materialize_with_metric, repartition_if_small

_LINKS_PER_TASK = 250_000


def with_node_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``node`` id, materializing the result so ids are stable across retries."""
    return repartition_if_small(
        materialize(rows.withColumn("node", monotonically_increasing_id()))
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component.

    Each level partitions the edges by node, finds local components within each task, and contracts
    the graph to the components that still have edges between them. The graph shrinks by at least a
    constant factor per level, regardless of its diameter. High-degree nodes are split across tasks.

    Args:
        nodes: Rows with a unique bigint ``node``.
        edges: Node pairs ``a`` and ``b``, in either direction. Duplicates are allowed.
    """
    levels, remaining = [], math.inf
    while remaining:
        labels, edges, remaining = _contract_graph(
            edges, len(levels), remaining <= _LINKS_PER_TASK
        )
        levels.append(labels)
    components = levels.pop()
    for labels in [*reversed(levels), nodes.withColumn("component", col("node"))]:
        merged = components.toDF("component", "_merged_into")
        components = lookup_join(labels, merged, ["component"], "left").withColumn(
            "component", coalesce("_merged_into", "component")
        )
        components = components.select(*labels.columns)
    return components


def _contract_graph(
    edges: DataFrame, level: int, single_task: bool
) -> tuple[DataFrame, DataFrame, int]:
    """Run one level of graph contraction.

    Returns a component label for each node with an edge, the edges between those components, and an
    upper bound on their count. Set `single_task` for small graphs to finish without further levels.
    """
    forward = struct("a", "b")
    backward = struct(col("b").alias("a"), col("a").alias("b"))
    directed = edges.select(inline(array(forward, backward)))
    directed = (
        directed.repartition(1) if single_task else directed.hint("rebalance", "a")
    )
    local_roots = directed.mapInArrow(
        partial(_find_local_roots, level), "node long, root long, at_home boolean"
    )
    node_roots = local_roots.groupBy("node").agg(
        F.min(when(col("at_home"), col("root"))).alias("component"),
        collect_set("root").alias("roots"),  # at most one per task
    )
    node_roots, remaining = materialize_with_metric(
        node_roots, F.sum(size("roots") - 1)
    )
    cross_edges = node_roots.select("component", explode("roots").alias("root")).filter(
        "root != component"
    )
    pair = least("component", "root").alias("a"), greatest("component", "root").alias(
        "b"
    )
    return (
        node_roots.select("node", "component"),
        cross_edges.select(*pair).distinct(),
        remaining,
    )


def _find_local_roots(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges and yield each node's local root.

    The root is the component's first node in a pseudorandom order that is seeded by `level` and
    consistent across tasks.
    """
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
    )
    order = np.argsort(splitmix64(nodes, level))
    nodes, (src, dst) = nodes[order], np.argsort(order)[node_indices].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_source = np.bincount(src, minlength=len(nodes)) > 0
    yield pa.record_batch({"node": nodes, "root": nodes[root], "at_home": is_source})
