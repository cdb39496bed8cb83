"""Distributed connected components by graph contraction.

Label propagation needs one shuffle per edge on the longest path. Instead, the edges are range-partitioned and
each task computes its local components. Only nodes that appear in multiple partitions produce edges between
those components for the next, smaller iteration.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ampatlas.operators.joins import lookup_join, estimate_row_bytes
from ampatlas.storage.scratch import stage, stage_observed

LINKS_PER_TASK = 1_000_000

# If more than this fraction of the edges remains after an iteration, the graph was poorly partitioned.
_STALL_RATIO = 0.75
_LABELS_SCHEMA = "graph int, node bigint, component bigint"


def find_component_roots(src: np.ndarray, dst: np.ndarray, nodes: int) -> np.ndarray:
    """Return the minimum node ID in the component of each node from 0 to ``nodes`` - 1."""
    parent = np.arange(nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_cross_edge = parent[src] != parent[dst]
        src = parent[src[is_cross_edge]]
        dst = parent[dst[is_cross_edge]]
    return parent


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    edges = np.concatenate(chunks, axis=1) if chunks else np.empty((3, 0))
    for graph_id in np.unique(edges[0]):
        nodes, endpoint_idx = np.unique(
            edges[1:, edges[0] == graph_id].ravel(), return_inverse=True
        )
        labels = nodes[find_component_roots(*endpoint_idx.reshape(2, -1), len(nodes))]
        yield pa.record_batch(
            {
                "graph": np.full(len(nodes), graph_id, np.int32),
                "node": nodes,
                "component": labels,
            }
        )


def _contract(
    links: DataFrame, tasks: int, ends: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction iteration, returning each node's ``group`` and the remaining edges between groups."""
    local_labels = stage(
        links.repartitionByRange(tasks, "graph", *ends).mapInArrow(
            _merge_partition, _LABELS_SCHEMA
        )
    )
    # A node has at most one row per task.
    local_labels = local_labels.selectExpr(
        "*", "min(component) OVER (PARTITION BY graph, node) AS group"
    )
    cross_edges = local_labels.filter("component != group").selectExpr(
        "graph", "group AS tail", "component AS head"
    )
    return local_labels.drop("component").distinct(), cross_edges.distinct()


def connected_components(
    links: DataFrame, link_count: int, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list with the minimum node ID of its ``component``, treating edges as undirected.

    ``links`` has at most ``link_count`` rows and the columns ``graph`` (identifying independent graphs), ``tail`` and
    ``head``. Node IDs are integers; the closer the IDs of adjacent nodes, the fewer iterations are needed.

    The first iteration uses every core. Each iteration removes at least the maximum node of every component, which
    guarantees termination. If an iteration removes few edges, the next one partitions by the other endpoint.
    """
    links = links.selectExpr(
        "graph", "least(tail, head) AS tail", "greatest(tail, head) AS head"
    )
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(link_count / links_per_task),
    )
    partition_cols = ("tail", "head")
    group_mappings = []
    while num_partitions > 1:
        groups, cross_edges = _contract(links, num_partitions, partition_cols)
        group_mappings.append(groups)
        links, edge_metrics = stage_observed(cross_edges)
        if edge_metrics["rows"] > _STALL_RATIO * link_count:
            partition_cols = partition_cols[::-1]
        link_count = edge_metrics["rows"]
        num_partitions = math.ceil(link_count / links_per_task)

    labels, label_metrics = stage_observed(
        links.coalesce(1).mapInArrow(_merge_partition, _LABELS_SCHEMA)
    )
    for groups in reversed(group_mappings):
        group_labels = labels.withColumnRenamed("node", "group")
        nodes = lookup_join(
            groups,
            group_labels,
            ["graph", "group"],
            ["node"],
            "left",
            label_metrics["rows"] * estimate_row_bytes(group_labels),
        )
        labels, label_metrics = stage_observed(
            nodes.selectExpr("graph", "node", "coalesce(component, group) AS component")
        )
    return labels
