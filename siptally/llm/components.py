"""Connected components of the document similarity graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.llm.tables import store, store_with_metrics
from siptally.operators.graph import connected_components

# Number of edges that a task buffers before contracting them.
MAX_EDGES_PER_TASK = 1_000_000


def smallest_reachable(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def _star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each node to the smallest node reachable from it through ``edges``."""
    table = pa.Table.from_batches(edges)
    endpoints = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    labels = smallest_reachable(len(nodes), *np.split(node_indices, 2))
    return pa.record_batch({"a": nodes, "b": nodes[labels]})


def _contract_edges(edges: DataFrame, max_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > max_edges:
                yield _star_edges(buffer)
                buffer = []
        if buffer:
            yield _star_edges(buffer)

    return edges.select("a", "b").mapInArrow(contract_partition, "a bigint, b bigint")


def label_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each node of the ``(a, b)`` edges as ``set_id``, with its component ``label``.

    The label is one of the component's nodes. Edges are first contracted within each partition. If
    at most ``max_task_edges`` remain, a single task finishes the contraction; otherwise the
    iterative distributed algorithm is used.
    """
    star_edges = _contract_edges(edges.filter("a != b"), max_task_edges).filter(
        "a != b"
    )
    star_edges, (n_edges,) = store_with_metrics(
        star_edges.distinct(), "stars", F.count("*")
    )
    if n_edges <= max_task_edges:
        labels = _contract_edges(star_edges.coalesce(1), max_task_edges).selectExpr(
            "a AS set_id", "b AS label"
        )
    else:
        components = connected_components(star_edges.withColumn("graph", F.lit(0)))
        labels = components.selectExpr("node AS set_id", "component AS label")
    return store(labels, "components")
