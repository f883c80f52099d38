"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set

from skyledger.workspace import truncate_lineage

EDGES_PER_TASK = 500_000


def with_component(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each integer ``node`` with ``component``, the ID of a representative node in its connected component.

    Edges are pairs ``a, b``. Each iteration range-partitions them by a fixed target size, and every task contracts
    each of its local components to one root. A node that appears in several partitions links their roots, and
    those links become the next iteration's edges. The edge count drops with each iteration, and much faster if
    nearby nodes have similar IDs. The edges of a high-degree node may span any number of partitions.
    """
    label_stack = []
    edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    while True:
        edges = truncate_lineage(edges.where("a != b").distinct())
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        contract = partial(_contract_components, seed=len(label_stack))
        local_roots = edges.repartitionByRange(num_partitions, "a", "b").mapInArrow(
            contract, "node long, root long"
        )
        roots = truncate_lineage(
            local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        label_stack.append(roots.selectExpr("node", "array_min(roots) AS component"))
        if num_partitions == 1:
            break
        edges = roots.selectExpr("array_min(roots) AS a", "explode(roots) AS b")

    labels = label_stack.pop()
    while label_stack:
        labels = truncate_lineage(_relabel(label_stack.pop(), labels))
    return _relabel(nodes.withColumn("component", col("node")), labels)


def _relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    mapping = labels.selectExpr("node AS component", "component AS merged_into")
    relabelled = df.join(mapping, "component", "left").withColumn(
        "component", coalesce("merged_into", "component")
    )
    return relabelled.select(*df.columns)


def _contract_components(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
    # Root priority is consistent across tasks but changes per iteration, so a path contracts along its whole length.
    priority_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) ^ np.uint64(seed))
    )
    nodes = nodes[priority_order]
    node_indices = np.argsort(priority_order)[node_indices]
    roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
    yield pa.RecordBatch.from_pydict({"node": nodes, "root": nodes[roots]})


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    parent = np.arange(num_nodes)
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        roots_differ = parent[src] != parent[dst]
        src = parent[src][roots_differ]
        dst = parent[dst][roots_differ]
    return parent
