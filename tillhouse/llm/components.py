"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from tillhouse.llm.frames import salted_join, stage
from tillhouse.llm.words import Batches

_EDGE_SCHEMA = "node long, other long"
_EDGES_PER_BATCH = 1_000_000


def compute_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with their component's smallest node, given edges ``(left[i], right[i])``."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` has columns ``node`` and ``other``. Each iteration contracts a task's edges into stars, directed from the
    larger node to the smaller, and then redirects each edge to its target's target (pointer jumping). The number of
    iterations is logarithmic in the length of the longest path. The root of a large star is only used as a salted
    join key, so no task receives an entire component.
    """
    # Contract within each partition before the shuffle, so that a task emits only a few edges per node.
    edges = edges.select("node", "other").mapInArrow(_contract_partition, _EDGE_SCHEMA)
    while True:
        edges_by_node = (
            edges.repartition("node").distinct().sortWithinPartitions("node")
        )
        edges = stage(edges_by_node.mapInArrow(_contract_partition, _EDGE_SCHEMA))
        targets = stage(_find_unconverged_targets(edges))
        if targets.isEmpty():
            roots = edges.select(col("other").alias("node"), "other").distinct()
            return edges.unionByName(roots).withColumnRenamed("other", "component")
        joined_df = salted_join(edges, targets, "other", ["node"], "left")
        edges = joined_df.select("node", coalesce("onward", "other").alias("other"))


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum per component. ``nodes`` must be staged and have one row per ``node``."""
    components = connected_components(edges)
    members = stage(nodes.select("node", column).join(components, "node"))
    minimums = stage(
        members.groupBy("component").agg(
            F.min(column).alias("least"), count("*").alias("uses")
        )
    )
    updates = salted_join(members, minimums, "component", ["node"]).select(
        "node", "least"
    )
    return (
        nodes.join(updates, "node", "left")
        .withColumn(column, coalesce("least", column))
        .drop("least")
    )


def _find_unconverged_targets(edges: DataFrame) -> DataFrame:
    """Find nodes that violate the star structure, with their smallest target (``onward``) and in-degree (``uses``)."""
    outgoing = edges.select(col("node").alias("other"), col("other").alias("onward"))
    endpoints = outgoing.unionByName(edges.select("other"), allowMissingColumns=True)
    degrees = endpoints.groupBy("other").agg(
        F.min("onward").alias("onward"),
        count("onward").alias("ways"),
        count_if(col("onward").isNull()).alias("uses"),
    )
    return degrees.where("ways > 1 OR (ways = 1 AND uses > 0)").drop("ways")


def _contract_partition(batches: Batches) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer = []
        buffer.append(batch)
    if buffer:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["other"]]), return_inverse=True
    )
    roots = nodes[
        compute_component_labels(
            len(nodes), endpoints[: len(edges)], endpoints[len(edges) :]
        )
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )
