"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.scratch import checkpoint, checkpoint_to_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node in an undirected edge list (bigint ``node``, ``other``) with its ``component``.

    Each iteration labels a node with the minimum hash among nearby nodes, then merges nodes with the same
    label. ``xxhash64`` of a single bigint is injective, so labels of unconnected nodes never collide. The graph
    shrinks by a constant factor per iteration regardless of topology, so a chain of n nodes takes O(log n)
    iterations, and far fewer if adjacent edges are colocated in the input. Labels are arbitrary bigints.
    """
    edges = checkpoint(input_edges.select("node", "other"))
    label_mappings = []
    while True:
        # A regular checkpoint would inherit the plan's size estimate, which the joins would cube in every iteration.
        labels = checkpoint_to_parquet(
            _propagate_labels_in_batches(edges)
            .groupBy("node")
            .agg(F.min("name").alias("name"))
        )
        label_mappings.append(labels)
        edges = checkpoint(_contract_edges(edges, labels))
        if edges.isEmpty():
            return _resolve_final_labels(label_mappings)


def _propagate_labels_in_batches(edges: DataFrame) -> DataFrame:
    """Emit a candidate label per node and Arrow batch: the minimum hash reachable within that batch.

    Batches have a fixed size, so even a node with a third of all edges causes no task skew. The helpers are
    nested so that they are serialized with the task and executors don't need this package installed.
    """

    def find_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
        """Run union-find on zero-indexed nodes: link each edge's higher root to the lower, then compress paths."""
        root = np.arange(node_count)
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        return root

    def propagate_min_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = np.concatenate([batch["node"], batch["other"]])
            hashes = np.concatenate([batch["node_hash"], batch["other_hash"]])
            labels, first_indices, endpoints = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            roots = find_roots(endpoints.reshape(2, -1), len(labels))
            yield pa.record_batch(
                [nodes[first_indices], labels[roots]], names=["node", "name"]
            )

    hashed_edges = edges.selectExpr(
        "node", "other", "xxhash64(node) AS node_hash", "xxhash64(other) AS other_hash"
    )
    return hashed_edges.mapInArrow(propagate_min_labels, "node bigint, name bigint")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels, "node")
        .join(labels.toDF("other", "other_name"), "other")
        .filter("name <> other_name")
        .selectExpr(
            "least(name, other_name) AS node", "greatest(name, other_name) AS other"
        )
        .distinct()
    )


def _resolve_final_labels(label_mappings: list[DataFrame]) -> DataFrame:
    """Compose the label mappings from the last iteration (smallest) to the first (largest).

    A component that converged early has its label rehashed once per skipped iteration, as if it had stayed
    in the graph.
    """
    labels = label_mappings[-1].toDF("node", "component")
    fallback_label_sql = "name"
    for mapping in reversed(label_mappings[:-1]):
        fallback_label_sql = f"xxhash64({fallback_label_sql})"
        labels = mapping.join(
            labels.toDF("name", "component"), "name", "left"
        ).selectExpr("node", f"coalesce(component, {fallback_label_sql}) AS component")
    return labels
