"""Connected components using union-find within each partition and graph contraction across partitions."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    size,
    sort_array,
    struct,
)

from boardsift.llm.batches import mix64
from boardsift.session import materialize

EDGE_SCHEMA = "node BIGINT, root BIGINT"


class UnionFind:
    """Vectorized disjoint sets over an array of node ids, addressed by position.

    A set's root is the node with the smallest hashed id. This keeps root selection consistent across tasks,
    and a chain of ascending ids contracts as quickly as any other.
    """

    def __init__(self, nodes: np.ndarray):
        _, indices, self._slots = np.unique(
            mix64(nodes).view(np.int64), return_index=True, return_inverse=True
        )
        self.nodes = nodes[indices]
        self._parents = np.arange(len(indices))

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the position pairs that are in different sets."""
        return self._parents[self._slots[left]] != self._parents[self._slots[right]]

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of positions."""
        left = self._slots[left]
        right = self._slots[right]
        while (is_disjoint := self._parents[left] != self._parents[right]).any():
            left = self._parents[left[is_disjoint]]
            right = self._parents[right[is_disjoint]]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self._parents[self._parents], self._parents
            ):
                self._parents = grandparents

    def roots(self) -> np.ndarray:
        """Return the root of each node in `nodes`."""
        return self.nodes[self._parents]

    def roots_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the root of the node at each position."""
        return self.nodes[self._parents[self._slots[positions]]]

    def edges(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root."""
        roots = self.roots()
        is_non_root = self.nodes != roots
        return pa.record_batch(
            {"node": self.nodes[is_non_root], "root": roots[is_non_root]}
        )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.concat_batches(partition_batches)
        union_find = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        )
        union_find.union(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
        roots = union_find.roots()
        yield pa.record_batch(
            {
                "node": union_find.nodes,
                "lot": mix64(roots).view(np.int64),
                "root": roots,
            }
        )


def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap each `component` in `df` to its component in `labels`, leaving unmatched values unchanged."""
    mapping = labels.select(
        col("node").alias("component"), col("component").alias("merged_into")
    )
    joined = df.join(mapping, "component", "left")
    return joined.withColumn("component", coalesce("merged_into", "component")).select(
        df.columns
    )


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return `node` and `component` (a member node's id) for each endpoint in `edges` (see `EDGE_SCHEMA`).

    Each pass repartitions the edges evenly and reduces each partition to star graphs. A node assigned several
    roots links them, and these links form the next, smaller graph, which needs fewer tasks. The number of
    passes is logarithmic in the longest chain, and a high-degree node has at most one root per task.
    """
    edges = materialize(edges.filter(col("node") != col("root")))
    labels_by_pass, n_edges = [], edges.count()
    while n_edges or not labels_by_pass:
        n_partitions = max(1, math.ceil(n_edges / edges_per_task))
        stars = edges.repartition(n_partitions).mapInArrow(
            _find_local_roots, "node BIGINT, lot BIGINT, root BIGINT"
        )
        roots = sort_array(collect_set(struct("lot", "root")))["root"]
        node_roots = materialize(
            stars.groupBy("node").agg(roots.alias("roots")).coalesce(n_partitions)
        )
        labels_by_pass.append(
            node_roots.select("node", col("roots")[0].alias("component"))
        )
        other_roots = F.slice("roots", 2, size("roots"))
        edges = node_roots.select(
            explode(other_roots).alias("node"), col("roots")[0].alias("root")
        )
        n_edges = edges.count()

    labels = labels_by_pass.pop()
    while labels_by_pass:
        labels = relabel(labels_by_pass.pop(), labels)
    return labels
