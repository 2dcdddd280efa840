"""Distributed connected components, without loading the whole graph on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    posexplode,
)

from shelfrank.operators.skew import lookup_join
from shelfrank.runtime import checkpointed

LINKS_SCHEMA = "node bigint, parent bigint"


class UnionFind:
    """Vectorised union-find over the nodes of one batch."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._index = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the nodes at indices ``left`` of the original array with those at ``right``."""
        left = self._index[left]
        right = self._index[right]
        root = self._root
        while (roots_differ := root[left] != root[right]).any():
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root[:] = root[root]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its tree."""
        non_roots = np.flatnonzero(self._root != np.arange(len(self._root)))
        return pa.record_batch(
            {
                "node": self._nodes[non_roots],
                "parent": self._nodes[self._root[non_roots]],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``parent`` until each parent is its component's smallest node.

    The result has one row per non-root node. Each iteration replaces parents with their own smallest parent (pointer
    jumping), which halves long chains, and then merges each node's parents. Edges are grouped only by their larger
    endpoint, which has at most one parent per batch, so a huge component is never shuffled to a single task.
    """
    edges = checkpointed(edges)
    while not _is_star_forest(edges):
        grandparents = (
            edges.groupBy("node")
            .agg(F.min("parent").alias("grandparent"))
            .withColumnRenamed("node", "parent")
        )
        joined = lookup_join(edges, grandparents, "parent", edges.count(), "left")
        parent_sets = joined.groupBy("node").agg(
            collect_set(coalesce("grandparent", "parent")).alias("parents")
        )
        edges = checkpointed(parent_sets.mapInArrow(_merge_parents, LINKS_SCHEMA))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "node")
    )
    n_roles = count_if(col("is_parent") == 0) + F.max("is_parent")
    return (
        endpoints.groupBy("node")
        .agg(n_roles.alias("n_roles"))
        .filter(col("n_roles") > 1)
        .count()
        == 0
    )


def _merge_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        parents = batch["parents"].flatten().to_numpy()
        union_find = UnionFind(np.concatenate([nodes, parents]))
        union_find.join(
            batch["parents"].value_parent_indices().to_numpy(),
            len(nodes) + np.arange(len(parents)),
        )
        yield union_find.links()
