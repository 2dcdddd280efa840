"""Node degrees and k-core filtering for the bipartite graph of user-book pairs."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from shelfrank.functions.draws import hash_bucket
from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.limits import Limits
from shelfrank.operators.components import connected_components
from shelfrank.operators.reshape import (
    KINDS,
    unpivot_by_kind,
    count_tables,
    filter_by_kind,
)
from shelfrank.operators.skew import join_users_and_books, lookup_join
from shelfrank.runtime import checkpointed, stored

# Real data converges within a few passes. Needing more means nodes are being pruned one at a time along a chain.
_PASSES_PER_CHAIN_SEARCH = 6
_MARKED_PAIRS_SCHEMA = "user_id bigint, book_id bigint, is_cut boolean"


def compute_degrees(pairs: DataFrame) -> DataFrame:
    """Count the pairs per user and per book, returning ``kind``, ``id`` and ``degree``."""
    return (
        unpivot_by_kind(pairs).groupBy("kind", "id").agg(F.count("*").alias("degree"))
    )


def compute_k_core(pairs: DataFrame, min_degree: int) -> DataFrame:
    """Iteratively prune users and books with a degree below ``min_degree`` from the distinct ``pairs``.

    Returns the remaining pairs with ``user_degree`` and ``book_degree``. Long removal cascades occur among the
    *candidates*, nodes with a degree below twice the threshold, so pruning runs to convergence on their small subgraph.
    Only then are the stored pairs filtered and all degrees recomputed, which also verifies the result.
    """
    is_candidate = col("degree") < 2 * min_degree
    below_min = col("degree") < min_degree
    while True:
        pairs = stored(pairs.select(*PAIR_KEYS))
        degrees = checkpointed(compute_degrees(pairs))
        if not degrees.filter(below_min).count():
            return _with_degrees(pairs, degrees)
        candidates = _degrees_after_pruning(
            pairs, degrees.filter(is_candidate), min_degree
        )
        pairs = _with_degrees(
            pairs,
            candidates.filter(~below_min).unionByName(degrees.filter(~is_candidate)),
        )


def _with_degrees(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return the pairs with both endpoints in ``degrees``, adding their user and book degrees."""
    users = filter_by_kind(degrees, "user")
    books = filter_by_kind(degrees, "book")
    return join_users_and_books(pairs, users, books, count_tables(users, books)).select(
        *PAIR_KEYS, "user_degree", "book_degree"
    )


def _degrees_after_pruning(
    pairs: DataFrame, candidates: DataFrame, min_degree: int
) -> DataFrame:
    """Return the candidates' degrees after pruning their subgraph to convergence. Each pass drops the pruned pairs."""
    for iteration in count(1):
        prune = (
            _prune_chains
            if iteration % _PASSES_PER_CHAIN_SEARCH == 0
            else _prune_in_blocks
        )
        marked = checkpointed(
            prune(checkpointed(_with_degrees(pairs, candidates)), min_degree)
        )
        if not marked.filter("is_cut").count():
            break
        deltas = unpivot_by_kind(marked.filter("is_cut")).withColumn("degree", lit(-1))
        candidates = checkpointed(
            candidates.unionByName(deltas)
            .groupBy("kind", "id")
            .agg(F.sum("degree").alias("degree"))
        )
        pairs = marked.filter(~col("is_cut"))
    return candidates


def _prune_in_blocks(pairs: DataFrame, min_degree: int) -> DataFrame:
    """Mark pairs to prune in bounded blocks. Each task assumes all other pairs remain, so it never over-prunes."""

    def prune_block(block: pa.Table) -> pa.Table:
        endpoints = []
        for kind in KINDS:
            _, first_idx, node_idx = np.unique(
                block[f"{kind}_id"], return_index=True, return_inverse=True
            )
            endpoints.append((node_idx, block[f"{kind}_degree"].to_numpy()[first_idx]))
        is_cut = np.zeros(len(block), bool)
        while (
            to_prune := ~is_cut
            & (
                np.minimum(*(degree[node_idx] for node_idx, degree in endpoints))
                < min_degree
            )
        ).any():
            is_cut |= to_prune
            for node_idx, degree in endpoints:
                np.subtract.at(degree, node_idx[to_prune], 1)
        return block.select(PAIR_KEYS).append_column("is_cut", [is_cut])

    n_blocks = pairs.count() // Limits.of(pairs.sparkSession).rows_per_slice + 1
    return (
        pairs.withColumn("block", hash_bucket(n_blocks, "user_id"))
        .groupBy("block")
        .applyInArrow(prune_block, _MARKED_PAIRS_SCHEMA)
    )


def _prune_chains(pairs: DataFrame, min_degree: int) -> DataFrame:
    """Mark chains of any length for pruning in one pass, regardless of partitioning.

    A node with a degree of at most ``min_degree`` is pruned if any of its neighbours is. A connected component of
    such nodes is therefore pruned entirely if one of them is below ``min_degree``.
    """
    degree_cols = ("user_degree", "book_degree")
    is_low_degree = greatest(*degree_cols) <= min_degree
    min_book_per_user = (
        F.min("book_id").over(Window.partitionBy("user_id")).alias("parent")
    )
    edges = (
        pairs.filter(is_low_degree)
        .select(col("book_id").alias("node"), min_book_per_user)
        .filter("node != parent")
    )
    roots = connected_components(edges).withColumnRenamed("node", "book_id")

    chain_pairs = (
        pairs.filter(is_low_degree)
        .join(roots, "book_id", "left")
        .withColumn("chain", coalesce("parent", "book_id"))
    )
    pruned_chains = (
        chain_pairs.filter(least(*degree_cols) < min_degree)
        .select("chain", lit(True).alias("is_cut"))
        .distinct()
    )
    pruned_chains = checkpointed(pruned_chains)
    marked = lookup_join(
        chain_pairs, pruned_chains, "chain", pruned_chains.count(), "left"
    )
    return (
        marked.unionByName(pairs.filter(~is_low_degree), allowMissingColumns=True)
        .select(*PAIR_KEYS, "is_cut")
        .fillna(False)
    )
