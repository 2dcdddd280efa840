"""Item-item co-occurrence baseline ("readers of this also read"): books are similar if they share readers.

A history of n books yields n squared pairs, too many to shuffle. Books are instead partitioned into blocks by
popularity, so that most of a history falls into a few blocks. Each task counts the co-occurrences for a pair of blocks
(a tile) in a dense matrix, from each user's two arrays of books in those blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    shiftleft,
    size,
    spark_partition_id,
    sqrt,
    struct,
)

from shelfrank.functions.draws import hash_bucket
from shelfrank.functions.feedback import PAIR_KEYS, is_read
from shelfrank.models.arrays import list_lengths, list_values, to_lists
from shelfrank.operators.cleaning import distinct_pairs, distinct_read_pairs
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.operators.skew import (
    top_n_per_group,
    find_hot_keys,
    lookup_join,
    salted_join,
    with_slice_count,
)
from shelfrank.operators.spreading import repartition_if_large, repartition_by_pair
from shelfrank.runtime import checkpointed, stored

MIN_COMMON_READERS = 5
NEIGHBOURS = 100

# Side length of each task's square co-occurrence matrix.
BOOKS_PER_BLOCK = 2048
_PAIRS_PER_STEP = 2**21
# This many book ids in an array are about the size of one narrow row.
_BOOKS_PER_ROW = 4
# Round to this many decimals when ranking, so that floating-point summation order does not affect ranks.
_DECIMALS = 9
_COOCCURRENCE_SCHEMA = (
    "tile bigint, n_slices int, a bigint, b array<bigint>, n_common array<bigint>"
)


@dataclass(frozen=True)
class CoReadModel:
    """``neighbours`` holds ``book_id``, ``neighbour_id``, ``similarity`` and ``rank_order``, up to ``n_neighbours``."""

    neighbours: DataFrame
    n_neighbours: int

    @classmethod
    def fit(
        cls,
        interactions: DataFrame,
        n_neighbours: int = NEIGHBOURS,
        min_common: int = MIN_COMMON_READERS,
    ) -> CoReadModel:
        """Find nearest neighbours by cosine similarity of reader sets, requiring ``min_common`` shared readers."""
        pairs = stored(distinct_read_pairs(repartition_by_pair(interactions)))
        reader_counts = checkpointed(
            pairs.groupBy("book_id").count().filter(col("count") >= min_common)
        )
        n_books = reader_counts.count()
        by_popularity = reader_counts.repartitionByRange(
            n_books // BOOKS_PER_BLOCK + 1, desc("count"), "book_id"
        )
        blocks = checkpointed(
            by_popularity.select("book_id", spark_partition_id().alias("block"))
        )
        cooccurrences = count_common_readers(
            lookup_join(pairs, blocks, "book_id", n_books), min_common
        )

        # Prune edges to the top n in the tasks that count them. A materialised copy would be read in far larger tasks.
        edges = cooccurrences.selectExpr(
            "stack(2, a, b, b, a) AS (book_id, neighbour_id)", "n_common"
        )
        for key in ("book_id", "neighbour_id"):
            reads = pairs.select(col("book_id").alias(key))
            edges = lookup_join(
                edges,
                reader_counts.toDF(key, f"{key}_readers"),
                key,
                n_books,
                sized_by=reads,
            )
        similarity = col("n_common") / sqrt(
            col("book_id_readers").cast("double") * col("neighbour_id_readers")
        )
        scored = edges.select("book_id", "neighbour_id", similarity.alias("similarity"))
        order_by = [_rounded_desc("similarity"), "neighbour_id"]
        return cls(
            top_n_per_group(scored, n_neighbours, ["book_id"], order_by), n_neighbours
        )

    def recommend(self, observed: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Return flat top-``k`` lists of books not in ``observed``, by summed similarity to the user's read books."""
        neighbour_list = collect_list(struct("neighbour_id", "similarity")).alias(
            "near"
        )
        nested = stored(self.neighbours.groupBy("book_id").agg(neighbour_list))
        n_terms = observed.filter(is_read()).count() * self.n_neighbours
        candidates = salted_join(
            distinct_read_pairs(observed),
            nested,
            "book_id",
            sized_by=observed,
            work_rows=n_terms,
        )
        eligible = stored(
            nested.select(explode("near.neighbour_id").alias("book_id")).distinct()
        )
        seen = lookup_join(
            distinct_pairs(observed),
            eligible,
            "book_id",
            eligible.count(),
            sized_by=observed,
        )
        # Mark seen books with a null similarity, so that one aggregation both sums scores and flags books to exclude.
        seen_marker = struct(
            col("book_id").alias("neighbour_id"),
            lit(None).cast("double").alias("similarity"),
        )
        combined = candidates.select("user_id", "near").union(
            seen.select("user_id", array(seen_marker))
        )
        by_user = repartition_if_large(combined, n_terms, "user_id")
        terms = by_user.select("user_id", inline("near").alias("book_id", "similarity"))
        is_seen = bool_or(col("similarity").isNull()).alias("is_seen")
        scores = terms.groupBy(*PAIR_KEYS).agg(
            F.sum("similarity").alias("predicted_rating"), is_seen
        )
        unseen = scores.filter(~col("is_seen")).drop("is_seen")
        return top_n_per_group(
            unseen, k, ["user_id"], [_rounded_desc("predicted_rating"), "book_id"]
        )


def count_common_readers(pairs: DataFrame, min_common: int) -> DataFrame:
    """Return each unordered book pair (``a``, ``b``) whose shared user count ``n_common`` is at least ``min_common``.

    ``pairs`` must be distinct and include each book's ``block``. A skewed tile with many users, such as the best-seller
    tile, is salted into slices whose partial counts are then summed.
    """
    by_user_block = repartition_if_large(
        pairs, pairs.count(), "user_id", "block"
    ).groupBy("user_id", "block")
    book_lists = stored(by_user_block.agg(collect_list("book_id").alias("books")))
    n_rows = F.sum(1 + size("books") / _BOOKS_PER_ROW)
    # The self-join pairs each of a user's per-block book lists with itself and all the others.
    per_user = book_lists.groupBy("user_id").agg(
        n_rows.alias("shelves"), (n_rows * (count("*") + 1)).alias("tiles")
    )
    list_rows, tile_rows = (
        int(n or 0) for n in per_user.agg(F.sum("shelves"), F.sum("tiles")).first()
    )
    by_user = repartition_if_large(book_lists, list_rows, "user_id")
    left, right = (
        by_user.toDF("user_id", f"{side}_block", side).hint("merge")
        for side in ("left", "right")
    )
    tile = (shiftleft(col("left_block").cast("long"), 32) + col("right_block")).alias(
        "tile"
    )
    tiled = (
        left.join(right, "user_id")
        .filter("left_block <= right_block")
        .select(tile, "*")
    )
    salted = with_slice_count(tiled, find_hot_keys(tiled, "tile"), "tile")
    salted = salted.withColumn("slice", hash_bucket(col("n_slices"), "user_id"))

    def count_tile(rows: pa.Table) -> pa.Table:
        a, b, counts = _count_pairs(rows["left"], rows["right"])
        keep_mask = counts >= (min_common if rows["n_slices"][0].as_py() == 1 else 1)
        if rows["left_block"][0] == rows["right_block"][0]:
            keep_mask &= a[:, None] < b
        (row, column), lengths = np.nonzero(keep_mask), keep_mask.sum(axis=1)
        neighbour_cols = {
            "b": to_lists(b[column], lengths),
            "n_common": to_lists(counts[row, column], lengths),
        }
        tile_cols = {
            name: pa.repeat(rows[name][0], len(a)) for name in ("tile", "n_slices")
        }
        return pa.table({**tile_cols, "a": a, **neighbour_cols}).filter(lengths > 0)

    def sum_partial_counts(rows: pa.Table) -> pa.Table:
        (a, a_codes), (b, b_codes) = np.unique(
            np.asarray(rows["a"]), return_inverse=True
        ), _dictionary_encode(rows["b"])
        flat_indices = np.repeat(a_codes * len(b), list_lengths(rows["b"])) + b_codes
        counts = np.bincount(flat_indices, list_values(rows["n_common"])).astype(
            np.int64
        )
        selected = np.flatnonzero(
            (counts >= min_common) & (np.bincount(flat_indices) > 0)
        )
        return pa.table(
            {
                "a": a[selected // len(b)],
                "b": b[selected % len(b)],
                "n_common": counts[selected],
            }
        )

    slices = repartition_if_large(
        salted.drop("user_id"), tile_rows, "tile", "slice"
    ).groupBy("tile", "slice")
    partials = slices.applyInArrow(count_tile, _COOCCURRENCE_SCHEMA)
    # Aggregate each tile in as many row bands as it has slices, so a band holds about one matrix's worth of counts.
    bands = repartition_if_large(
        partials.withColumn("band", hash_bucket(col("n_slices"), "a")),
        tile_rows,
        "tile",
        "band",
    )
    return bands.groupBy("tile", "band").applyInArrow(
        sum_partial_counts, "a bigint, b bigint, n_common bigint"
    )


def _dictionary_encode(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct book ids of a list column and each flattened value's index into them."""
    encoded = pc.list_flatten(lists).combine_chunks().dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _count_pairs(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct book ids of each list column and a matrix counting the rows in which each pair co-occurs."""
    (a, a_codes), (b, b_codes) = _dictionary_encode(left), _dictionary_encode(right)
    lengths = list_lengths(right)
    # For each book on the left, the offset and length of the right-hand list in the same row.
    offsets, n_pairs = (
        np.repeat(values, list_lengths(left))
        for values in (np.cumsum(lengths) - lengths, lengths)
    )
    counts = np.zeros(len(a) * len(b), np.int64)
    batch_ends = np.diff(np.cumsum(n_pairs) // _PAIRS_PER_STEP)
    for batch in np.split(np.arange(len(a_codes)), np.flatnonzero(batch_ends) + 1):
        n = n_pairs[batch]
        right_indices = np.repeat(offsets[batch] - (np.cumsum(n) - n), n) + np.arange(
            n.sum()
        )
        np.add.at(
            counts, np.repeat(a_codes[batch] * len(b), n) + b_codes[right_indices], 1
        )
    return a, b, counts.reshape(len(a), len(b))


def _rounded_desc(col_name: str) -> Column:
    return F.round(col_name, _DECIMALS).desc()
