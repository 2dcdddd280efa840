"""Exact ranks of target books in a user's ranking of the whole catalogue.

A rank follows from the count of higher-ranked books, and counts are additive across shards. The full ranking is never
materialised: each task computes counts for one shard of books and one block of users.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct, try_divide, when

from shelfrank.functions.draws import hash_bucket, explode_buckets
from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.functions.vectors import dot, vector_row_bytes
from shelfrank.models.arrays import to_matrix
from shelfrank.models.factors import FactorModel
from shelfrank.models.tiles import score_tiles, shard_count, task_count, with_seen
from shelfrank.operators.cleaning import distinct_pairs
from shelfrank.operators.reshape import count_tables
from shelfrank.operators.skew import (
    find_hot_keys,
    join_users_and_books,
    lookup_join,
    with_slice_count,
)
from shelfrank.runtime import stored

_COUNT_COLUMNS = ("n_unseen", "n_higher", "n_equal", "n_equal_before")


def catalogue_ranks(model: FactorModel, pairs: DataFrame, seen: DataFrame) -> DataFrame:
    """Rank the book in each of the distinct ``pairs`` among the user's ``n_unseen`` books that are not in ``seen``.

    ``status`` is the first match of unknown_user, unknown_book and seen, which all get null metrics, or else ranked.
    ``rank_order`` is 1-based, with ties broken by ascending id. ``share_ahead`` is the fraction of the other unseen
    books that score higher, with ties counting as half, or null if there are no others.
    """
    spark, rank, (n_users, n_books) = (
        pairs.sparkSession,
        model.rank,
        count_tables(model.users, model.books),
    )
    flagged = pairs.join(
        distinct_pairs(seen).withColumn("is_seen", lit(True)), PAIR_KEYS, "left"
    )
    joined = join_users_and_books(
        flagged,
        model.users,
        model.books,
        (n_users, n_books),
        "left",
        vector_row_bytes(rank),
        pairs,
    )
    status = (
        when(col("user_features").isNull(), "unknown_user")
        .when(col("book_features").isNull(), "unknown_book")
        .when(col("is_seen"), "seen")
        .otherwise("ranked")
    )
    score = dot("user_features", "book_features", rank)
    scored = stored(
        joined.select(*PAIR_KEYS, status.alias("status"), score.alias("score"))
    )

    # Salt users with very many target books so that their counting is spread over several tasks.
    rankable = scored.filter(col("status") == "ranked")
    sliced = with_slice_count(rankable, find_hot_keys(rankable, "user_id"), "user_id")
    targets = sliced.groupBy(
        "user_id", hash_bucket(col("n_slices"), "book_id").alias("slice")
    )
    targets = targets.agg(collect_list(struct("book_id", "score")).alias("targets"))
    targets = stored(targets.join(model.users, "user_id"))

    n_shards = shard_count(spark, n_books, rank)
    shard = hash_bucket(n_shards, "book_id")
    n_blocks = task_count(spark, targets.count() * n_books // n_shards)
    known_seen = lookup_join(
        seen.select(*PAIR_KEYS),
        model.books.select("book_id"),
        "book_id",
        n_books,
        "left_semi",
    )
    replicated_targets = targets.withColumn("shard", explode_buckets(n_shards))
    partial_counts = score_tiles(
        with_seen(
            replicated_targets,
            known_seen.withColumn("shard", shard),
            ["user_id", "shard"],
        ),
        model.books.withColumn("shard", shard),
        dict.fromkeys(range(n_shards), n_blocks),
        lambda users, books: _count_in_shard(users, books, rank),
        ", ".join(f"{name} bigint" for name in (*PAIR_KEYS, *_COUNT_COLUMNS)),
        spread_by=("user_id", "slice"),
    )

    n_unseen, n_higher, n_equal, n_equal_before = map(F.sum, _COUNT_COLUMNS)
    pair_ranks = partial_counts.groupBy(*PAIR_KEYS).agg(
        n_unseen.alias("n_unseen"),
        (n_higher + n_equal_before + 1).alias("rank_order"),
        try_divide(n_higher + (n_equal - 1) / 2, n_unseen - 1).alias("share_ahead"),
    )
    return scored.drop("score").join(pair_ranks, PAIR_KEYS, "left")


def _count_in_shard(users: pa.Table, books: pa.Table, rank: int) -> pa.Table:
    books = books.sort_by("book_id")
    ids = np.asarray(books["book_id"])
    transposed_factors = to_matrix(books["features"], rank).T.copy()
    results = [np.empty((len(PAIR_KEYS) + len(_COUNT_COLUMNS), 0), np.int64)]
    vectors = to_matrix(users["features"], rank)
    for user_id, vector, seen, targets in zip(
        users["user_id"], vectors, users["seen"], users["targets"]
    ):
        # Summing the terms in order matches Spark's target scores bit for bit. A matrix product would not.
        scores = sum(weight * row for weight, row in zip(vector, transposed_factors))
        is_unseen = ~np.isin(ids, seen.as_py() or ids[:0])
        unseen_ids = ids[is_unseen]
        scores = scores[is_unseen]
        ascending, (target_ids, target_scores) = np.sort(scores), map(
            np.asarray, targets.values.flatten()
        )
        n_lower = ascending.searchsorted(target_scores, "left")
        n_up_to = ascending.searchsorted(target_scores, "right")

        n_equal_before = np.zeros(len(target_scores), np.int64)
        for tied_score in np.unique(
            target_scores[n_up_to - n_lower > np.isin(target_ids, unseen_ids)]
        ):
            is_tied = target_scores == tied_score
            n_equal_before[is_tied] = unseen_ids[scores == tied_score].searchsorted(
                target_ids[is_tied]
            )
        counts = (len(scores), len(scores) - n_up_to, n_up_to - n_lower, n_equal_before)
        results.append(
            np.stack(np.broadcast_arrays(user_id.as_py(), target_ids, *counts))
        )
    return pa.table(list(np.hstack(results)), [*PAIR_KEYS, *_COUNT_COLUMNS])
