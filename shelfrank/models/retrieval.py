"""Exact top-k retrieval by dot product or cosine similarity.

The user-book cross join is never materialised. Each task scores by matrix multiplication and emits only each user's
top books. A small catalogue is broadcast, so no shuffle is needed after scoring.

A larger catalogue is sharded by vector norm, and all users are scored against the highest-norm shard first. A score is
bounded by the product of the two norms, so shards that cannot reach a user's top-k threshold are pruned for that user.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
)

from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.functions.vectors import dot, vector_row_bytes
from shelfrank.limits import Limits
from shelfrank.models.book_shard import BookShard
from shelfrank.models.tiles import score_tiles, shard_count, task_count, with_seen
from shelfrank.operators.cleaning import distinct_users
from shelfrank.operators.ranking import flatten
from shelfrank.operators.sampling import Cohort
from shelfrank.operators.skew import lookup_join, salted_join
from shelfrank.runtime import stored
from shelfrank.schemas import NESTED_LISTS_SCHEMA

log = logging.getLogger(__name__)

_SHARD_LISTS_SCHEMA = (
    f"{NESTED_LISTS_SCHEMA}, passed_over array<struct<book_id: bigint, rating: float>>"
)

# Maximum number of list entries per task.
_MAX_TASK_ENTRIES = 10**7
# Maximum number of books collected to the driver per model. A hyperparameter search pays this cost on every trial.
_MAX_BROADCAST_BOOKS = 2**16
# Keeps the score upper bound valid despite floating-point error in the norms.
_ROUNDING_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class Retrieval:
    """Top-k retrieval over ``users`` and ``books``, which each have an id and ``features``.

    ``n_users`` and ``n_books`` are upper bounds on the row counts. With ``by_cosine``, dot products are divided by
    both vector norms, which must be non-zero.
    """

    users: DataFrame
    books: DataFrame
    rank: int
    n_users: int
    n_books: int
    by_cosine: bool = False

    def best_books(
        self, k: int, seen: DataFrame | None = None, depth: int | None = None
    ) -> DataFrame:
        """Return each user's top ``k`` books as a nested list, excluding the user-book pairs in ``seen``.

        If ``depth`` is set, candidates are limited to a user's top ``depth`` books before the seen filter. Scores are
        rounded to 32 bits, and ties are broken by ascending book id.
        """
        if k < 1 or (depth is not None and depth < 1):
            raise ValueError(
                f"Lists need a positive length and depth, not {k} and {depth}."
            )
        if self._fits_broadcast(self.n_books):
            return self._by_broadcast(self.books, self.n_books, k, seen, depth).drop(
                "passed_over"
            )
        return self._from_shards(k, seen, depth)

    def _fits_broadcast(self, n_books: int) -> bool:
        limits = Limits.of(self.users.sparkSession)
        return n_books <= _MAX_BROADCAST_BOOKS and limits.can_broadcast(
            n_books, vector_row_bytes(self.rank)
        )

    def _by_broadcast(
        self,
        books: DataFrame,
        n_books: int,
        k: int,
        seen: DataFrame | None,
        depth: int | None,
    ) -> DataFrame:
        spark = self.users.sparkSession
        rank = self.rank
        by_cosine = self.by_cosine
        catalogue = spark.sparkContext.broadcast(
            books.select("book_id", "features").toArrow()
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = BookShard(catalogue.value, rank, by_cosine)
            return (shard.lists(batch, k, depth) for batch in batches)

        if seen is not None:
            seen = lookup_join(
                seen.select(*PAIR_KEYS),
                books.select("book_id"),
                "book_id",
                n_books,
                "left_semi",
            )
        users = with_seen(self.users, seen, ["user_id"])
        return users.repartition(
            task_count(spark, self.n_users * n_books), "user_id"
        ).mapInArrow(score_batches, _SHARD_LISTS_SCHEMA)

    def _from_shards(
        self, k: int, seen: DataFrame | None, depth: int | None
    ) -> DataFrame:
        spark = self.users.sparkSession
        rank = self.rank
        by_cosine = self.by_cosine
        norm = lit(1.0) if by_cosine else sqrt(dot("features", "features", rank))
        books = self.books.select("book_id", "features", norm.alias("length"))
        norm_order = [desc("length"), "book_id"]
        books = books.repartitionByRange(
            shard_count(spark, self.n_books, rank), *norm_order
        )
        # The leading rows of the first range partition form a separate shard.
        shard_id = when(
            monotonically_increasing_id() < _MAX_BROADCAST_BOOKS, -1
        ).otherwise(spark_partition_id())
        books = stored(
            books.sortWithinPartitions(*norm_order).withColumn("shard", shard_id)
        )
        shards, sizes, max_norms = zip(
            *sorted(books.groupBy("shard").agg(count("*"), F.max("length")).collect())
        )

        def score_tile(block_users: pa.Table, shard_books: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [BookShard(shard_books, rank, by_cosine).lists(block_users, k, depth)]
            )

        def score_shards(users: DataFrame, user_counts: dict[int, int]) -> DataFrame:
            n_blocks = {
                shard: max(
                    task_count(spark, n * max(sizes)),
                    ceil(n * (depth or k) / _MAX_TASK_ENTRIES),
                )
                for shard, n in user_counts.items()
            }
            seen_in_shard = None
            if seen is not None:
                cohort = Cohort(
                    distinct_users(users), min(self.n_users, sum(user_counts.values()))
                )
                book_shards = books.select("book_id", "shard")
                seen_in_shard = salted_join(
                    cohort.restrict(seen.select(*PAIR_KEYS)), book_shards, "book_id"
                )
            return score_tiles(
                with_seen(users, seen_in_shard, ["user_id", "shard"]),
                books,
                n_blocks,
                score_tile,
                _SHARD_LISTS_SCHEMA,
            )

        if self._fits_broadcast(sizes[0]):
            initial_lists = stored(
                self._by_broadcast(
                    books.filter(col("shard") == shards[0]), sizes[0], k, seen, depth
                )
            )
        else:
            initial_lists = stored(
                score_shards(
                    self.users.withColumn("shard", lit(shards[0])),
                    {shards[0]: self.n_users},
                )
            )

        def is_candidate_shard(shard: Column, index: Column) -> Column:
            upper_bound = (
                col("length") * lit(list(max_norms))[index] * _ROUNDING_MARGIN
            ).cast("float")
            return (shard != shards[0]) & (upper_bound >= col("floor"))

        thresholds = initial_lists.select(
            "user_id", _score_threshold(k, depth).alias("floor")
        )
        users = self.users.withColumn("length", norm).join(thresholds, "user_id")
        candidate_shard = explode(
            F.filter(lit(list(shards)), is_candidate_shard)
        ).alias("shard")
        user_shards = stored(
            users.select("user_id", "features", "floor", candidate_shard)
        )
        user_counts = dict(user_shards.groupBy("shard").count().collect())
        log.info(
            "%d of %d shards are out of every user's reach.",
            len(shards) - 1 - len(user_counts),
            len(shards),
        )
        if not user_counts:
            return initial_lists.drop("passed_over")
        return _merge_shard_lists(
            initial_lists.unionByName(score_shards(user_shards, user_counts)), k, depth
        )


def nearest_books(books: DataFrame, rank: int, k: int) -> DataFrame:
    """Return each book's ``k`` nearest other books by cosine similarity. Zero vectors are excluded from both sides."""
    books = books.select("book_id", "features").filter(
        exists("features", lambda value: value != 0)
    )
    n_books = books.count()
    self_pairs = books.select(col("book_id").alias("user_id"), "book_id")
    retrieval = Retrieval(
        books.toDF("user_id", "features"), books, rank, n_books, n_books, by_cosine=True
    )
    return flatten(retrieval.best_books(k, self_pairs)).toDF(
        "book_id", "similar_book_id", "similarity", "rank_order"
    )


def _score_threshold(k: int, depth: int | None) -> Column:
    """Return the lowest score in a shard's list if it has reached ``k`` or ``depth``, otherwise negative infinity."""
    entries = concat("recommendations", "passed_over")
    is_full = (size("recommendations") == k) | (size(entries) == (depth or k))
    return when(is_full, array_min(entries["rating"])).otherwise(
        lit("-inf").cast("float")
    )


def _merge_shard_lists(shard_lists: DataFrame, k: int, depth: int | None) -> DataFrame:
    """Merge each user's per-shard lists into one top-k list. Skipped seen books still count towards ``depth``."""

    def collect_entries(column: str, is_seen: bool) -> Column:
        def with_sort_key(entry: Column) -> Column:
            return struct(
                (-entry["rating"]).alias("order"),
                entry.alias("entry"),
                lit(is_seen).alias("is_seen"),
            )

        return transform(F.flatten(collect_list(column)), with_sort_key)

    ranked = sort_array(
        concat(
            collect_entries("recommendations", False),
            collect_entries("passed_over", True),
        )
    )
    unseen = F.filter(
        F.slice(ranked, 1, depth) if depth else ranked,
        lambda candidate: ~candidate["is_seen"],
    )
    return shard_lists.groupBy("user_id").agg(
        F.slice(unseen["entry"], 1, k).alias("recommendations")
    )
