"""Least-squares steps implemented as DataFrame jobs, for cases that MLlib's ALS does not support.

MLlib cannot warm-start from given factors, fold in new users, expose the state after each iteration or use
double precision. Rating histories are partitioned into blocks once, with long ones split into bounded slices. Each
step then shuffles only factor vectors, one copy per block that needs it, and checkpoints its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.functions.draws import hash_bucket
from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.limits import MAX_TASKS, Limits
from shelfrank.models.factors import FactorModel
from shelfrank.models.normal_equations import SOLVED_SCHEMA, Ridge
from shelfrank.operators.graph import compute_degrees
from shelfrank.operators.reshape import KINDS, OPPOSITE_KIND
from shelfrank.operators.skew import find_hot_keys, lookup_join, with_slice_count
from shelfrank.runtime import cached, checkpointed

_SOLVED_TYPE = from_arrow_schema(SOLVED_SCHEMA)

# Bounds on the number of ratings per block, as multiples of the slice size.
_MIN_BLOCK_FACTOR = 0.5
_MAX_BLOCK_FACTOR = 10


def fold_in(ratings: DataFrame, book_factors: DataFrame, ridge: Ridge) -> DataFrame:
    """Fit a factor vector to each user's ratings of the books in ``book_factors``, holding those factors fixed.

    Returns ``user_id``, ``n_ratings``, ``features`` and ``squared_error``.
    """
    layout = _BlockLayout(_filter_known_books(ratings, book_factors))
    return _to_factors(
        layout.side("user").solve(layout.routed(book_factors), ridge), "user"
    )


def run_als_iterations(
    ratings: DataFrame, book_factors: DataFrame, ridge: Ridge, iterations: int
) -> list[FactorModel]:
    """Run ALS from the given book factors, solving users first, and return the model after each iteration.

    Ratings of books without factors are ignored. The user and book factors of each model also include ``n_ratings``
    and the residual ``squared_error`` at the time that side was solved.
    """
    if iterations < 1:
        raise ValueError("ALS needs at least one iteration.")
    layout = _BlockLayout(_filter_known_books(ratings, book_factors))
    user_side = layout.side("user")
    book_side = layout.side("book")
    book_factors = layout.routed(book_factors)
    models = []
    with cached(user_side.histories, book_side.histories):
        for _ in range(iterations):
            user_factors = user_side.solve(book_factors, ridge)
            book_factors = book_side.solve(user_factors, ridge)
            models.append(
                FactorModel(
                    _to_factors(user_factors, "user"),
                    _to_factors(book_factors, "book"),
                    ridge.rank,
                )
            )
    return models


@dataclass(frozen=True)
class _AlsSide:
    """The partitioned rating histories for one side of the factorisation (users or books).

    Attributes:
        histories: one row per id, or per slice for sliced ids, partitioned by ``block``. An unsliced history
            includes ``needed_in``, the blocks on the opposite side that need its factor vector.
        sliced_routes: the routing table (``needed_in``) for the sliced ids, if there are any.
    """

    histories: DataFrame
    sliced_routes: DataFrame | None
    n_tasks: int

    def solve(self, fixed_factors: DataFrame, ridge: Ridge) -> DataFrame:
        """Solve for this side's factors given ``fixed_factors``, which has ``id``, ``features`` and ``needed_in``."""

        def solve_block(block_histories: pa.Table, block_factors: pa.Table) -> pa.Table:
            return ridge.solve_block(block_histories, block_factors)

        def solve_slices(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield ridge.solve_slices(slices)

        replicated = fixed_factors.select(
            explode("needed_in").alias("block"), "id", "features"
        )
        blocks = self.histories.groupBy("block").cogroup(
            replicated.repartitionById(self.n_tasks, "block").groupBy("block")
        )
        solved = checkpointed(blocks.applyInArrow(solve_block, _SOLVED_TYPE))
        if self.sliced_routes is None:
            return solved
        is_slice = size("moments") > 0
        merged = (
            solved.where(is_slice)
            .groupBy("id")
            .applyInArrow(solve_slices, _SOLVED_TYPE)
        )
        merged = merged.drop("needed_in").join(self.sliced_routes, "id")
        return solved.where(~is_slice).unionByName(checkpointed(merged))


class _BlockLayout:
    """Assigns every rating to a slice and a block, once for its user and once for its book."""

    def __init__(self, ratings: DataFrame) -> None:
        spark = ratings.sparkSession
        rows_per_slice = Limits.of(spark).rows_per_slice
        base_ratings = checkpointed(
            ratings.select(*PAIR_KEYS, col("rating").cast("double"))
        )
        per_kind = (
            compute_degrees(base_ratings)
            .groupBy("kind")
            .agg(F.sum("degree").alias("n"), F.max("degree").alias("longest"))
        )
        degree_stats = per_kind.collect()
        self._sliced_kinds = {
            row.kind for row in degree_stats if row.longest > rows_per_slice
        }

        size_in_slices = degree_stats[0].n / rows_per_slice if degree_stats else 0
        target_parallelism = min(
            spark.sparkContext.defaultParallelism,
            ceil(size_in_slices / _MIN_BLOCK_FACTOR),
        )
        # With a single block, Spark would not treat the two sides as co-partitioned and would reshuffle both.
        n_blocks = max(target_parallelism, ceil(size_in_slices / _MAX_BLOCK_FACTOR), 2)
        self._n_tasks = min(n_blocks, MAX_TASKS)

        self._ratings = base_ratings
        for kind in KINDS:
            key, n_slices = f"{kind}_id", lit(1)
            if kind in self._sliced_kinds:
                self._ratings = with_slice_count(
                    self._ratings, checkpointed(find_hot_keys(base_ratings, key)), key
                )
                n_slices = col("n_slices")
            # The slice id is null for unsliced histories.
            slice_id = when(
                n_slices > 1, hash_bucket(n_slices, f"{OPPOSITE_KIND[kind]}_id")
            )
            partition_columns = {
                f"{kind}_slice": slice_id,
                f"{kind}_block": hash_bucket(n_blocks, key, slice_id),
            }
            self._ratings = self._ratings.withColumns(partition_columns).drop(
                "n_slices"
            )

    def side(self, kind: str) -> _AlsSide:
        """Group the ratings into per-user or per-book histories."""
        ratings = self._seen_from(kind)
        is_slice = col("slice").isNotNull()
        history = sort_array(collect_list(struct("partner", "rating")))
        histories = (
            ratings.repartitionById(self._n_tasks, "block")
            .groupBy("block", "id", "slice")
            .agg(
                history["partner"].alias("partners"),
                history["rating"].alias("ratings"),
                collect_set(when(~is_slice, col("partner_block"))).alias("needed_in"),
            )
            .sortWithinPartitions("block")
        )
        sliced_routes = (
            checkpointed(_build_routing_table(ratings.where(is_slice)))
            if kind in self._sliced_kinds
            else None
        )
        return _AlsSide(histories, sliced_routes, self._n_tasks)

    def routed(self, book_factors: DataFrame) -> DataFrame:
        """Join the initial book factors to the routing table of user blocks that need them."""
        return book_factors.withColumnRenamed("book_id", "id").join(
            _build_routing_table(self._seen_from("book")), "id"
        )

    def _seen_from(self, kind: str) -> DataFrame:
        side_columns = [
            col(f"{kind}_{name}").alias(name) for name in ("id", "slice", "block")
        ]
        partner = col(f"{OPPOSITE_KIND[kind]}_id").alias("partner")
        return self._ratings.select(
            *side_columns,
            partner,
            col(f"{OPPOSITE_KIND[kind]}_block").alias("partner_block"),
            "rating",
        )


def _build_routing_table(ratings: DataFrame) -> DataFrame:
    blocks = ratings.select("id", "partner_block").distinct()
    return blocks.groupBy("id").agg(collect_list("partner_block").alias("needed_in"))


def _filter_known_books(ratings: DataFrame, book_factors: DataFrame) -> DataFrame:
    return lookup_join(
        ratings,
        book_factors.select("book_id"),
        "book_id",
        book_factors.count(),
        "left_semi",
    )


def _to_factors(solved: DataFrame, kind: str) -> DataFrame:
    return solved.select(
        col("id").alias(f"{kind}_id"), "n_ratings", "features", "squared_error"
    )
