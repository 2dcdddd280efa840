"""ALS on ratings that are partitioned by user once and reused across all iterations and fits.

Ratings and user factors are never repartitioned after that. In each iteration, a user block sends partial aggregates of
each book's normal equations and receives the solved factor vector. If the raw ratings are smaller than their aggregate,
they are sent instead. Ids are integer-encoded (see ``choose_id_encoder``) and assigned to block ``id % n_blocks``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from shelfrank.models.arrays import from_matrix, list_values
from shelfrank.models.histories import Histories, Objective, index_ids_by_count

# Records hold only plain containers and arrays, so executors can deserialise them without this package.
Record = dict[str, Any]
KeyedRecord = tuple[int, Record]
ObjectiveFactory = Callable[[np.ndarray], Objective]

_ROWS_PER_BATCH = 2**14


class UserBlocks:
    """Holds ``ratings`` in ``n_user_blocks`` partitions and solves the book factors in ``n_book_blocks`` tasks."""

    def __init__(
        self, ratings: DataFrame, n_user_blocks: int, n_book_blocks: int
    ) -> None:
        self._spark = ratings.sparkSession
        self._n_user_blocks = n_user_blocks
        self._n_book_blocks = n_book_blocks
        blocks = self.partitioned(ratings, "user_id").mapPartitions(
            partial(_index_ratings, n_book_blocks), True
        )
        self._blocks = _materialise(blocks)

    def partitioned(self, df: DataFrame, key: str) -> RDD:
        """Return ``df`` as serialised Arrow batches, partitioned by the user id in column ``key``."""
        batches = df.mapInArrow(
            partial(_partition_by_block, key, self._n_user_blocks),
            "block int, batch binary",
        )
        return batches.rdd.partitionBy(self._n_user_blocks)

    def users(self) -> DataFrame:
        """Return the distinct ``user_id`` values."""
        ids = self._blocks.mapValues(
            lambda block: _serialise_batch(pa.record_batch({"user_id": block["users"]}))
        )
        return self.table(ids, "user_id int")

    def fit(
        self,
        initial_factors: RDD,
        n_iterations: int,
        reg_param: float,
        alpha: float | None,
        checkpoint_interval: int,
    ) -> tuple[RDD, RDD]:
        """Run ALS and return the user and book factors as batches of ``id`` and ``features``.

        ``initial_factors`` holds user factors from :meth:`partitioned` or from an earlier call.
        """
        objective = partial(Objective, reg_param, alpha)
        n_book_blocks = self._n_book_blocks
        # A union of co-partitioned RDDs avoids a shuffle and puts each block before its incoming messages.
        users = self._blocks.union(initial_factors).mapPartitions(_initialise_factors)
        for iteration in range(1, n_iterations + 1):
            aggregates = users.flatMap(
                partial(_compute_partial_aggregates, objective)
            ).partitionBy(n_book_blocks)
            books = aggregates.mapPartitions(partial(_solve_books, objective))
            if iteration == n_iterations:
                _materialise(books)
            elif checkpoint_interval > 0 and iteration % checkpoint_interval == 0:
                books.checkpoint()
                _materialise(books).unpersist()
            messages = books.flatMap(_route_book_factors).partitionBy(
                self._n_user_blocks
            )
            users = self._blocks.union(messages).mapPartitions(
                partial(_solve_users, objective), True
            )
        return _materialise(
            users.mapValues(partial(_serialise_factors, "users"))
        ), books.mapValues(partial(_serialise_factors, "books"))

    def table(
        self, batches: RDD, schema: str = "id int, features array<float>"
    ) -> DataFrame:
        """Convert a pair RDD of serialised Arrow batches to a DataFrame."""

        def split_batches(payload: bytes) -> Iterator[tuple[bytes]]:
            return (
                (_serialise_batch(batch),)
                for batch in pa.Table.from_batches(
                    _deserialise_batches(payload)
                ).to_batches(_ROWS_PER_BATCH)
            )

        def deserialise(
            binary_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                decoded
                for batch in binary_batches
                for payload in batch["batch"]
                for decoded in _deserialise_batches(payload.as_buffer())
            )

        return self._spark.createDataFrame(
            batches.values().flatMap(split_batches), "batch binary"
        ).mapInArrow(deserialise, schema)


def _materialise(records: RDD) -> RDD:
    records.persist(StorageLevel.DISK_ONLY).count()
    return records


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialise_batches(payload: bytes | pa.Buffer) -> Iterable[pa.RecordBatch]:
    return pa.ipc.open_stream(payload)


def _partition_by_block(
    key: str, n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        block_ids = np.asarray(batch[key]) % n_blocks
        blocks, sizes = np.unique(block_ids, return_counts=True)
        indices_by_block = np.split(
            np.argsort(block_ids, kind="stable"), np.cumsum(sizes)[:-1]
        )
        yield pa.record_batch(
            {
                "block": blocks,
                "batch": [
                    _serialise_batch(batch.take(indices))
                    for indices in indices_by_block
                ],
            }
        )


def _index_ratings(
    n_book_blocks: int, arrived: Iterable[tuple[int, bytes]]
) -> Iterator[KeyedRecord]:
    """Index a user block's ratings both by user and, for each book block, by book."""
    if not (arrived := list(arrived)):
        return
    key = arrived[0][0]
    ratings = pa.Table.from_batches(
        batch for _, payload in arrived for batch in _deserialise_batches(payload)
    )
    users, user_counts, user_indices = index_ids_by_count(
        np.asarray(ratings["user_id"])
    )
    books, book_counts, book_indices = index_ids_by_count(
        np.asarray(ratings["book_id"]), n_book_blocks
    )
    values = np.asarray(ratings["rating"])
    bounds = np.searchsorted(books % n_book_blocks, np.arange(n_book_blocks + 1))
    by_user = vars(Histories.of(user_counts, user_indices, book_indices, values))
    by_book = list(
        map(
            vars,
            Histories.of(book_counts, book_indices, user_indices, values).split(
                bounds[1:-1]
            ),
        )
    )
    yield key, {
        "users": users,
        "books": books,
        "bounds": bounds,
        "by_user": by_user,
        "by_book": by_book,
    }


def _initialise_factors(records: Iterator[tuple[int, Any]]) -> Iterator[KeyedRecord]:
    for key, block in records:
        initial_factors = pa.Table.from_batches(
            batch for _, payload in records for batch in _deserialise_batches(payload)
        ).sort_by("id")
        vectors = list_values(initial_factors["features"]).reshape(
            len(initial_factors), -1
        )
        yield key, {
            **block,
            "vectors": vectors[
                np.searchsorted(np.asarray(initial_factors["id"]), block["users"])
            ],
        }


def _solve_users(
    objective: ObjectiveFactory, records: Iterator[KeyedRecord]
) -> Iterator[KeyedRecord]:
    for key, block in records:
        book_factors, grams = None, {}
        for _, message in records:
            sender, vectors = message["sender"], message["vectors"]
            if book_factors is None:
                book_factors = np.empty(
                    (len(block["books"]), vectors.shape[1]), np.float32
                )
            (
                book_factors[slice(*block["bounds"][sender : sender + 2])],
                grams[sender],
            ) = (vectors, message["gram"])
        gram = sum(grams[sender] for sender in sorted(grams))
        yield key, {
            **block,
            "vectors": Histories(**block["by_user"]).solve(
                book_factors, objective(gram)
            ),
        }


def _compute_partial_aggregates(
    objective: ObjectiveFactory, keyed: KeyedRecord
) -> Iterator[KeyedRecord]:
    """Yield one record per book block: raw ratings for rarely rated books, followed by partial sums for the rest."""
    key, block = keyed
    user_factors = block["vectors"]
    gram = _gram_matrix(block["vectors"])
    for receiver, books in enumerate(np.split(block["books"], block["bounds"][1:-1])):
        histories = Histories(**block["by_book"][receiver])
        rare, frequent = histories.split(
            [np.searchsorted(histories.counts, user_factors.shape[1] // 2, "right")]
        )
        raters, rater_indices = np.unique(rare.partners, return_inverse=True)
        ratings = {
            "raters": user_factors[raters],
            "partners": rater_indices.astype(np.int32),
            "values": rare.values,
        }
        aggregate = {
            "sender": key,
            "gram": gram,
            "books": books,
            "counts": histories.counts,
        }
        yield receiver, {
            **aggregate,
            **ratings,
            "n_rare": len(rare.counts),
            "sums": frequent.sums(user_factors, objective(gram)),
        }


def _solve_books(
    objective_of: ObjectiveFactory, arrived: Iterable[KeyedRecord]
) -> Iterator[KeyedRecord]:
    """Solve a block's book factors, merging partial aggregates in sender order for bitwise reproducibility."""
    if not (arrived := list(arrived)):
        return
    aggregates = sorted(
        (aggregate for _, aggregate in arrived), key=itemgetter("sender")
    )
    objective = objective_of(sum(aggregate["gram"] for aggregate in aggregates))
    ids = np.unique(np.concatenate([aggregate["books"] for aggregate in aggregates]))
    frequent_ids = np.unique(
        np.concatenate(
            [aggregate["books"][aggregate["n_rare"] :] for aggregate in aggregates]
        )
    )
    sums = np.zeros((len(frequent_ids), aggregates[0]["sums"].shape[1]))
    counts = np.zeros(len(ids), np.int64)
    routes, rated_books, rater_indices, n_raters = {}, [], [], 0
    for aggregate in aggregates:
        books, n_rare = aggregate["books"], aggregate["n_rare"]
        indices = routes[aggregate["sender"]] = ids.searchsorted(books).astype(np.int32)
        counts[indices] += aggregate["counts"]
        sums[frequent_ids.searchsorted(books[n_rare:])] += aggregate.pop("sums")
        rated_books.append(np.repeat(books[:n_rare], aggregate["counts"][:n_rare]))
        rater_indices.append(aggregate["partners"] + n_raters)
        n_raters += len(aggregate["raters"])
    rated_books, rater_indices = np.concatenate(rated_books), np.concatenate(
        rater_indices
    )
    rater_factors, values = (
        np.concatenate([aggregate[name] for aggregate in aggregates])
        for name in ("raters", "values")
    )

    def build_histories(mask: np.ndarray) -> tuple[np.ndarray, Histories]:
        books, lengths, book_indices = index_ids_by_count(rated_books[mask])
        return books, Histories.of(
            lengths, book_indices, rater_indices[mask], values[mask]
        )

    vectors = np.empty((len(ids), rater_factors.shape[1]), np.float32)
    has_sums = np.isin(rated_books, frequent_ids)
    books, complete_histories = build_histories(~has_sums)
    vectors[ids.searchsorted(books)] = complete_histories.solve(
        rater_factors, objective
    )
    books, partial_histories = build_histories(has_sums)
    sums[frequent_ids.searchsorted(books)] += partial_histories.sums(
        rater_factors, objective
    )
    indices = ids.searchsorted(frequent_ids)
    vectors[indices] = objective.solve(sums, counts[indices])
    yield arrived[0][0], {"books": ids, "vectors": vectors, "wanted": routes}


def _route_book_factors(keyed: KeyedRecord) -> Iterator[KeyedRecord]:
    key, book_block = keyed
    gram = _gram_matrix(book_block["vectors"])
    for receiver, indices in book_block["wanted"].items():
        yield receiver, {
            "sender": key,
            "gram": gram,
            "vectors": book_block["vectors"][indices],
        }


def _gram_matrix(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors.T @ vectors


def _serialise_factors(ids: str, side: Record) -> bytes:
    return _serialise_batch(
        pa.record_batch({"id": side[ids], "features": from_matrix(side["vectors"])})
    )
