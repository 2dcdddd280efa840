"""Matrix factorisation model: one factor vector per user and per book, whose dot product scores the pair."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.vectors import dot, is_finite_vector, vector_row_bytes
from shelfrank.models.retrieval import Retrieval
from shelfrank.operators.ranking import CANDIDATE_DEPTH, LIST_LENGTH, flatten
from shelfrank.operators.reshape import KINDS, count_tables, union_with_label
from shelfrank.operators.skew import join_users_and_books
from shelfrank.runtime import parallel_map
from shelfrank.sources.sinks import write_tables
from shelfrank.sources.tables import TablePaths, read_table, table_path

log = logging.getLogger(__name__)

# Rank assumed for factor tables without rank metadata, such as those written by other tools.
DEFAULT_RANK = 10


@dataclass(frozen=True)
class FactorModel:
    """``users`` holds ``user_id`` and ``features``, and ``books`` holds ``book_id`` and ``features``."""

    users: DataFrame
    books: DataFrame
    rank: int

    @classmethod
    def load(
        cls, spark: SparkSession, paths: TablePaths, rank: int | None = None
    ) -> FactorModel:
        """Load the ``user_factors`` and ``book_factors`` tables. ``rank`` defaults to the saved rank."""
        rank = rank or read_saved_rank(spark, paths)
        return cls(
            *parallel_map(
                spark, lambda kind: load_vectors(spark, paths, kind, rank), KINDS
            ),
            rank,
        )

    def save(self, output_dir: str) -> FactorModel:
        """Write both tables to ``output_dir`` in the layout :meth:`load` expects, and return the saved model."""
        features = (
            col("features")
            .cast("array<float>")
            .alias("features", metadata={"rank": self.rank})
        )
        tables = {
            f"{kind}_factors": self._side(kind).select(f"{kind}_id", features)
            for kind in KINDS
        }
        return FactorModel(*write_tables(tables, output_dir).values(), self.rank)

    def vectors(self) -> DataFrame:
        """Return the user and book factors as one DataFrame of ``kind``, ``id`` and ``features``."""
        factors = {
            kind: self._side(kind).select(col(f"{kind}_id").alias("id"), "features")
            for kind in KINDS
        }
        return union_with_label(factors, "kind")

    def predict(
        self,
        pairs: DataFrame,
        keep_cold: bool = False,
        sized_by: DataFrame | None = None,
    ) -> DataFrame:
        """Add an unclipped ``predicted_rating`` column of type double.

        Rows with an unknown user or book are dropped, or get a null prediction with ``keep_cold``. If
        ``pairs`` is expensive to compute, pass its source rows as ``sized_by`` to detect hot keys there instead.
        """
        users, books = (
            self._side(kind).select(f"{kind}_id", "features") for kind in KINDS
        )
        how = "left" if keep_cold else "inner"
        row_bytes = vector_row_bytes(self.rank)
        joined = join_users_and_books(
            pairs, users, books, self._sizes(users), how, row_bytes, sized_by
        )
        prediction = dot("user_features", "book_features", self.rank)
        return joined.select(*pairs.columns, prediction.alias("predicted_rating"))

    def candidates(self, users: DataFrame, depth: int = CANDIDATE_DEPTH) -> DataFrame:
        """Return nested lists of the top ``depth`` books for ``users``, skipping users unknown to the model."""
        return self._retrieval(users).best_books(depth)

    def recommend(
        self,
        users: DataFrame,
        seen: DataFrame,
        k: int = LIST_LENGTH,
        depth: int | None = CANDIDATE_DEPTH,
        n_users: int | None = None,
    ) -> DataFrame:
        """Return flat lists of the top ``k`` books not in ``seen``, from each user's top ``depth`` (all if None).

        Lists are not padded: a user who has seen most of their candidates gets a short one. Pass ``n_users``
        to avoid counting the users.
        """
        return flatten(self._retrieval(users, n_users).best_books(k, seen, depth))

    def _retrieval(self, users: DataFrame, n_users: int | None = None) -> Retrieval:
        user_factors = self.users.select("user_id", "features").join(
            users, "user_id", "left_semi"
        )
        return Retrieval(
            user_factors, self.books, self.rank, *self._sizes(users, n_users)
        )

    def _sizes(self, users: DataFrame, n_users: int | None = None) -> tuple[int, int]:
        n_users, n_books = (
            count_tables(users, self.books)
            if n_users is None
            else (n_users, self.books.count())
        )
        if not n_books:
            log.warning(
                "The model has no book vector of rank %d, so it can score nothing.",
                self.rank,
            )
        return n_users, n_books

    def _side(self, kind: str) -> DataFrame:
        return self.users if kind == "user" else self.books


def read_saved_rank(spark: SparkSession, paths: TablePaths) -> int:
    """Read the rank that :meth:`FactorModel.save` wrote to the Parquet schema metadata of the book factors."""
    return (
        spark.read.parquet(table_path(paths, "book_factors"))
        .schema["features"]
        .metadata.get("rank", DEFAULT_RANK)
    )


def load_vectors(
    spark: SparkSession, paths: TablePaths, kind: str, rank: int | None = None
) -> DataFrame:
    """Load the saved user or book factors, dropping vectors that are not exactly ``rank`` finite values."""
    is_valid = is_finite_vector("features", rank or read_saved_rank(spark, paths))
    return read_table(spark, paths, f"{kind}_factors").filter(is_valid)
