"""Reversible 32-bit encodings for 64-bit ids, which MLlib's ALS does not support."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfrank.operators.id_index import INT_MAX, build_compact_id_index
from shelfrank.operators.reshape import KINDS, count_tables, filter_by_kind
from shelfrank.operators.skew import join_users_and_books
from shelfrank.runtime import checkpointed

# INT_MAX is prime, so multiplication modulo it is invertible. The multiplier is INT_MAX divided by the golden ratio.
_MULTIPLIER = 1_327_217_885
_INVERSE = pow(_MULTIPLIER, -1, INT_MAX)


class ArithmeticIdEncoder:
    """Encodes ids arithmetically, without a join, when their range is narrow enough.

    MLlib assigns blocks by encoded id modulo the block count. The multiplication keeps ids with a common stride,
    such as multiples of ten, from all landing in one block.
    """

    def __init__(self, ratings: DataFrame, min_ids: Mapping[str, int]) -> None:
        self._lowest = {
            kind: lit(min_id).cast("long") for kind, min_id in min_ids.items()
        }
        offsets = {
            f"{kind}_id": col(f"{kind}_id") - self._lowest[kind] for kind in KINDS
        }
        self.ratings = ratings.withColumns(
            {
                key: (offset * _MULTIPLIER % INT_MAX).cast("int")
                for key, offset in offsets.items()
            }
        )

    def decode(self, factors: DataFrame, kind: str) -> DataFrame:
        """Restore the original ids in an MLlib factor table."""
        original_id = col("id").cast("long") * _INVERSE % INT_MAX + self._lowest[kind]
        return factors.select(original_id.alias(f"{kind}_id"), "features")


class IndexedIdEncoder:
    """Encodes arbitrary ids by joining to a dense index."""

    def __init__(self, ratings: DataFrame) -> None:
        self._index = checkpointed(build_compact_id_index(ratings))
        users = filter_by_kind(self._index, "user")
        books = filter_by_kind(self._index, "book")
        encoded = join_users_and_books(
            ratings, users, books, count_tables(users, books)
        )
        id_cols = [col(f"{kind}_compact_id").alias(f"{kind}_id") for kind in KINDS]
        self.ratings = checkpointed(encoded.select(*id_cols, "rating"))

    def decode(self, factors: DataFrame, kind: str) -> DataFrame:
        """Restore the original ids in an MLlib factor table."""
        encoded = factors.withColumnRenamed("id", "compact_id")
        return checkpointed(
            encoded.join(filter_by_kind(self._index, kind), "compact_id").select(
                f"{kind}_id", "features"
            )
        )


def choose_id_encoder(
    ratings: DataFrame, id_ranges: Mapping[str, tuple[int, int]]
) -> ArithmeticIdEncoder | IndexedIdEncoder:
    """Return the cheapest encoder that supports the given (min, max) id range of each kind."""
    if all(max_id - min_id < INT_MAX for min_id, max_id in id_ranges.values()):
        return ArithmeticIdEncoder(
            ratings, {kind: min_id for kind, (min_id, _) in id_ranges.items()}
        )
    return IndexedIdEncoder(ratings)
