"""Preference strengths for implicit-feedback models, computed as a weighted sum of read, review and rating signals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from shelfrank.functions.feedback import (
    MAX_RATING,
    PAIR_KEYS,
    has_ids,
    is_read,
    is_reviewed,
    valid_rating,
)


@dataclass(frozen=True)
class SignalWeights:
    """Contributions of a read, a review and a five-star rating to a user-book pair's strength."""

    read: float = 1.0
    review: float = 1.0
    rating: float = 1.0

    def __post_init__(self) -> None:
        if min(self.read, self.review, self.rating) < 0:
            raise ValueError(f"Weights can't be negative: {self}")

    def strength(self) -> Column:
        """Return the strength expression for :func:`pair_feedback` rows. Zero-weight columns are not read."""
        terms = (
            (self.read, col("was_read").cast("double")),
            (self.review, col("was_reviewed").cast("double")),
            (self.rating, coalesce(col("rating") / MAX_RATING, lit(0.0))),
        )
        return sum((term * weight for weight, term in terms if weight), lit(0.0))


IMPLICIT_WEIGHTS = SignalWeights(rating=0.0)
COMBINED_WEIGHTS = SignalWeights()


def pair_feedback(interactions: DataFrame) -> DataFrame:
    """Aggregate each pair's rows into ``was_read``, ``was_reviewed`` and the highest valid ``rating``."""
    return merge_feedback(row_feedback(interactions))


def row_feedback(interactions: DataFrame) -> DataFrame:
    """Derive the :func:`pair_feedback` columns for each row, without aggregating."""
    return interactions.filter(has_ids()).select(
        *PAIR_KEYS,
        is_read().alias("was_read"),
        is_reviewed().alias("was_reviewed"),
        valid_rating().alias("rating"),
    )


def merge_feedback(feedback: DataFrame) -> DataFrame:
    """Aggregate feedback to one row per pair. Row order and duplicates do not affect the result."""
    return feedback.groupBy(*PAIR_KEYS).agg(
        bool_or("was_read").alias("was_read"),
        bool_or("was_reviewed").alias("was_reviewed"),
        F.max("rating").alias("rating"),
    )


def pair_strengths(interactions: DataFrame, weights: SignalWeights) -> DataFrame:
    """Return pairs with a positive ``strength``. Zero-strength rows are filtered out before the shuffle."""
    return with_strength(
        merge_feedback(with_strength(row_feedback(interactions), weights)), weights
    )


def with_strength(feedback: DataFrame, weights: SignalWeights) -> DataFrame:
    """Add ``strength`` to feedback rows, keeping those where it is positive."""
    return feedback.withColumn("strength", weights.strength()).filter(
        col("strength") > 0
    )
