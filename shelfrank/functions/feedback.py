"""Column expressions for the feedback signals in a user-book interaction."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

PAIR_KEYS = ["user_id", "book_id"]

# Valid star rating range, and the minimum rating that counts as positive feedback.
MIN_RATING = 1
MAX_RATING = 5
MIN_RELEVANT_RATING = 4


def has_ids() -> Column:
    """Check that both ``user_id`` and ``book_id`` are non-null."""
    return col("user_id").isNotNull() & col("book_id").isNotNull()


def is_read() -> Column:
    """Check that the read flag equals 1. Never returns null."""
    return col("is_read").eqNullSafe(1)


def is_reviewed() -> Column:
    """Check that the review flag equals 1. Never returns null."""
    return col("is_reviewed").eqNullSafe(1)


def is_rated() -> Column:
    """Check that the rating is in the valid range. False for NaN, which Spark orders above every number."""
    return col("rating").between(MIN_RATING, MAX_RATING)


def valid_rating() -> Column:
    """Return the rating if it is in the valid range, otherwise null."""
    return when(is_rated(), col("rating"))


def is_relevant() -> Column:
    """Check that the same row is marked as read and has a valid rating of at least ``MIN_RELEVANT_RATING``."""
    return is_read() & col("rating").between(MIN_RELEVANT_RATING, MAX_RATING)
