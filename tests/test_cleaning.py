"""Test cleaning rules and feedback signals against hand-computed results."""

import pytest
from pyspark.errors import NumberFormatException

from shelfrank.operators.cleaning import clean_ratings, relevant_pairs
from shelfrank.operators.signals import SignalWeights, pair_feedback, with_strength
from shelfrank.sources.tables import cast_to_schema
from tests.support import INTERACTIONS_SCHEMA, collect_sorted_rows, table

ROWS = [
    (1, 10, 1, 5.0, 0),
    (1, 10, 1, 3.0, 1),
    (1, 20, 1, 0.0, 0),
    (1, 30, 0, None, 0),
    (2, 10, 0, 4.0, 0),
    (2, 20, 1, 6.0, 2),
    (2, 30, None, 1.0, None),
    (3, 10, 0, 5.0, 0),
    (3, 10, 1, 2.0, 0),
    (3, 20, 1, 4.0, 0),
    (3, 30, 1, float("nan"), 0),
    (None, 10, 1, 5.0, 1),
]


def test_cleaning_keeps_the_highest_valid_rating_and_is_idempotent(spark):
    cleaned_df = clean_ratings(table(spark, INTERACTIONS_SCHEMA, ROWS))
    expected = [
        (1, 10, 1, 5.0),
        (2, 10, 0, 4.0),
        (2, 30, None, 1.0),
        (3, 10, 1, 5.0),
        (3, 20, 1, 4.0),
    ]
    assert (
        collect_sorted_rows(cleaned_df)
        == collect_sorted_rows(clean_ratings(cleaned_df))
        == expected
    )


def test_relevance_requires_read_flag_and_high_rating_on_same_row(spark):
    assert collect_sorted_rows(
        relevant_pairs(table(spark, INTERACTIONS_SCHEMA, ROWS))
    ) == [(1, 10), (3, 20)]


def test_signal_weights_scale_each_strength_term(spark):
    feedback_df = pair_feedback(table(spark, INTERACTIONS_SCHEMA, ROWS[:5]))
    strengths_df = with_strength(
        feedback_df, SignalWeights(read=2, review=0.5, rating=10)
    )
    assert collect_sorted_rows(
        strengths_df.select("user_id", "book_id", "strength")
    ) == [(1, 10, 12.5), (1, 20, 2), (2, 10, 8)]


def test_casts_string_columns_and_allows_missing_review_flag(spark):
    schema = (
        "book_id string, user_id string, rating string, is_read boolean, note string"
    )
    raw_df = table(
        spark, schema, [("2", "1", "4.5", True, "x"), ("3", "1", "n/a", False, "y")]
    )
    typed_df = cast_to_schema(raw_df, "interactions")
    assert collect_sorted_rows(typed_df) == [
        (1, 2, 1, 4.5, None),
        (1, 3, 0, None, None),
    ]


def test_malformed_id_or_missing_column_raises(spark):
    raw_df = table(
        spark,
        "user_id string, book_id int, is_read int, rating int",
        [("abc", 2, 1, 4)],
    )
    with pytest.raises(NumberFormatException):
        cast_to_schema(raw_df, "interactions").collect()
    with pytest.raises(ValueError, match="rating"):
        cast_to_schema(raw_df.drop("rating"), "interactions")
