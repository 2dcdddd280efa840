"""Test that scoring collects only a bounded subset of the catalogue."""

import numpy as np

from tests.support import collect_sorted_rows
from tests.test_retrieval import compute_exact_recommendations, build_factor_model


def test_broadcasts_only_largest_norm_books_and_recommendations_stay_exact(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfrank.models.retrieval._MAX_BROADCAST_BOOKS", 50)
    rng = np.random.default_rng(4)
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda books: broadcast_sizes.append(len(books)) or original_broadcast(books),
    )
    model = build_factor_model(
        spark, rng.integers(-3, 4, (20, 3)) * 1.0, rng.integers(-3, 4, (400, 3)) * 1.0
    )
    seen_df = (
        spark.range(20 * 400)
        .selectExpr("id div 400 AS user_id", "id % 400 AS book_id")
        .filter("id % 7 < 2")
    )
    assert collect_sorted_rows(
        model.recommend(model.users.select("user_id"), seen_df, 10, 13)
    ) == compute_exact_recommendations(model, seen_df, 10, 13)
    assert broadcast_sizes == [50]
