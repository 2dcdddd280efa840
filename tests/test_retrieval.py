"""Test top-k retrieval against a brute-force reference that scores and sorts every book."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.limits import SETTING_PREFIX
from shelfrank.models import book_shard
from shelfrank.models.arrays import from_matrix
from shelfrank.models.book_shard import BookShard
from shelfrank.models.factors import FactorModel
from shelfrank.models.shortlist import recommend_for_all_users
from shelfrank.plans.recommending import approx_recommend_all_users
from shelfrank.sources.tables import read_table
from tests import brute_force
from tests.support import collect_sorted_rows, settings, table


def build_factor_model(spark, user_factors, book_factors):
    factor_dfs = [
        table(
            spark,
            f"{id_col} bigint, features array<float>",
            enumerate(vectors.tolist()),
        )
        for id_col, vectors in (("user_id", user_factors), ("book_id", book_factors))
    ]
    return FactorModel(*factor_dfs, user_factors.shape[1])


def compute_exact_recommendations(model, seen_df, k, depth=None):
    seen_pairs = set(collect_sorted_rows(seen_df.select("user_id", "book_id")))
    return brute_force.lists(
        brute_force.vectors_by_id(model.users),
        brute_force.vectors_by_id(model.books),
        seen_pairs,
        k,
        depth,
    )


def compute_score_based_recall(approx_recs, exact_recs):
    """Return the fraction of recommendations scoring at or above the lowest score in the user's exact top-k."""
    min_scores = {}
    for user, _, score, _ in exact_recs:
        min_scores[user] = min(score, min_scores.get(user, score))
    return np.mean([score >= min_scores[user] for user, _, score, _ in approx_recs])


@pytest.mark.parametrize(
    ("k", "depth"), [(1, None), (50, None), (50, 70), (3000, 2500), (9000, None)]
)
def test_norm_pruning_matches_brute_force_including_ties(k, depth):
    rng = np.random.default_rng(k)
    book_ids = rng.permutation(7000) * 3 - 500
    book_factors = rng.integers(-2, 3, (7000, 3)) * 2.0 ** rng.integers(
        -6, 2, (7000, 1)
    )
    user_factors = np.vstack([np.zeros(3), rng.integers(-2, 3, (69, 3))])
    seen = [
        rng.choice(book_ids, size, replace=False)
        for size in rng.choice([0, 3000, 7000], 70)
    ]

    shard = BookShard(
        pa.table({"book_id": book_ids, "features": from_matrix(book_factors)}), 3
    )
    batch = pa.record_batch(
        {"user_id": np.arange(70), "features": from_matrix(user_factors), "seen": seen}
    )
    actual = [
        (row["user_id"], entry["book_id"], entry["rating"], rank)
        for row in shard.lists(batch, k, depth).to_pylist()
        for rank, entry in enumerate(row["recommendations"], 1)
    ]
    seen_pairs = {
        (user, book) for user, seen_books in enumerate(seen) for book in seen_books
    }
    assert sorted(actual) == brute_force.lists(
        dict(enumerate(user_factors)),
        dict(zip(book_ids, book_factors)),
        seen_pairs,
        k,
        depth,
    )


def test_low_scores_are_pruned_before_ranking(monkeypatch):
    rng = np.random.default_rng(2)
    ranked_counts = []
    original_keys = book_shard._keys
    monkeypatch.setattr(
        book_shard,
        "_keys",
        lambda scores, indices: ranked_counts.append(scores.size)
        or original_keys(scores, indices),
    )
    user_factors = from_matrix(rng.normal(size=(64, 20)))
    book_factors = from_matrix(rng.normal(size=(40_000, 20)))
    seen = pa.nulls(64, pa.list_(pa.int64()))
    shard = BookShard(
        pa.table({"book_id": np.arange(40_000), "features": book_factors}), 20
    )
    shard.lists(
        pa.record_batch(
            {"user_id": np.arange(64), "features": user_factors, "seen": seen}
        ),
        100,
        500,
    )
    assert sum(ranked_counts) < 0.1 * 64 * 40_000


@pytest.mark.parametrize(("k", "depth"), [(10, 12), (100, None)])
def test_recommendations_are_exact_with_and_without_sharding(
    spark, odd_dir, k, depth, any_limits
):
    model = FactorModel.load(spark, odd_dir)
    seen_df = read_table(spark, odd_dir, "test_observed")
    recs_df = model.recommend(model.users.select("user_id"), seen_df, k, depth)
    assert collect_sorted_rows(recs_df) == compute_exact_recommendations(
        model, seen_df, k, depth
    )


@pytest.mark.parametrize(("k", "depth"), [(10, 14), (10, None), (200, 300)])
def test_pruning_low_norm_shards_preserves_results(
    spark, cluster_limits, caplog, k, depth
):
    rng = np.random.default_rng(1)
    user_factors = rng.integers(1, 4, (30, 3)) * rng.choice([-1.0, 1.0], (30, 3))
    book_factors = rng.integers(-2, 3, (3000, 3)) * 2.0 ** rng.integers(
        -8, 1, (3000, 1)
    )
    model = build_factor_model(spark, user_factors, book_factors)
    seen_df = (
        spark.range(30 * 3000)
        .selectExpr("id div 3000 AS user_id", "id % 3000 AS book_id")
        .filter("id % 7 < 2")
    )
    with caplog.at_level("INFO", "shelfrank.models.retrieval"):
        recs_df = model.recommend(model.users.select("user_id"), seen_df, k, depth)
        assert collect_sorted_rows(recs_df) == compute_exact_recommendations(
            model, seen_df, k, depth
        )
    n_skipped, n_shards = caplog.records[-1].args
    # If k exceeds the first shard's 150 books, that shard cannot fill the top-k, so no shards can be pruned.
    assert n_shards == 20 and n_skipped in (range(5, 19) if k < 150 else [0])


def test_broadcasting_first_shard_preserves_results(spark, odd_dir, cluster_limits):
    model = FactorModel.load(spark, odd_dir)
    seen_df = read_table(spark, odd_dir, "test_observed")
    with settings(spark, {f"{SETTING_PREFIX}broadcast_bytes": 40_000}):
        assert collect_sorted_rows(
            model.recommend(model.users.select("user_id"), seen_df, 10, 12)
        ) == compute_exact_recommendations(model, seen_df, 10, 12)


def test_approx_recommendations_return_k_unseen_books_with_high_recall(
    spark, medium_dir
):
    model = FactorModel.load(spark, medium_dir)
    seen_df = read_table(spark, medium_dir, "interactions")
    recs_df = approx_recommend_all_users(spark, medium_dir)
    approx_recs = collect_sorted_rows(recs_df)
    exact_recs = compute_exact_recommendations(model, seen_df, 100)

    assert sorted((user, rank) for user, _, _, rank in approx_recs) == sorted(
        (user, rank) for user, _, _, rank in exact_recs
    )
    assert sorted(approx_recs, key=lambda r: (r[0], r[3])) == sorted(
        approx_recs, key=lambda r: (r[0], -r[2], r[1])
    )
    assert 0.95 <= compute_score_based_recall(approx_recs, exact_recs) < 1
    assert recs_df.join(seen_df, ["user_id", "book_id"]).isEmpty()
    rescored_df = model.predict(recs_df.withColumnRenamed("predicted_rating", "listed"))
    assert rescored_df.filter("listed != float(predicted_rating)").isEmpty()


def test_approx_recommendations_are_exact_for_small_user_counts(spark, odd_dir):
    model = FactorModel.load(spark, odd_dir)
    seen_df = read_table(spark, odd_dir, "interactions")
    assert collect_sorted_rows(
        approx_recommend_all_users(spark, odd_dir)
    ) == compute_exact_recommendations(model, seen_df, 100)


def build_random_model(spark, n_users, n_books, shared_taste):
    rng = np.random.default_rng(3)
    return build_factor_model(
        spark,
        rng.normal(shared_taste, size=(n_users, 16)),
        rng.normal(size=(n_books, 16)),
    )


def test_uncorrelated_users_require_larger_pilot_sample(spark):
    model = build_random_model(spark, 600, 3000, shared_taste=0)
    seen_df = table(spark, "user_id bigint, book_id bigint", [])
    with pytest.raises(ValueError, match="Raise pilot_size"):
        recommend_for_all_users(model, seen_df, k=3, pilot_size=256)
    assert collect_sorted_rows(
        recommend_for_all_users(model, seen_df, k=3, pilot_size=600)
    ) == compute_exact_recommendations(model, seen_df, 3)


def test_falls_back_to_exact_retrieval_when_shortlist_is_already_seen(spark):
    model = build_random_model(spark, 2000, 500, shared_taste=5)
    seen_df = (
        spark.range(4 * 500)
        .selectExpr("id div 500 AS user_id", "id % 500 AS book_id")
        .filter("id % 501 > 2")
    )
    fallback_recs = [
        row
        for row in collect_sorted_rows(recommend_for_all_users(model, seen_df, k=10))
        if row[0] < 4
    ]
    assert len(fallback_recs) == 12
    assert fallback_recs == [
        row for row in compute_exact_recommendations(model, seen_df, 10) if row[0] < 4
    ]
