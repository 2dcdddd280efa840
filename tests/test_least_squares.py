"""Test fold-in, warm start and the convergence curve against a NumPy reference implementation of ALS."""

from collections import Counter

import numpy as np
import pytest

from shelfrank.models.factors import FactorModel, load_vectors
from shelfrank.plans import shared_sql
from shelfrank.plans.training import (
    als_convergence_curve,
    als_warm_start,
    fold_in_recommendations,
    fold_in_users,
)
from tests import brute_force
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture
def start(spark, odd_dir):
    return brute_force.vectors_by_id(load_vectors(spark, odd_dir, "book"))


def get_highest_ratings(source, data_dir, books):
    return [
        row
        for row in collect_sorted_rows(
            run_sql(f"FROM {shared_sql.max_ratings(source)}", data_dir)
        )
        if row[1] in books
    ]


def test_fold_in_factors_match_least_squares_solution(
    spark, odd_dir, start, any_limits
):
    ratings = get_highest_ratings("test_observed", odd_dir, start)
    rating_counts = Counter(user for user, _, _ in ratings)
    expected = [
        (user, dim, pytest.approx(factor, abs=1e-11), rating_counts[user])
        for user, vector in sorted(
            brute_force.solve_als_step(ratings, start, 0.1).items()
        )
        for dim, factor in enumerate(vector, 1)
    ]
    assert collect_sorted_rows(fold_in_users(spark, odd_dir)) == expected


def test_fold_in_recommendations_use_new_user_factors(spark, odd_dir):
    books = brute_force.vectors_by_id(load_vectors(spark, odd_dir, "book"))
    users = brute_force.solve_als_step(
        get_highest_ratings("test_observed", odd_dir, books), books, 0.1
    )
    seen_pairs = set(
        collect_sorted_rows(
            run_sql("SELECT user_id, book_id FROM test_observed", odd_dir)
        )
    )
    assert collect_sorted_rows(
        fold_in_recommendations(spark, odd_dir)
    ) == brute_force.lists(users, books, seen_pairs, 100, 500)


def test_warm_start_matches_reference_and_saves_model(
    spark, odd_dir, start, tmp_path, any_limits
):
    *_, (users, books) = brute_force.run_als(
        get_highest_ratings("train", odd_dir, start), start, 0.1, 5
    )
    expected = [
        (kind, key, dim, pytest.approx(factor, abs=1e-10))
        for kind, vectors in (("book", books), ("user", users))
        for key, vector in sorted(vectors.items())
        for dim, factor in enumerate(vector, 1)
    ]
    assert (
        collect_sorted_rows(als_warm_start(spark, odd_dir, output_dir=str(tmp_path)))
        == expected
    )

    saved_factors = brute_force.vectors_by_id(
        FactorModel.load(spark, str(tmp_path / "model")).books
    )
    np.testing.assert_allclose(
        [saved_factors[book] for book in books], list(books.values()), atol=1e-6
    )


def test_convergence_curve_reports_loss_and_rmse_per_iteration(
    spark, odd_dir, start, any_limits
):
    ratings = get_highest_ratings(
        "(FROM train UNION ALL FROM validation_observed)", odd_dir, start
    )
    heldout = get_highest_ratings("validation_heldout", odd_dir, start)
    expected = []
    for iteration, (users, books) in enumerate(
        brute_force.run_als(ratings, start, 0.1, 3), 1
    ):
        train_sq_errors = [
            (rating - users[user] @ books[book]) ** 2 for user, book, rating in ratings
        ]
        penalty = 0.1 * sum(
            users[user] @ users[user] + books[book] @ books[book]
            for user, book, _ in ratings
        )
        heldout_sq_errors = [
            (r - users[u] @ books[b]) ** 2
            for u, b, r in heldout
            if u in users and b in books
        ]
        expected.append(
            (
                iteration,
                sum(train_sq_errors) + penalty,
                np.sqrt(np.mean(train_sq_errors)),
                np.sqrt(np.mean(heldout_sq_errors)),
            )
        )
    np.testing.assert_allclose(
        collect_sorted_rows(als_convergence_curve(spark, odd_dir, iterations=3)),
        expected,
        rtol=1e-10,
    )


def test_empty_ratings_produce_no_factors(spark, empty_dir):
    assert fold_in_users(spark, empty_dir).isEmpty()
    assert collect_sorted_rows(
        als_convergence_curve(spark, empty_dir, iterations=1)
    ) == [(1, 0, None, None)]
