"""Brute-force reference implementations of the library's algorithms."""

from collections import Counter, defaultdict
from itertools import count

import numpy as np

from tests.support import collect_sorted_rows


def vectors_by_id(factors):
    """Collect a DataFrame whose first two columns are id and features into an id-to-vector dictionary."""
    return {
        key: np.array(features, np.float64)
        for key, features, *_ in collect_sorted_rows(factors)
    }


def solve_als_step(ratings, fixed_factors, reg_param, alpha=None):
    """Minimise the ALS objective for each target in ``(target_id, fixed_id, rating)``, given the fixed factors."""
    histories = defaultdict(list)
    for target_id, fixed_id, rating in ratings:
        histories[target_id].append((fixed_factors[fixed_id], rating))
    fixed_matrix = np.array(list(fixed_factors.values()))
    target_factors = {}
    for target_id, history in histories.items():
        vectors, values = (np.array(column) for column in zip(*history))
        penalty = reg_param * len(values) * np.eye(vectors.shape[1])
        if alpha is None:
            target_factors[target_id] = np.linalg.solve(
                vectors.T @ vectors + penalty, vectors.T @ values
            )
        else:
            weighted_gram = (
                fixed_matrix.T @ fixed_matrix + (vectors.T * alpha * values) @ vectors
            )
            target_factors[target_id] = np.linalg.solve(
                weighted_gram + penalty, vectors.T @ (1 + alpha * values)
            )
    return target_factors


def by_book(ratings):
    """Convert ``(user, book, rating)`` tuples to ``(book, user, rating)``."""
    return [(book, user, rating) for user, book, rating in ratings]


def run_als(ratings, book_factors, reg_param, iterations):
    """Yield the user and book factors after each iteration of explicit ALS."""
    for _ in range(iterations):
        user_factors = solve_als_step(ratings, book_factors, reg_param)
        book_factors = solve_als_step(by_book(ratings), user_factors, reg_param)
        yield user_factors, book_factors


def lists(user_factors, book_factors, seen, k, depth=None):
    """Return top-k unseen ``(user, book, score, rank)`` rows by scoring and sorting every book for every user."""
    book_ids = np.array(list(book_factors))
    book_matrix = np.array(list(book_factors.values()))
    rows = []
    for user, vector in user_factors.items():
        scores = (book_matrix @ vector).astype(np.float32)
        candidates = np.lexsort((book_ids, -scores))[:depth]
        unseen = (idx for idx in candidates if (user, book_ids[idx]) not in seen)
        rows += [
            (user, int(book_ids[idx]), float(scores[idx]), rank)
            for rank, idx in zip(range(1, k + 1), unseen)
        ]
    return sorted(rows)


def dense_core(pairs, min_degree):
    """Return the k-core pairs with their user and book degrees, and the number of pruning iterations."""
    for n_iterations in count():
        user_degrees, book_degrees = Counter(user for user, _ in pairs), Counter(
            book for _, book in pairs
        )
        remaining_pairs = [
            (user, book)
            for user, book in pairs
            if min(user_degrees[user], book_degrees[book]) >= min_degree
        ]
        if remaining_pairs == pairs:
            return [
                (user, book, user_degrees[user], book_degrees[book])
                for user, book in pairs
            ], n_iterations
        pairs = remaining_pairs
